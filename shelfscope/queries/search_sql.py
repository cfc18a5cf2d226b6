"""DuckDB SQL equivalents of :mod:`shelfscope.queries.search`."""

from shelfscope.queries.common_sql import (
    BOOK_WORDS,
    IDF,
    TERM_WEIGHTS,
    term_list,
    unnest_with_position,
    rank_column,
    words,
)
from shelfscope.queries.intake_sql import LINES

_SEARCH_WORDS = "search_words AS " + unnest_with_position(
    "saved_searches", "search_id", words("phrase"), "word"
)

KEYWORD_SEARCH = f"""
WITH {BOOK_WORDS}, {_SEARCH_WORDS},
wanted AS (
    SELECT search_id, word, count(*) OVER (PARTITION BY search_id) AS needed
    FROM search_words GROUP BY search_id, word)
SELECT search_id, file_name, count(*) AS hits FROM wanted JOIN book_words USING (word)
GROUP BY search_id, file_name, needed HAVING count(DISTINCT word) = needed"""

PHRASE_SEARCH = f"""
WITH {BOOK_WORDS}, {_SEARCH_WORDS},
wanted AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS needed FROM search_words),
starts AS (
    SELECT search_id, file_name, b.place - s.place + 1 AS start
    FROM wanted s JOIN book_words b USING (word)
    GROUP BY search_id, file_name, start, needed HAVING count(*) = needed)
SELECT search_id, file_name, count(*) AS matches, min(start) AS first_position
FROM starts GROUP BY ALL"""

RANKED_SEARCH = f"""
WITH {TERM_WEIGHTS},
phrases AS (
    SELECT search_id, term, sum({IDF}) AS weight
    FROM {unnest_with_position("saved_searches", "search_id", term_list("phrase"), "term")}
    JOIN (SELECT DISTINCT term, doc_freq FROM term_weights) USING (term) GROUP BY ALL),
scores AS (
    SELECT search_id, file_name, sum(p.weight * b.weight / sqrt(p.squares * b.squares)) AS score
    FROM (SELECT *, sum(weight * weight) OVER (PARTITION BY search_id) AS squares FROM phrases) p
    JOIN (SELECT *, sum(weight * weight) OVER (PARTITION BY file_name) AS squares
          FROM term_weights) b
    USING (term) WHERE b.weight > 0 GROUP BY ALL)
SELECT search_id, {rank_column("round(score, 6) DESC, file_name", "search_id")}, file_name, score
FROM scores QUALIFY rank <= 10"""

CONCORDANCE = f"""
WITH {LINES}, {_SEARCH_WORDS},
keywords AS (
    SELECT DISTINCT min(word) AS word FROM search_words GROUP BY search_id HAVING count(*) = 1),
in_context AS (
    SELECT file_name, line_no, lag(text) OVER in_file AS previous_text, text,
           lead(text) OVER in_file AS next_text
    FROM lines WHERE text <> '' WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no))
SELECT * FROM keywords
JOIN (SELECT unnest(list_distinct({words()})) AS word, * FROM in_context) USING (word)"""
