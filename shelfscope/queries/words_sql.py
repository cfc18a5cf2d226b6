"""DuckDB SQL equivalents of :mod:`shelfscope.queries.words`."""

from shelfscope.queries.common_sql import (
    BOOK_TERMS,
    BOOK_WORDS,
    CATALOGUE,
    unnest_with_position,
    rank_column,
    raw_words,
)

_RAW_WORDS = unnest_with_position("corpus", "file_name", raw_words(), "word")

_NGRAMS = f"""{BOOK_WORDS},
runs AS (
    SELECT word AS first_word, lead(word) OVER in_book AS second_word,
           lead(word, 2) OVER in_book AS third_word
    FROM book_words WINDOW in_book AS (PARTITION BY file_name ORDER BY place))"""

_YEAR_WORDS = f"""{BOOK_WORDS}, {CATALOGUE},
year_words AS (
    SELECT word, year, count(*) AS count, count(DISTINCT file_name) AS books
    FROM book_words JOIN catalogue USING (file_name) WHERE year IS NOT NULL GROUP BY ALL)"""

TOKENIZE_RAW = (
    f"SELECT file_name, place::INTEGER AS position, word AS token FROM {_RAW_WORDS}"
)

TOKENIZE_NORMALIZED = f"""
WITH {BOOK_WORDS} SELECT file_name, place::INTEGER AS position, word AS token FROM book_words"""

WORD_COUNT_RAW = f"SELECT word, count(*) AS count FROM {_RAW_WORDS} GROUP BY word"

WORD_COUNT_NORMALIZED = f"""
WITH {BOOK_WORDS} SELECT word, count(*) AS count FROM book_words GROUP BY word"""

INVERTED_INDEX_JOB = f"""
WITH {BOOK_WORDS} SELECT word, file_name, count(*) AS tf FROM book_words GROUP BY ALL"""

NGRAM_COUNT_JOB = f"""
WITH {_NGRAMS}
SELECT first_word || ' ' || second_word AS ngram, count(*) AS count
FROM runs WHERE second_word IS NOT NULL GROUP BY ALL"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, count, row_number() OVER by_count AS rank,
       sum(count) OVER by_count / sum(count) OVER () AS cumulative_share
FROM ({WORD_COUNT_NORMALIZED}) WINDOW by_count AS (ORDER BY count DESC, word)"""

TOP_TERMS_BY_LANGUAGE = f"""
WITH {BOOK_TERMS}, {CATALOGUE}
SELECT language, {rank_column("count(*) DESC, term", "language")}, term,
       count(*) AS count, count(DISTINCT file_name) AS books
FROM book_terms JOIN catalogue USING (file_name)
WHERE language IS NOT NULL GROUP BY language, term QUALIFY rank <= 20"""

WORD_TRENDS_BY_YEAR = f"""
WITH {_YEAR_WORDS} SELECT *, count / sum(count) OVER (PARTITION BY year) AS share FROM year_words"""

VOCABULARY_GROWTH = f"""
WITH {_YEAR_WORDS},
debuts AS (SELECT min(year) AS year FROM year_words GROUP BY word),
years AS (SELECT year, count(*) AS books FROM catalogue WHERE year IS NOT NULL GROUP BY year)
SELECT year, books,
       (SELECT coalesce(sum(count), 0) FROM year_words w WHERE w.year = y.year)::BIGINT AS words,
       (SELECT count(*) FROM year_words w WHERE w.year = y.year) AS distinct_words,
       (SELECT count(*) FROM debuts d WHERE d.year = y.year) AS new_words,
       (SELECT count(*) FROM debuts d WHERE d.year <= y.year) AS total_vocabulary
FROM years y"""

COLLOCATIONS = f"""
WITH {_NGRAMS},
pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM runs WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, ln(count * sum(count) OVER ()
             / sum(count) OVER (PARTITION BY first_word)
             / sum(count) OVER (PARTITION BY second_word)) AS pmi
FROM pairs QUALIFY count >= 5"""

NEXT_WORD_TABLE = f"""
WITH {_NGRAMS},
trigrams AS (
    SELECT first_word || ' ' || second_word AS context, third_word AS next_word, count(*) AS count
    FROM runs WHERE third_word IS NOT NULL GROUP BY ALL)
SELECT context, {rank_column("count DESC, next_word", "context")}, next_word, count,
       count / sum(count) OVER (PARTITION BY context) AS probability
FROM trigrams QUALIFY rank <= 3 AND sum(count) OVER (PARTITION BY context) >= 5"""

TERM_COOCCURRENCE = f"""
WITH {BOOK_TERMS},
places AS (SELECT file_name, term, {rank_column("place", "file_name")} FROM book_terms),
ahead AS (SELECT file_name, term, rank + unnest([1, 2, 3]) AS rank FROM places)
SELECT least(x.term, y.term) AS term_a, greatest(x.term, y.term) AS term_b,
       count(*) AS count, count(DISTINCT file_name) AS books
FROM ahead x JOIN places y USING (file_name, rank)
WHERE x.term <> y.term GROUP BY ALL HAVING count(*) >= 5"""
