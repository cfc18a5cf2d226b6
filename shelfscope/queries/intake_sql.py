"""DuckDB reference queries for :mod:`shelfscope.queries.intake`."""

from shelfscope.queries.common_sql import unnest_with_position, raw_words, words

LINES = "lines AS (SELECT DISTINCT file_name, line_no, text FROM book_lines)"

FOLDER_AUDIT = """
SELECT path,
       CASE WHEN contains(path, '/') THEN 'nested'
            WHEN path[1] IN ('.', '_') THEN 'hidden'
            WHEN NOT ends_with(path, '.txt') THEN 'other_type'
            WHEN regexp_full_match(hex(content), '(EFBBBF)?(0D|0A)*') THEN 'no_text'
            ELSE 'loaded' END AS status,
       octet_length(content) AS size_bytes,
       starts_with(hex(content), 'EFBBBF') AS has_bom,
       CASE WHEN regexp_full_match(hex(content), '([0-7].)*') THEN 'ascii'
            WHEN try(decode(content)) IS NOT NULL THEN 'utf8'
            ELSE 'other' END AS actual_encoding
FROM book_files"""

DROP_EMPTY_LINES = f"WITH {LINES} SELECT * FROM lines WHERE text <> ''"

ASSEMBLE_BOOKS = f"""
WITH {LINES}
SELECT file_name, string_agg(text, chr(10) ORDER BY line_no) AS text, count(*) AS line_count
FROM lines WHERE text <> '' GROUP BY file_name"""

FILE_WORD_STATISTICS = f"""
WITH {LINES},
files AS (
    SELECT file_name, count(*) AS line_count,
           flatten(list({raw_words()})) AS raw, flatten(list({words()})) AS normalized
    FROM lines GROUP BY file_name)
SELECT file_name, line_count,
       len(raw) AS raw_words, len(list_distinct(raw)) AS distinct_raw_words,
       len(normalized) AS words, len(list_distinct(normalized)) AS distinct_words,
       coalesce(len(list_filter(map_values(list_histogram(normalized)), lambda uses: uses = 1)), 0)
           AS single_words
FROM files"""

BODY_WORD_COUNT = f"""
WITH {LINES},
started AS (
    SELECT *, min(line_no) FILTER (starts_with(text, '*** START OF'))
              OVER (PARTITION BY file_name) AS opening
    FROM lines),
ended AS (
    SELECT *, min(line_no)
              FILTER (starts_with(text, '*** END OF') AND coalesce(line_no > opening, true))
              OVER (PARTITION BY file_name) AS closing
    FROM started),
placed AS (
    SELECT unnest({words()}) AS word,
           coalesce(line_no > opening, true) AND coalesce(line_no < closing, true) AS in_body
    FROM ended)
SELECT word, count(*) FILTER (in_body) AS body_count, count(*) FILTER (NOT in_body) AS other_count
FROM placed GROUP BY word"""

POSITIONAL_INDEX = f"""
WITH {LINES}
SELECT word, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no, place) AS position, line_no
FROM {unnest_with_position("lines", "file_name, line_no", words(), "word")}"""
