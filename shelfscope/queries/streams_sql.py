"""DuckDB SQL batch queries for the final results of :mod:`shelfscope.queries.streams`."""

from shelfscope.queries.common_sql import (
    STOP_LIST,
    UPDATED_CORPUS,
    YEAR,
    header_field,
    term_list,
    rank_column,
    words,
)
from shelfscope.queries.intake_sql import LINES

STREAM_WORD_COUNT = f"""
WITH {LINES}
SELECT word, count(*) AS count FROM (SELECT unnest({words()}) AS word FROM lines) GROUP BY word"""

STREAM_DAILY_TOP_TERMS = f"""
WITH uses AS (
    SELECT make_timestamp(epoch_us(read_at))::DATE AS day, unnest({term_list()}) AS term
    FROM book_lines)
SELECT day, {rank_column("count(*) DESC, term", "day")}, term, count(*) AS count
FROM uses WHERE term NOT IN {STOP_LIST} GROUP BY day, term QUALIFY rank <= 10"""

STREAM_FILE_PROGRESS = """
WITH files AS (
    SELECT file_name, count(DISTINCT line_no) AS line_count, count(*) - line_count AS repeated_rows,
           count(DISTINCT line_no) FILTER (text IS NULL) AS unreadable_lines,
           max(line_no) AS last_line_no, max(read_at) AS last_read_at
    FROM book_lines GROUP BY file_name),
gaps AS (
    SELECT file_name, unnest(range(1, last_line_no + 1)) AS line_no FROM files
    EXCEPT SELECT file_name, line_no FROM book_lines)
SELECT file_name, line_count, repeated_rows, unreadable_lines, last_line_no,
       count(line_no) AS missing_lines, min(line_no) AS first_missing, last_read_at
FROM files LEFT JOIN gaps USING (file_name) GROUP BY ALL"""

STREAM_CATALOG = f"""
WITH {UPDATED_CORPUS}
SELECT {header_field("Language")} AS language, {YEAR} AS year, count(*) AS count
FROM updated GROUP BY ALL"""

STREAM_SEARCH_ALERTS = f"""
SELECT search_id, file_name, update_id, received_at
FROM (SELECT search_id, {words("phrase")} AS wanted FROM saved_searches)
JOIN (SELECT *, list_distinct({words()}) AS held FROM book_updates WHERE file_name IS NOT NULL)
ON len(wanted) > 0 AND list_has_all(held, wanted)
QUALIFY row_number() OVER (PARTITION BY search_id, file_name ORDER BY received_at, update_id) = 1"""
