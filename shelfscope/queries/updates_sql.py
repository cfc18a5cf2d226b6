"""DuckDB SQL equivalents of :mod:`shelfscope.queries.updates`, using full recomputation."""

from shelfscope.queries.common_sql import (
    UPDATED_CORPUS,
    YEAR,
    header_field,
    network,
    words,
)

_OLD_AND_NEW_WORDS = f"""{UPDATED_CORPUS},
uses AS (
    SELECT file_name, unnest({words()}) AS word, false AS is_new FROM corpus
    UNION ALL SELECT file_name, unnest({words()}), true FROM updated)"""

CORPUS_UPSERT = f"WITH {UPDATED_CORPUS} SELECT * FROM updated"

WORD_COUNT_REFRESH = f"""
WITH {_OLD_AND_NEW_WORDS}
SELECT word, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM uses GROUP BY word"""

INVERTED_INDEX_REFRESH = f"""
WITH {_OLD_AND_NEW_WORDS}
SELECT word, file_name, count(*) FILTER (NOT is_new) AS old_tf, count(*) FILTER (is_new) AS new_tf
FROM uses GROUP BY word, file_name HAVING old_tf <> new_tf"""

INFLUENCE_EDGE_CHANGES = f"""
WITH {UPDATED_CORPUS}, {network("corpus", "old_")}, {network("updated", "new_")}
SELECT *, 'added' AS status FROM (FROM new_edges EXCEPT FROM old_edges)
UNION ALL SELECT *, 'removed' FROM (FROM old_edges EXCEPT FROM new_edges)"""

METADATA_HISTORY = f"""
WITH revisions AS (
    SELECT DISTINCT file_name, text, revised_at, update_id
    FROM book_updates WHERE file_name IS NOT NULL
    UNION ALL SELECT file_name, text, NULL, NULL FROM corpus),
states AS (
    SELECT file_name, revised_at, {header_field("Title")} AS title, {header_field("Author")} AS author,
           {YEAR} AS year, text IS NULL AS withdrawn,
           row_number() OVER (ORDER BY revised_at NULLS FIRST, update_id) AS moment
    FROM revisions),
versions AS (
    SELECT * FROM states
    QUALIFY (title, author, year, withdrawn) IS DISTINCT FROM
        lag((title, author, year, withdrawn)) OVER (PARTITION BY file_name ORDER BY moment))
SELECT file_name, (row_number() OVER in_book)::INTEGER AS version, title, author, year, withdrawn,
       revised_at AS valid_from, lead(revised_at) OVER in_book AS valid_to
FROM versions WINDOW in_book AS (PARTITION BY file_name ORDER BY moment)"""
