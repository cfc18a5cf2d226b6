"""DuckDB reference queries for :mod:`shelfscope.queries.metadata`."""

from shelfscope.queries.common_sql import CATALOGUE, NAME_KEY, rank_column, raw_words


def _distribution_sql(column: str) -> str:
    return f"""(
    WITH {CATALOGUE}
    SELECT {rank_column(f"count(*) DESC, {column}")}, {column}, count(*) AS count
    FROM catalogue WHERE {column} IS NOT NULL GROUP BY {column})"""


CORPUS_SIZE = "SELECT count(*) AS total_books FROM corpus"

EXTRACT_METADATA = (
    f"WITH {CATALOGUE} SELECT * EXCLUDE (loose_year, text) FROM catalogue"
)

METADATA_JOB = EXTRACT_METADATA

METADATA_COVERAGE = f"""
WITH {CATALOGUE}
SELECT count(*) AS total_books, count(title) AS with_title, count(author) AS with_author,
       count(year) AS with_year, count(language) AS with_language,
       100 * with_title / nullif(total_books, 0) AS pct_title,
       100 * with_author / nullif(total_books, 0) AS pct_author,
       100 * with_year / nullif(total_books, 0) AS pct_year,
       100 * with_language / nullif(total_books, 0) AS pct_language,
       min(year) AS min_year, max(year) AS max_year
FROM catalogue"""

BOOKS_PER_YEAR = f"SELECT year, count FROM {_distribution_sql('year')}"

LANGUAGE_DISTRIBUTION = (
    f"SELECT language, count, rank FROM {_distribution_sql('language')}"
)

ENCODING_DISTRIBUTION = f"SELECT encoding, count FROM {_distribution_sql('encoding')}"

TOP_AUTHORS = f"SELECT * FROM {_distribution_sql('author')} WHERE rank <= 10"

TOP_LANGUAGES = f"SELECT * FROM {_distribution_sql('language')} WHERE rank <= 5"

METADATA_SUMMARY = f"""
SELECT 'statistics' AS section, unnest(range(1, 12))::INTEGER AS position,
       unnest(['total_books', 'with_title', 'pct_title', 'with_author', 'pct_author', 'with_year',
               'pct_year', 'with_language', 'pct_language', 'min_year', 'max_year']) AS label,
       unnest([total_books, with_title, pct_title, with_author, pct_author, with_year,
               pct_year, with_language, pct_language, min_year, max_year]::DOUBLE[]) AS value
FROM ({METADATA_COVERAGE})
UNION ALL SELECT 'languages', * FROM {_distribution_sql("language")} WHERE rank <= 5
UNION ALL SELECT 'authors', * FROM {_distribution_sql("author")} WHERE rank <= 5"""

HEADER_AUDIT = f"""
WITH {CATALOGUE},
checks AS (
    SELECT file_name, unnest([
               CASE WHEN title IS NULL THEN 'no_title' END,
               CASE WHEN author IS NULL THEN 'no_author' END,
               CASE WHEN language IS NULL THEN 'no_language' END,
               CASE WHEN encoding IS NULL THEN 'no_encoding' END,
               CASE WHEN year IS NULL THEN 'no_year' END,
               CASE WHEN year IS DISTINCT FROM loose_year THEN 'year_conflict' END]) AS issue,
           year, loose_year
    FROM catalogue)
SELECT * FROM checks WHERE issue IS NOT NULL"""

CATALOG_CUBE = f"""
WITH {CATALOGUE}
SELECT grouping(year, language, encoding)::INTEGER AS level, year, language, encoding,
       count(*) AS books, count(DISTINCT author) AS authors
FROM catalogue GROUP BY CUBE (year, language, encoding) HAVING count(*) > 0"""

AUTHOR_PROFILES = f"""
WITH {CATALOGUE},
main AS (
    SELECT author, language AS main_language FROM catalogue WHERE language IS NOT NULL
    GROUP BY author, language
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, language) = 1)
SELECT author, count(*) AS books, count(DISTINCT title) AS titles,
       min(year) AS first_year, max(year) AS last_year, main_language,
       sum(len({raw_words()}))::BIGINT AS raw_words
FROM catalogue LEFT JOIN main USING (author) WHERE author IS NOT NULL GROUP BY ALL"""

AUTHOR_NAME_VARIANTS = f"""
SELECT author, name_key, count AS books,
       first(author) OVER (PARTITION BY name_key ORDER BY rank) AS main_spelling,
       (sum(count) OVER (PARTITION BY name_key))::BIGINT AS total_books
FROM (SELECT *, {NAME_KEY} AS name_key FROM {_distribution_sql("author")})"""
