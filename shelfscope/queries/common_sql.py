"""Shared DuckDB SQL fragments. The library's tables must be registered as views."""

_WHITESPACE = r" \t\n\x0B\f\r"


def header_field(label: str, text: str = "text") -> str:
    """Return SQL that extracts a header field's value, or null if it is missing."""
    return rf"nullif(regexp_extract({text}, '{label}:[{_WHITESPACE}]*([^\r\n]+)\r?\n', 1), '')"


def raw_words(text: str = "text") -> str:
    """Return SQL that splits text on whitespace without normalizing it."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def words(text: str = "text") -> str:
    """Return SQL that splits text into normalized words."""
    return raw_words(
        f"lower(regexp_replace({text}, '[^A-Za-z{_WHITESPACE}]', '', 'g'))"
    )


def term_list(text: str = "text") -> str:
    """Return SQL that tokenizes text into lowercase terms, including stop words."""
    return f"list_transform(regexp_extract_all({text}, '[A-Za-z]+'), lambda run: lower(run))"


def unnest_with_position(source: str, columns: str, list_expr: str, alias: str) -> str:
    """Return a subquery that unnests ``list_expr``, with each 1-based position in ``place``."""
    return f"""(
        SELECT {columns}, unnest(pieces) AS {alias}, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, {list_expr} AS pieces FROM {source}))"""


def rank_column(order_by: str, partition_by: str = "") -> str:
    """Return a ``row_number()`` window expression aliased as ``rank``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INTEGER AS rank"
    )


STOP_LIST = "(SELECT lower(word) FROM stop_words)"
CLEANED_TEXT = f"lower(regexp_replace(text, '[^A-Za-z{_WHITESPACE}]+', ' ', 'g'))"
TOKEN_LIST = f"""
    CASE WHEN text = '' THEN ['']
         WHEN NOT regexp_matches(text, '[A-Za-z]') THEN []
         ELSE string_split(rtrim(regexp_replace({CLEANED_TEXT}, '[{_WHITESPACE}]', ' ', 'g'), ' '), ' ')
    END"""
NAME_KEY = f"""trim(regexp_replace(
    translate(author, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[{_WHITESPACE}]+', ' ', 'g'), ' ')"""

RELEASE_DATE = (
    rf"regexp_extract(text, 'Release Date:[{_WHITESPACE}]*([^\r\n]+?)(?:\r?\n|\[)', 1)"
)
YEAR = f"TRY_CAST(regexp_extract({RELEASE_DATE}, '[0-9]{{4}}') AS INTEGER)"
LOOSE_YEAR = (
    r"TRY_CAST(regexp_extract(text, 'Release Date:[^\r\n]*?([0-9]{4})', 1) AS INTEGER)"
)

CATALOGUE = f"""catalogue AS (
    SELECT file_name, {header_field("Title")} AS title, {header_field("Author")} AS author, {YEAR} AS year,
           {header_field("Language")} AS language, {header_field("Character set encoding")} AS encoding,
           {RELEASE_DATE} AS release_date, {LOOSE_YEAR} AS loose_year, text
    FROM corpus)"""

BOOK_WORDS = (
    f"book_words AS {unnest_with_position('corpus', 'file_name', words(), 'word')}"
)

BOOK_TERMS = f"""book_terms AS (
    SELECT * FROM {unnest_with_position("corpus", "file_name", term_list(), "term")}
    WHERE term NOT IN {STOP_LIST})"""

IDF = "ln(((SELECT count(*) FROM corpus) + 1) / (doc_freq + 1))"

TERM_WEIGHTS = f"""{BOOK_TERMS},
term_weights AS (
    SELECT *, tf * {IDF} AS weight FROM (
        SELECT file_name, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS doc_freq
        FROM book_terms GROUP BY file_name, term))"""

UPDATED_CORPUS = """winners AS (
    SELECT * FROM book_updates WHERE file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY revised_at DESC, update_id DESC) = 1
),
updated AS (
    SELECT file_name, text, update_id FROM winners WHERE text IS NOT NULL
    UNION ALL
    SELECT file_name, text, NULL FROM corpus ANTI JOIN winners USING (file_name))"""


def network(books: str = "corpus", prefix: str = "") -> str:
    """Return the ``dated``, ``book_pairs`` (any positive year gap) and ``edges`` CTEs for ``books``."""
    return f"""{prefix}dated AS (
    SELECT * FROM (SELECT file_name, {header_field("Author")} AS author, {LOOSE_YEAR} AS year FROM {books})
    WHERE author IS NOT NULL AND year IS NOT NULL),
{prefix}book_pairs AS (
    SELECT a.author AS influencer, b.author AS influenced, b.year - a.year AS gap, b.year
    FROM {prefix}dated a JOIN {prefix}dated b ON a.author <> b.author AND a.year < b.year),
{prefix}edges AS (SELECT DISTINCT influencer, influenced FROM {prefix}book_pairs WHERE gap <= 10)"""


def cosines(weights_sql: str, pairs_sql: str) -> str:
    """Return the CTEs for unit vectors (``unit``) and ranked cosine similarities (``cosines``).

    ``weights_sql`` selects ``(id, feature, weight)`` and ``pairs_sql`` selects ID pairs ``(a, b)``.
    """
    return f"""unit AS (
    SELECT id, feature, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS weight
    FROM ({weights_sql}) w(id, feature, weight) WHERE weight > 0),
wanted AS (SELECT * FROM ({pairs_sql}) p(a, b)),
products AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b, sum(x.weight * y.weight) AS product
    FROM unit x JOIN unit y USING (feature) WHERE x.id IN (SELECT a FROM wanted) GROUP BY ALL),
cosines AS (
    SELECT a, b, coalesce(product, 0) AS similarity,
           {rank_column("round(coalesce(product, 0), 6) DESC, b", "a")}
    FROM wanted LEFT JOIN products USING (a, b))"""
