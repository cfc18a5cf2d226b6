"""Brute-force DuckDB SQL equivalents of :mod:`shelfscope.queries.similarity`."""

from shelfscope.queries.common_sql import (
    CATALOGUE,
    CLEANED_TEXT,
    IDF,
    STOP_LIST,
    TERM_WEIGHTS,
    TOKEN_LIST,
    cosines,
    network,
    unnest_with_position,
    rank_column,
)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % 4294967296)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value})::HUGEINT * 4294967297 >> {32 - bits}) % 4294967296)::BIGINT"


def _mix_block(offset: str) -> str:
    """Build SQL that mixes a little-endian block of up to four bytes of the ASCII ``token``."""
    block = " + ".join(
        f"ascii(substr(token, {offset} + {i + 1}, 1)) * {256**i}" for i in range(4)
    )
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# MurmurHash3 x86_32 with seed 42, interpreted as a signed integer, modulo 2,000.
_HASHED_TOKENS = f"""
tokens AS (
    SELECT * FROM {unnest_with_position("corpus", "file_name", TOKEN_LIST, "token")}
    WHERE token NOT IN {STOP_LIST}),
bodies AS (
    SELECT token, list_reduce(
        list_transform(range(len(token) // 4), lambda i: {_mix_block("4 * i")}),
        lambda h, block: ({_rotate_left_uint32("xor(h, block)", 13)} * 5 + {0xE6546B64}) % 4294967296,
        42::BIGINT) AS h
    FROM (SELECT DISTINCT token FROM tokens)),
tails AS (
    SELECT token, xor(xor(h, {_mix_block("len(token) // 4 * 4")}), len(token)) AS h
    FROM bodies),
mixed_once AS (SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM tails),
mixed_twice AS (SELECT token, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed_once),
features AS (
    SELECT token,
           (((xor(h, h >> 16) - (h >> 31) * 4294967296) % 2000 + 2000) % 2000)::INTEGER AS feature
    FROM mixed_twice)"""

_HASHED_WEIGHTS = f"""{_HASHED_TOKENS},
hashed AS (
    SELECT *, tf * {IDF} AS weight FROM (
        SELECT file_name, feature, count(*) AS tf, count(*) OVER (PARTITION BY feature) AS doc_freq
        FROM tokens JOIN features USING (token) GROUP BY file_name, feature))"""

_HASHED_VECTORS = "SELECT file_name, feature, weight FROM hashed"
_TERM_VECTORS = "SELECT file_name, term, weight FROM term_weights"
_BOOK_PAIRS = """
    SELECT x.file_name, y.file_name FROM corpus x JOIN corpus y ON x.file_name <> y.file_name"""
_TARGET = "(SELECT min(file_name) FROM corpus)"
_TARGET_COSINES = f"""{_HASHED_WEIGHTS},
{cosines(_HASHED_VECTORS, f"{_BOOK_PAIRS} WHERE x.file_name = {_TARGET}")}"""
_TARGET_LIST_COSINES = f"""{TERM_WEIGHTS},
{cosines(_TERM_VECTORS, f"{_BOOK_PAIRS} WHERE x.file_name IN (FROM target_books)")}"""
_SIMILAR_PAIRS = f"""{TERM_WEIGHTS}, {cosines(_TERM_VECTORS, _BOOK_PAIRS)},
similar_pairs AS MATERIALIZED (SELECT * FROM cosines WHERE round(similarity, 6) >= 0.8)"""


def _author_vectors_sql(books: str) -> str:
    return f"""
    SELECT author, term, sum(weight)
    FROM term_weights JOIN {books} USING (file_name) GROUP BY ALL"""


LIMIT_CORPUS = "SELECT file_name, text FROM corpus ORDER BY file_name LIMIT 50"

CLEAN_TEXT = f"SELECT file_name, {CLEANED_TEXT} AS clean_text FROM corpus"

TOKENIZE_DOCUMENTS = f"""
SELECT file_name, place::INTEGER AS position, token
FROM {unnest_with_position("corpus", "file_name", TOKEN_LIST, "token")}"""

BOOK_TOKENS = f"""
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY position))::INTEGER AS position, token
FROM ({TOKENIZE_DOCUMENTS}) WHERE token NOT IN {STOP_LIST}"""

HASHED_TF = f"WITH {_HASHED_WEIGHTS} SELECT file_name, feature, tf FROM hashed"

HASHED_IDF = f"""
WITH {_HASHED_WEIGHTS}
SELECT *, {IDF} AS idf FROM (
    SELECT feature::INTEGER AS feature, count(file_name) AS doc_freq
    FROM range(2000) every_feature(feature) LEFT JOIN hashed USING (feature) GROUP BY ALL)"""

HASHED_TFIDF = (
    f"WITH {_HASHED_WEIGHTS} SELECT file_name, feature, tf, weight FROM hashed"
)

HASH_COLLISIONS = f"""
WITH {_HASHED_TOKENS},
counts AS (
    SELECT feature, token, count(*) AS uses FROM tokens JOIN features USING (token) GROUP BY ALL)
SELECT feature, count(*) AS distinct_tokens, sum(uses)::BIGINT AS occurrences,
       first(token ORDER BY uses DESC, token) AS top_token, max(uses) / sum(uses) AS top_share
FROM counts GROUP BY feature"""

COSINE_TO_TARGET = (
    f"WITH {_TARGET_COSINES} SELECT b AS file_name, similarity FROM cosines"
)

SIMILARITY_JOB = f"""
WITH {_TARGET_COSINES}
SELECT rank, b AS file_name, similarity, a AS target, (SELECT count(*) FROM corpus) AS total_books
FROM cosines WHERE rank <= 5"""

SIMILARITY_SUMMARY = f"""
WITH {_TARGET_COSINES}
SELECT 'statistics' AS section, 1 AS position, 'total_books' AS label, count(*)::DOUBLE AS value
FROM corpus
UNION ALL SELECT 'statistics', 2, 'features', 2000
UNION ALL SELECT 'target', 1, file_name, NULL FROM corpus WHERE file_name = {_TARGET}
UNION ALL SELECT 'neighbours', rank, b, round(similarity, 4) FROM cosines WHERE rank <= 5"""

NEAREST_BOOKS_FOR_ALL = f"""
WITH {_HASHED_WEIGHTS}, {cosines(_HASHED_VECTORS, _BOOK_PAIRS)}
SELECT a AS file_name, rank, b AS neighbour, similarity FROM cosines WHERE rank <= 5"""

TERM_TFIDF_JOB = f"WITH {TERM_WEIGHTS} SELECT * FROM term_weights"

BOOK_KEYWORDS = f"""
WITH {TERM_WEIGHTS}
SELECT file_name, {rank_column("round(weight, 6) DESC, term", "file_name")}, term, weight
FROM term_weights WHERE weight > 0 QUALIFY rank <= 10"""

SIMILAR_BOOKS_FOR_TARGETS = f"""
WITH {_TARGET_LIST_COSINES}
SELECT a AS target, rank, b AS file_name, similarity FROM cosines WHERE rank <= 5"""

SIMILARITY_EXPLAINED = f"""
WITH {_TARGET_LIST_COSINES},
parts AS (
    SELECT a AS target, b AS neighbour, x.feature AS term, x.weight * y.weight AS contribution
    FROM cosines JOIN unit x ON x.id = a JOIN unit y ON y.id = b AND y.feature = x.feature
    WHERE rank = 1)
SELECT target, {rank_column("round(contribution, 9) DESC, term", "target")},
       neighbour, term, contribution
FROM parts QUALIFY rank <= 10"""

SIMILAR_AUTHORS = f"""
WITH {TERM_WEIGHTS}, {CATALOGUE},
authors AS (SELECT DISTINCT author FROM catalogue),
{cosines(_author_vectors_sql("catalogue"), "FROM authors x JOIN authors y ON x.author <> y.author")}
SELECT a AS author, rank, b AS neighbour, similarity FROM cosines WHERE rank <= 5"""

CLOSEST_INFLUENCERS = f"""
WITH {TERM_WEIGHTS}, {network()},
{cosines(_author_vectors_sql("dated"), "SELECT influenced, influencer FROM edges")}
SELECT a AS influenced, rank, b AS influencer, similarity FROM cosines WHERE rank <= 3"""

SIMILAR_BOOK_PAIRS = f"""
WITH {_SIMILAR_PAIRS} SELECT a AS file_a, b AS file_b, similarity FROM similar_pairs WHERE a < b"""

RELATED_BOOK_GROUPS = f"""
WITH RECURSIVE {_SIMILAR_PAIRS},
connected(file_name, other) AS (
    SELECT file_name, file_name FROM corpus
    UNION
    SELECT file_name, b FROM connected JOIN similar_pairs ON a = other)
SELECT file_name, min(other) AS group_name, count(*) AS group_size FROM connected GROUP BY ALL"""
