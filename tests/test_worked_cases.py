"""Test queries on small synthetic libraries against hand-computed expected rows."""

from datetime import datetime, timezone
from math import log, sqrt

import pytest

from shelfscope.cli import named_queries
from tests.libraries import START, write_library


def header(author, year, language, encoding):
    return (
        f"Author: {author}\nRelease Date: May {year}\nLanguage: {language}\n"
        f"Character set encoding: {encoding}\nbody"
    )


def march_timestamp(day):
    return datetime(2025, 3, day, tzinfo=timezone.utc)


# Ann (1990 twice, 2005) and Bo (2000) influence each other, and Ann influences Cy (2011).
METADATA_TABLES = {
    "corpus": [
        ("a", "Title: One\n" + header("Ann", 1990, "English", "UTF-8")),
        ("b", header("Ann", 1990, "English", "utf-8")),
        ("c", header("Ann", 2005, "French", "UTF-8")),
        ("d", header("Bo", 2000, "Dutch", "ASCII")),
        ("e", "Author: Cy\nRelease Date: soon [#2011]\nLanguage: on the last line"),
    ]
}

# With four books, the IDF is ln(5/4) for "whale", ln(5/3) for "ship" and ln(5/2) for "rose".
SEARCH_TABLES = {
    "corpus": [
        ("a", "the whale ship"),
        ("b", "Ship WHALE"),
        ("c", "whale"),
        ("d", "rose"),
    ],
    "stop_words": [("The",)],
}
WHALE_NORMALIZED_TFIDF = log(5 / 4) / sqrt(log(5 / 4) ** 2 + log(5 / 3) ** 2)

# Twelve bigrams: "a b" five times, "b a" four times, "a a" twice and "a c" once.
PHRASE_TABLES = {
    "corpus": [("x", "A b, a\nb a b a b a b."), ("y", "a a a c")],
    "saved_searches": [
        (1, '"b A"'),
        (2, "a a"),
        (3, "C!"),
        (4, None),
        (5, "42"),
        (6, "b a a"),
    ],
}

BOOK_LINE_TABLES = {
    "book_lines": [
        (*line, START)
        for line in [
            ("f", 9, "sea again"),
            ("f", 1, "*** END OF sea"),
            ("f", 2, "*** START OF it"),
            ("f", 3, ""),
            ("f", 5, "Sea, sea!"),
            ("f", 5, "Sea, sea!"),
            ("f", 6, None),
            ("f", 7, "*** END OF it"),
            ("g", 4, "it"),
        ]
    ],
    "saved_searches": [(1, "SEA"), (2, "sea."), (3, "it it")],
}

UPDATE_HISTORY_TABLES = {
    "corpus": [("a", "Title: Old\nbody")],
    "book_updates": [
        (update_id, file_name, text, march_timestamp(day), march_timestamp(20))
        for update_id, file_name, text, day in [
            (4, "a", "Title: New\nbody", 3),
            (1, "a", "Title: Old\nanother body", 2),
            (3, "a", None, 3),
            (3, "a", None, 3),
            (2, None, "Title: Nameless\n", 1),
        ]
    ],
}

CASES = {
    "metadata_coverage": (
        METADATA_TABLES,
        [(5, 1, 5, 4, 4, 20.0, 100.0, 80.0, 80.0, 1990, 2005)],
    ),
    "encoding_distribution": (
        METADATA_TABLES,
        [("ASCII", 1), ("UTF-8", 2), ("utf-8", 1)],
    ),
    "top_languages": (
        METADATA_TABLES,
        [(1, "English", 2), (2, "Dutch", 1), (3, "French", 1)],
    ),
    "out_degree": (METADATA_TABLES, [("Ann", 2), ("Bo", 1)]),
    "in_degree": (METADATA_TABLES, [("Ann", 1), ("Bo", 1), ("Cy", 1)]),
    "top_influencers": (
        METADATA_TABLES,
        [(1, "Ann", 1, 2), (2, "Bo", 1, 1), (3, "Cy", 1, 0)],
    ),
    "top_influenced": (
        METADATA_TABLES,
        [(1, "Ann", 1, 2), (2, "Bo", 1, 1), (3, "Cy", 1, 0)],
    ),
    "weighted_influence_edges": (
        METADATA_TABLES,
        [
            ("Ann", "Bo", 2, 10, True),
            ("Ann", "Cy", 1, 6, False),
            ("Bo", "Ann", 1, 5, True),
        ],
    ),
    "similarity_summary": (
        SEARCH_TABLES,
        [
            ("neighbours", 1, "b", 1.0),
            ("neighbours", 2, "c", 0.4003),
            ("neighbours", 3, "d", 0.0),
            ("statistics", 1, "total_books", 4.0),
            ("statistics", 2, "features", 2000.0),
            ("target", 1, "a", None),
        ],
    ),
    "nearest_books_for_all": (
        SEARCH_TABLES,
        [
            *[
                ("a", 1, "b", 1.0),
                ("a", 2, "c", WHALE_NORMALIZED_TFIDF),
                ("a", 3, "d", 0.0),
            ],
            *[
                ("b", 1, "a", 1.0),
                ("b", 2, "c", WHALE_NORMALIZED_TFIDF),
                ("b", 3, "d", 0.0),
            ],
            *[
                ("c", 1, "a", WHALE_NORMALIZED_TFIDF),
                ("c", 2, "b", WHALE_NORMALIZED_TFIDF),
                ("c", 3, "d", 0.0),
            ],
            *[("d", 1, "a", 0.0), ("d", 2, "b", 0.0), ("d", 3, "c", 0.0)],
        ],
    ),
    "similar_book_pairs": (SEARCH_TABLES, [("a", "b", 1.0)]),
    "collocations": (PHRASE_TABLES, [("a", "b", 5, log(5 * 12 / (8 * 5)))]),
    "phrase_search": (PHRASE_TABLES, [(1, "x", 4, 2), (2, "y", 2, 1), (3, "y", 1, 4)]),
    "concordance": (
        BOOK_LINE_TABLES,
        [
            ("sea", "f", 1, None, "*** END OF sea", "*** START OF it"),
            ("sea", "f", 5, "*** START OF it", "Sea, sea!", "*** END OF it"),
            ("sea", "f", 9, "*** END OF it", "sea again", None),
        ],
    ),
    "body_word_count": (
        BOOK_LINE_TABLES,
        [
            *[("again", 0, 1), ("end", 0, 2), ("it", 1, 2)],
            *[("of", 0, 3), ("sea", 2, 2), ("start", 0, 1)],
        ],
    ),
    "positional_index": (
        BOOK_LINE_TABLES,
        [
            *[
                ("again", "f", 13, 9),
                ("end", "f", 1, 1),
                ("end", "f", 9, 7),
                ("it", "f", 6, 2),
            ],
            *[
                ("it", "f", 11, 7),
                ("it", "g", 1, 4),
                ("of", "f", 2, 1),
                ("of", "f", 5, 2),
            ],
            *[
                ("of", "f", 10, 7),
                ("sea", "f", 3, 1),
                ("sea", "f", 7, 5),
                ("sea", "f", 8, 5),
            ],
            *[("sea", "f", 12, 9), ("start", "f", 4, 2)],
        ],
    ),
    "metadata_history": (
        UPDATE_HISTORY_TABLES,
        [
            ("a", 1, "Old", None, None, False, None, march_timestamp(3)),
            ("a", 2, None, None, None, True, march_timestamp(3), march_timestamp(3)),
            ("a", 3, "New", None, None, False, march_timestamp(3), None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    result = named_queries()[name](spark, write_library(tmp_path, **tables)).toArrow()
    actual = sorted(tuple(row.values()) for row in result.to_pylist())
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
