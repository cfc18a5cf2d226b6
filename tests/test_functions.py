"""Test tokenizers, header field extraction, decoding and array element counts."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import array, col, struct

from shelfscope.functions import decoding, headers, text
from shelfscope.functions.arrays import element_counts
from shelfscope.sources.library import read_stop_words
from tests import brute_force


def evaluate(spark, column, values, schema="text string"):
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row[0] for row in df.select(column).collect()]


def test_tokenizers_split_same_text_differently(spark):
    tokenizations = array(
        text.raw_words("text"),
        text.words("text"),
        text.terms("text", []),
        text.tokens("text"),
    )
    assert evaluate(spark, tokenizations, ["Don't, café 42"]) == [
        [
            ["Don't,", "café", "42"],
            ["dont", "caf"],
            ["don", "t", "caf"],
            ["don", "t", "", "caf"],
        ]
    ]


def test_only_trailing_empty_tokens_are_dropped(spark):
    texts = [" A  b\nc \n", "", "   ", "42", None]
    expected = [["", "a", "", "b", "c"], [""], [], [], []]
    assert evaluate(spark, text.tokens("text"), texts) == expected


def test_words_drops_non_ascii_letters_before_lowercasing(spark):
    assert evaluate(spark, text.words("text"), ["\u212a İs a\vB"]) == [["s", "a\vb"]]


def test_extracts_header_fields(spark):
    cases = {
        "Title: Sea\nAuthor: Ann\nRelease Date: May 3, 2004 [EBook #11]\n": (
            ("Sea", "Ann", "May 3, 2004 ", 2004, 2004)
        ),
        "body only": (None, None, "", None, None),
        "Title:\nAuthor: Bo\nbody": ("Author: Bo", "Bo", "", None, None),
        "Release Date: unknown [EBook #12345]\n": (None, None, "unknown ", None, 1234),
        "Release date: May 1, 2001\nAuthor: Di": (None, None, "", None, None),
        "Author: Ed \nRelease Date:\nJune 1999\nbody": (
            None,
            "Ed ",
            "June 1999",
            1999,
            None,
        ),
        "Original Title: Old\nTitle: New\n": ("Old", None, "", None, None),
    }
    date_columns = [headers.release_date(), headers.year(), headers.loose_year()]
    fields = struct(
        headers.extract_header_field("title"),
        headers.extract_header_field("author"),
        *date_columns
    )
    assert [tuple(row) for row in evaluate(spark, fields, cases)] == list(
        cases.values()
    )


def test_decoding_matches_python_on_malformed_bytes(spark):
    # Synthetic, deliberately malformed byte strings.
    rng = random.Random(0)
    alphabet = b"A\n\x80\x8f\x90\xa0\xbb\xbf\xc0\xc2\xe0\xe9\xed\xef\xf0\xf4\xf5\xff"
    contents = [bytes(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(5000)]
    decoded = evaluate(
        spark, decoding.decode(col("content")), contents, "content binary"
    )
    assert decoded == [brute_force.decoded(content) for content in contents]


def test_counts_non_null_array_elements(spark):
    arrays = [None, [], [None], ["a"], ["b", "", "a", None, "b", "", "b"]]
    actual = evaluate(
        spark, element_counts(col("items"), "item"), arrays, "items array<string>"
    )
    expected = [
        Counter(item for item in items or [] if item is not None) for items in arrays
    ]
    assert [[tuple(entry) for entry in entries] for entries in actual] == [
        sorted(counts.items()) for counts in expected
    ]
