"""Test that context profiles are exact and shuffle one row per token rather than per word pair."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from shelfscope.models import embeddings
from tests import brute_force
from tests.libraries import generate_words
from tests.written import get_max_partition_rows, measure_shuffle_write


@pytest.mark.parametrize("places_per_task", [250_000, 2000])
def test_profiles_are_exact_and_shuffle_tokens_once(
    spark, monkeypatch, places_per_task
):
    monkeypatch.setattr(embeddings, "PLACES_PER_TASK", places_per_task, raising=False)
    words = generate_words(1000, "w")
    # Skew the data so that the first word accounts for a sixth of all tokens.
    books = np.random.default_rng(0).integers(-200, len(words), (100, 300)).clip(min=0)
    terms_df = spark.createDataFrame(
        [([words[n] for n in book],) for book in books], ["terms"]
    )
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: embeddings._context_profiles(terms_df, 4, 20).collect()
    )

    cooccurrences = np.zeros((len(words), len(words)))
    counts = np.bincount(books.ravel())
    for offset in range(1, 5):
        np.add.at(cooccurrences, (books[:, offset:], books[:, :-offset]), 1)
    cooccurrences = cooccurrences + cooccurrences.T
    lift = (
        cooccurrences
        / cooccurrences.sum(axis=1, keepdims=True)
        / (counts**0.75 / (counts**0.75).sum())
    )
    hashes = np.ravel(
        spark.createDataFrame(zip(words), ["w"]).select(xxhash64("w")).collect()
    )
    projection = np.sign(hashes)[:, None] * np.eye(1024)[hashes % 1024]
    expected = (
        brute_force.normalize_rows(np.log(lift.clip(min=1)) @ projection)
        * (counts >= 20)[:, None]
    )
    profiles = np.zeros_like(expected)
    for word, features, weights in actual:
        profiles[words.index(word), features] = weights
    np.testing.assert_allclose(profiles, expected, atol=1e-12)
    assert 0 < shuffle_bytes < 80 * books.size


def test_tokens_per_map_task_are_bounded(spark, monkeypatch):
    books = np.random.default_rng(0).choice(generate_words(50, "w"), (100, 50)).tolist()
    terms_df = spark.createDataFrame(
        zip([*books, [], None]), "terms array<string>"
    ).coalesce(1)
    expected = sorted(embeddings._context_profiles(terms_df, 4, 1).collect())
    monkeypatch.setattr(embeddings, "PLACES_PER_SENDER", 500, raising=False)
    with patch.object(embeddings, "_meetings", wraps=embeddings._meetings) as spy:
        actual = sorted(embeddings._context_profiles(terms_df, 4, 1).collect())
    assert get_max_partition_rows(spy.call_args.args[0]) < 2 * 500
    assert [tuple(row) for row in actual] == [
        (*row[:2], pytest.approx(row[2])) for row in expected
    ]


def test_long_words_do_not_inflate_shuffle_size(spark):
    rng = np.random.default_rng(0)
    # Use random letters so that the synthetic words do not compress.
    words = [
        "".join(letters) for letters in rng.choice(list("abcdefghijklmnop"), (2000, 16))
    ]
    books = rng.choice(words, (100, 400))
    terms_df = spark.createDataFrame(zip(books.tolist()), "terms array<string>")
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: embeddings._context_profiles(terms_df, 4, 1).collect()
    )
    assert sorted(row.id for row in actual) == np.unique(books).tolist()
    assert 0 < shuffle_bytes < 100 * books.size


def test_profiles_match_when_word_ids_cannot_be_broadcast(spark, request):
    books = np.random.default_rng(0).choice(generate_words(50, "w"), (10, 30)).tolist()
    terms_df = spark.createDataFrame(
        zip([*books, books[0], [], None]), "terms array<string>"
    )
    expected = sorted(embeddings._context_profiles(terms_df, 4, 3).collect())
    request.getfixturevalue("at_scale")
    actual = sorted(embeddings._context_profiles(terms_df, 4, 3).collect())
    assert [tuple(row) for row in actual] == [
        (*row[:2], pytest.approx(row[2])) for row in expected
    ]
