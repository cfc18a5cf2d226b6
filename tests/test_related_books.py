"""Test that similar pairs and groups are exact and shuffle size does not grow with the tile count."""

import random

import numpy as np
import pytest

from shelfscope.operators import related_books
from shelfscope.operators.editions import Editions
from shelfscope.plans import joins
from tests import brute_force
from tests.comparing import rows
from tests.libraries import generate_words
from tests.written import measure_shuffle_write


@pytest.fixture(scope="module")
def series(spark):
    """Return editions for synthetic series of overlapping books, and their cosine similarity matrix."""
    rng = random.Random(0)
    vocabulary = generate_words(500, "w")
    word_sequences = [rng.sample(vocabulary, 150) for _ in range(80)]
    texts = [
        " ".join(words[start : start + 100])
        for words in word_sequences
        for start in (0, 20, 35, 40)
    ]
    books = [(f"{index:03d}", text) for index, text in enumerate(texts)]
    editions = Editions(spark.createDataFrame(books, ["file_name", "text"]), [])
    return editions, brute_force.term_cosines(texts, [])


@pytest.fixture
def in_many_blocks(series, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_SIZE", 20)
    monkeypatch.setattr(series[0], "block_count", 16, raising=False)
    return series


def test_similar_pairs_shuffle_is_bounded_by_vector_size(spark, in_many_blocks):
    editions, cosines = in_many_blocks
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: rows(related_books.similar_book_pairs(editions))
    )
    expected_mask = np.triu(cosines.round(6) >= 0.8, 1)
    assert [[int(a), int(b)] for a, b, _ in actual] == np.argwhere(
        expected_mask
    ).tolist()
    np.testing.assert_allclose([row[2] for row in actual], cosines[expected_mask])
    assert 0 < shuffle_bytes < 16 * 100 * len(cosines)


def test_related_groups_shuffle_is_bounded_by_vector_size(spark, in_many_blocks):
    editions, cosines = in_many_blocks
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: rows(related_books.related_book_groups(editions))
    )
    reachable = np.isfinite(brute_force.hop_counts(cosines.round(6) >= 0.8))
    assert [(int(row[1]), row[2]) for row in actual] == list(
        zip(reachable.argmax(1), reachable.sum(1))
    )
    assert 0 < shuffle_bytes < 16 * 100 * len(cosines)


def test_scoring_candidate_pairs_shuffles_only_their_vectors(spark, series):
    editions, cosines = series
    edition_ids = [edition_id for _, edition_id, _ in rows(editions.books)]
    pairs_df = spark.createDataFrame(
        [(edition_ids[0], other_id) for other_id in edition_ids[1:4]], "a long, b long"
    )
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: rows(editions.cosines(pairs_df))
    )
    assert {b: score for _, b, score in actual} == pytest.approx(
        dict(zip(edition_ids[1:], cosines[0, 1:4]))
    )
    assert 0 < shuffle_bytes < 100 * len(cosines)
