"""Test that the next-word table shuffles trigrams once and is correct with or without skew handling."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from shelfscope.operators import ngrams
from tests.comparing import rows
from tests.libraries import generate_words
from tests.written import get_max_partition_rows, measure_shuffle_write


@pytest.fixture(scope="module")
def books(spark):
    """Return synthetic books skewed towards one frequent bigram."""
    rng = random.Random(0)
    words = generate_words(100, "w") + ["of the"] * 10
    return spark.createDataFrame(
        [(" ".join(rng.choices(words, k=500)),) for _ in words], ["text"]
    )


def compute_expected_next_words(books):
    next_word_counts = defaultdict(Counter)
    for words in (row.text.split() for row in books.collect()):
        for first, second, third in zip(words, words[1:], words[2:]):
            next_word_counts[f"{first} {second}"][third] += 1
    return sorted(
        (context, rank, word, counts[word], counts[word] / counts.total())
        for context, counts in next_word_counts.items()
        if counts.total() >= 5
        for rank, word in enumerate(
            sorted(counts, key=lambda w: (-counts[w], w))[:3], 1
        )
    )


def test_trigrams_are_shuffled_once(spark, books, at_scale, monkeypatch):
    monkeypatch.setattr(ngrams, "CONTEXT_BUCKETS", 64, raising=False)
    _, baseline_bytes = measure_shuffle_write(
        spark, lambda: rows(ngrams.ngram_counts(books, 3))
    )
    actual, shuffle_bytes = measure_shuffle_write(
        spark, lambda: rows(ngrams.next_word_table(books))
    )
    assert actual == compute_expected_next_words(books)
    assert 0 < shuffle_bytes < 1.5 * baseline_bytes


def test_hot_context_uses_skew_handling(books, monkeypatch):
    monkeypatch.setattr(ngrams, "TRIGRAMS_PER_TASK", 4000)
    hot_contexts = []
    original = ngrams._crowded_followers

    def spy(trigrams_df, min_count):
        hot_contexts.extend(rows(trigrams_df.select("context").distinct()))
        return original(trigrams_df, min_count)

    monkeypatch.setattr(ngrams, "_crowded_followers", spy)
    assert rows(ngrams.next_word_table(books)) == compute_expected_next_words(books)
    assert ("of the",) in hot_contexts and len(hot_contexts) < 5


def test_trigrams_per_map_task_are_bounded(books, monkeypatch):
    monkeypatch.setattr(ngrams, "TRIGRAMS_PER_SENDER", 5000, raising=False)
    with patch.object(
        ngrams, "_gathered_followers", wraps=ngrams._gathered_followers
    ) as spy:
        assert rows(
            ngrams.next_word_table(books.coalesce(1))
        ) == compute_expected_next_words(books)
    assert get_max_partition_rows(spy.call_args.args[0]) < 2 * 5000


def test_text_is_not_reshuffled_for_hot_contexts(spark, books, monkeypatch):
    monkeypatch.setattr(ngrams, "TRIGRAMS_PER_TASK", 4000)
    monkeypatch.setattr(ngrams, "TRIGRAMS_PER_SENDER", 5000)
    with patch.object(
        ngrams, "_crowded_followers", wraps=ngrams._crowded_followers
    ) as spy:
        assert rows(ngrams.next_word_table(books)) == compute_expected_next_words(books)
    hot_trigrams, shuffle_bytes = measure_shuffle_write(
        spark, spy.call_args.args[0].collect
    )
    assert len(hot_trigrams) > 4000 and shuffle_bytes == 0
