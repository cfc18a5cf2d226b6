"""Test that approximate queries match brute-force results within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from shelfscope.operators import approximate_neighbours, sketches
from shelfscope.operators.editions import Editions
from shelfscope.queries import common_sql, estimates, similarity
from shelfscope.sources.library import Library
from tests import brute_force
from tests.comparing import rows, run_reference_sql
from tests.libraries import generate_edge_case_tables, generate_words, write_library
from tests.written import measure_shuffle_write


@pytest.fixture(scope="module", params=["awkward", "sample"])
def folder(request, tmp_path_factory, sample_libraries):
    if request.param == "sample":
        return str(sample_libraries / "sf0.01")
    return write_library(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def catalogue(folder):
    return run_reference_sql(
        f"WITH {common_sql.CATALOGUE} FROM catalogue", folder
    ).to_pylist()


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    texts_by_year = defaultdict(list)
    for book in catalogue(folder):
        texts_by_year[book["year"]].append(book["text"])
    actual = rows(estimates.approx_vocabulary_size(spark, folder))
    assert [row[0] for row in actual] == sorted(texts_by_year.keys() - {None})
    seen = set()
    for year, num_books, distinct_words, total_vocabulary in actual:
        vocabulary = set(brute_force.words(" ".join(texts_by_year[year])))
        seen |= vocabulary
        assert num_books == len(texts_by_year[year])
        assert distinct_words == pytest.approx(len(vocabulary), rel=0.05, abs=2)
        assert total_vocabulary == pytest.approx(len(seen), rel=0.05, abs=2)


def test_sketches_merge_across_year_range(spark, folder):
    texts = [
        book["text"] for book in catalogue(folder) if book["year"] in range(1990, 2002)
    ]
    sketches_df = sketches.vocabulary_sketches(Library(spark, folder).books())
    estimate = (
        sketches.estimate_vocabulary_between(sketches_df, 1990, 2001)
        .first()
        .distinct_words
    )
    assert estimate == pytest.approx(
        len(set(brute_force.words(" ".join(texts)))), rel=0.05
    )


def assert_frequent_bigrams(actual, texts, support, error):
    sequences = [brute_force.words(text) for text in texts]
    counts = Counter(
        f"{a} {b}" for words in sequences for a, b in zip(words, words[1:])
    )
    total = counts.total()
    assert {row[0] for row in actual} >= {
        bigram for bigram, n in counts.items() if n >= support * total
    }
    for bigram, estimate, total_bigrams in actual:
        assert total_bigrams == total and counts[bigram] >= (support - error) * total
        assert abs(estimate - counts[bigram]) <= error * total


def test_frequent_bigrams(spark, folder):
    actual = rows(estimates.approx_frequent_bigrams(spark, folder))
    assert_frequent_bigrams(
        actual, [book["text"] for book in catalogue(folder)], 2e-4, 1e-4
    )


def test_frequent_bigrams_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    weights = [1 / rank**1.2 for rank in range(1, 501)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=2000)) for _ in range(40)]
    books_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = rows(sketches.frequent_bigrams(books_df, support=0.01, error=0.005))
    assert actual
    assert_frequent_bigrams(actual, texts, 0.01, 0.005)


def test_length_quantiles_are_within_half_a_percentile(spark, folder):
    lengths = defaultdict(list)
    for book in catalogue(folder):
        lengths[book["language"]].append(len(brute_force.raw_words(book["text"])))
    actual = rows(estimates.approx_book_length_quantiles(spark, folder))
    assert len(actual) == 5 * len(lengths.keys() - {None})
    for language, percentile, num_books, length in actual:
        min_rank = max(math.floor((percentile - 0.5) * num_books / 100), 1)
        max_rank = math.ceil((percentile + 0.5) * num_books / 100)
        assert num_books == len(lengths[language])
        assert length in sorted(lengths[language])[min_rank - 1 : max_rank]


def assert_near_neighbours(actual, library, k, min_quality):
    books = catalogue(library.folder)
    book_index = {book["file_name"]: i for i, book in enumerate(books)}
    cosines = brute_force.term_cosines(
        [book["text"] for book in books], library.stop_words()
    )
    np.fill_diagonal(cosines, 0)
    neighbours_by_book = defaultdict(list)
    for file_name, rank, neighbour, score in actual:
        assert (
            0
            < score
            == pytest.approx(
                cosines[book_index[file_name], book_index[neighbour]], rel=1e-9
            )
        )
        neighbours_by_book[file_name].append((-round(score, 6), neighbour))
        assert rank == len(neighbours_by_book[file_name]) <= k
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours_by_book.values())
    assert sum(row[3] for row in actual) >= min_quality * np.sort(cosines)[:, -k:].sum()


def test_approximate_neighbours_reach_90_percent_of_exact_similarity(spark, folder):
    actual = rows(similarity.approx_nearest_books(spark, folder))
    assert_near_neighbours(actual, Library(spark, folder), 5, 0.9)


def test_search_expands_when_quality_check_fails(spark, sample_libraries, monkeypatch):
    monkeypatch.setattr(approximate_neighbours, "_first_effort", lambda *_: (0.1, 2))
    library = Library(spark, str(sample_libraries / "sf0.01"))
    editions = Editions(library.books(), library.stop_words())
    search = approximate_neighbours._search
    with patch.object(approximate_neighbours, "_search", wraps=search) as spy:
        actual = rows(
            approximate_neighbours.approximate_nearest_books(
                editions, k=1, quality=0.99
            )
        )
    assert spy.call_count > 1
    assert_near_neighbours(actual, library, 1, 0.99)


def test_search_handles_duplicates_and_books_sharing_only_low_weight_terms(
    spark, tmp_path
):
    rng = random.Random(1)
    shared_terms = generate_words(600, "l")
    texts = [
        " ".join(generate_words(30, prefix) * 4 + rng.sample(shared_terms, 150))
        for prefix in shared_terms[:120]
    ]
    corpus = [(f"b{i}", text) for i, text in enumerate(texts + texts[:1] * 60)]
    folder = write_library(tmp_path, corpus=corpus)
    actual = rows(similarity.approx_nearest_books(spark, folder))
    assert_near_neighbours(actual, Library(spark, folder), 5, 0.9)


def test_champion_lists_are_not_shuffled_per_book(spark, tmp_path):
    rng = random.Random(2)
    words = generate_words(300, "w")
    corpus = [(f"b{i}", " ".join(rng.choices(words, k=200))) for i in range(600)]
    library = Library(spark, write_library(tmp_path, corpus=corpus))
    editions = Editions(library.books(), library.stop_words())
    search = approximate_neighbours.approximate_nearest_books
    actual, shuffle_bytes = measure_shuffle_write(spark, lambda: rows(search(editions)))
    assert_near_neighbours(actual, library, 5, 0.9)
    assert (
        0 < shuffle_bytes < 4 * 16 * sum(len(set(text.split())) for _, text in corpus)
    )


def test_search_finds_long_books_with_low_weight_terms_in_one_pass(spark, tmp_path):
    rng = random.Random(3)
    words = generate_words(500, "w")
    texts = [rng.sample(words, 50) for _ in range(800)] + [
        rng.sample(words, 450) for _ in range(8)
    ]
    corpus = [(f"b{i}", " ".join(text)) for i, text in enumerate(texts)]
    folder = write_library(tmp_path, corpus=corpus)
    search = approximate_neighbours._search
    with patch.object(approximate_neighbours, "_search", wraps=search) as spy:
        actual = rows(similarity.approx_nearest_books(spark, folder))
    assert_near_neighbours(actual, Library(spark, folder), 5, 0.9)
    assert spy.call_count == 1
