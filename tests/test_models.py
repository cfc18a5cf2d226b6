"""Test the models against held-out books, exact linear algebra and synthetic ground truth."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfscope.jobs import models
from shelfscope.models import centroids, clusters
from shelfscope.sources.library import Library
from tests import brute_force
from tests.comparing import rows
from tests.libraries import (
    STOP_WORDS,
    generate_edge_case_tables,
    generate_words,
    write_library,
)

TOPIC_WORDS = {
    topic: [topic + letter for letter in "abcdefghijkl"]
    for topic in ("sea", "war", "tea")
}


@pytest.fixture(scope="module")
def sample(spark, sample_libraries):
    return Library(spark, str(sample_libraries / "sf0.1"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Library(
        spark,
        write_library(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
    )


@pytest.fixture(scope="module")
def themed(spark, tmp_path_factory):
    """Return a library of synthetic single-topic books, plus one book with no terms."""
    rng = random.Random(0)
    corpus = [
        (f"{topic}{i}", " ".join(rng.choices(words, k=60)) + "." * i)
        for topic, words in TOPIC_WORDS.items()
        for i in range(20)
    ]
    folder = write_library(
        tmp_path_factory.mktemp("themed"), corpus=[*corpus, ("blank", "42")]
    )
    return Library(spark, folder)


def train(job, library, output, *args):
    return job(
        library.spark, library.path("corpus"), str(output), library.stop_words(), *args
    )


def apply_saved_model(model_type, library, output):
    books_df = library.books()
    stop_words = library.stop_words()
    return rows(
        models.apply_model(library.spark, model_type, str(output), books_df, stop_words)
    )


def evaluation(output):
    return pq.read_table(output / "evaluation").to_pylist()[0]


def unit_vectors(library, names):
    counts = brute_force.hashed_counts(library.folder, names)
    return brute_force.normalize_rows(counts * brute_force.compute_idf(counts))


def test_predicts_subjects_of_held_out_books(sample, tmp_path):
    predictions = rows(
        train(models.train_subjects, sample, tmp_path, sample.path("book_subjects"))
    )
    labels = set(rows(sample.table("book_subjects").dropna()))
    labelled_books = {name for name, _ in labels}
    test_predictions = [
        (name, predicted) for name, held_out, predicted in predictions if held_out
    ]
    is_correct = [
        (name, predicted) in labels
        for name, predicted in test_predictions
        if name in labelled_books
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.6
    assert evaluation(tmp_path) == {
        "held_out_books": len(is_correct),
        "accuracy": np.mean(is_correct),
    }
    assert apply_saved_model("subjects", sample, tmp_path) == [
        (row[0], row[2]) for row in predictions
    ]


def test_held_out_labels_do_not_leak_into_training(spark, themed, tmp_path):
    corpus = rows(themed.table("corpus"))
    subjects = [
        (name, "Secret" if len(text) % 5 == 0 else name[:3]) for name, text in corpus
    ]
    library = Library(
        spark, write_library(tmp_path, corpus=corpus, book_subjects=subjects)
    )
    labels_path = library.path("book_subjects")
    predictions = rows(
        train(models.train_subjects, library, tmp_path / "out", labels_path)
    )
    assert sum(held_out for _, held_out, _ in predictions) == 12
    assert [row[2] for row in predictions] == ["sea"] + [
        name[:3] for name, _ in corpus[1:]
    ]


def test_predicts_authors_of_held_out_books(spark, sample, tmp_path):
    predictions = rows(
        models.train_authors(spark, sample.path("corpus"), str(tmp_path))
    )
    candidates = pq.read_table(tmp_path / "model" / "labels")
    assert min(candidates["books"].to_pylist()) == 5
    authors = set(candidates["label"].to_pylist())
    assert all((row[1] is None or row[2]) and row[3] in authors for row in predictions)
    is_correct = [
        author == predicted
        for _, author, _, predicted in predictions
        if author in authors
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.5
    assert evaluation(tmp_path) == {
        "held_out_books": len(is_correct),
        "accuracy": np.mean(is_correct),
    }


def test_author_name_is_excluded_from_features(spark, tmp_path):
    corpus = [
        (f"{name}{n}", f"Author: {name}\nby {name}: {word}" + "." * n)
        for name, word in (("Ann", "sea"), ("Bo", "war"))
        for n in range(10)
    ]
    library = Library(spark, write_library(tmp_path, corpus=corpus))
    models.train_authors(spark, library.path("corpus"), str(tmp_path / "out"))
    assert sorted(pq.read_table(tmp_path / "out/model/votes")["term"].to_pylist()) == [
        "sea",
        "war",
    ]


def test_centroid_classifier_uses_all_weights_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(centroids, "BOOKS_PER_BLOCK", 16)
    monkeypatch.setattr(centroids, "LABELS_PER_BLOCK", 8)
    rng = np.random.default_rng(0)
    vocabulary = np.array(generate_words(60, "w"))
    has_term = rng.random((300, 60)) < 0.3
    labels = np.arange(200) % 30
    terms = [vocabulary[row].tolist() for row in has_term]
    train_df = spark.createDataFrame(
        zip(labels.tolist(), terms), "label int, terms array<string>"
    )
    test_df = spark.createDataFrame(
        enumerate(terms[200:]), "file_name int, terms array<string>"
    )
    predictions = rows(
        centroids.CentroidClassifier.train(train_df, str(tmp_path)).predict(test_df)
    )

    weighted = brute_force.normalize_rows(has_term[:200]) * brute_force.compute_idf(
        has_term[:200]
    )
    means = brute_force.normalize_rows(
        np.array([weighted[labels == n].sum(axis=0) for n in range(30)])
    )
    assert predictions == list(enumerate((has_term[200:] @ means.T).argmax(axis=1)))


def test_predicts_years_of_held_out_books(sample, tmp_path):
    predictions = rows(train(models.train_years, sample, tmp_path))
    errors = [
        abs(predicted - year)
        for _, year, _, predicted in predictions
        if year is not None
    ]
    metrics = evaluation(tmp_path)
    assert metrics["held_out_books"] == len(errors) >= 100
    assert metrics["median_error"] == np.median(errors)
    assert np.median(errors) <= 0.75 * metrics["error_of_guessing_the_median"]


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_clustering_reduces_inertia_and_reports_centroid_distances(
    request, tmp_path, name
):
    library = request.getfixturevalue(name)
    actual = rows(train(models.train_clusters, library, tmp_path))
    names, cluster_ids, distances = map(np.array, zip(*actual))
    points = unit_vectors(library, names)
    is_nonzero = points.any(axis=1)
    assert all(
        value is None for value in [*cluster_ids[~is_nonzero], *distances[~is_nonzero]]
    )

    points, cluster_ids = points[is_nonzero], cluster_ids[is_nonzero].astype(int)
    means = [
        points[cluster_ids == cluster].mean(axis=0)
        for cluster in range(cluster_ids.max() + 1)
    ]
    centroid_distances = np.column_stack(
        [np.linalg.norm(points - mean, axis=1) for mean in means]
    )
    assigned_distances = centroid_distances[np.arange(len(points)), cluster_ids]
    np.testing.assert_allclose(
        distances[is_nonzero].astype(float), assigned_distances, atol=1e-9
    )
    assert (
        len(means) <= 10
        and np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-12)
        >= 0.95
    )
    assert (assigned_distances**2).sum() <= 0.95 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    predicted_distances = [
        row[2]
        for row in apply_saved_model("clusters", library, tmp_path)
        if row[1] is not None
    ]
    np.testing.assert_allclose(
        predicted_distances, centroid_distances.min(axis=1), atol=1e-9
    )


@pytest.mark.parametrize("books", [4, 100])
def test_latent_vectors_match_exact_svd(spark, tmp_path, books):
    corpus = generate_edge_case_tables()["corpus"][:books]
    stop_words = [(word,) for word in STOP_WORDS]
    library = Library(
        spark, write_library(tmp_path, corpus=corpus, stop_words=stop_words)
    )
    actual = rows(train(models.train_latent, library, tmp_path / "out"))
    names = sorted(dict(corpus))
    assert [row[:2] for row in actual] == [
        (name, k) for name in names for k in range(1, 11)
    ]

    left_vectors, singular_values, _ = np.linalg.svd(
        unit_vectors(library, names), full_matrices=False
    )
    expected = np.pad(left_vectors * singular_values, [(0, 0), (0, 10)])[:, :10]
    values = np.reshape([row[2] for row in actual], (-1, 10))
    signs = np.sign((values * expected).sum(axis=0))
    np.testing.assert_allclose(values * signs, expected, atol=1e-8)
    assert not values[:, len(names) :].any()
    assert apply_saved_model("latent", library, tmp_path / "out") == actual


def test_topic_model_recovers_synthetic_topics(themed, tmp_path):
    actual = rows(train(models.train_topics, themed, tmp_path, 6))
    for mixtures in (actual, apply_saved_model("topics", themed, tmp_path)):
        assert len(mixtures) == 61 * 6
        for start in range(0, len(mixtures), 6):
            mixture = mixtures[start : start + 6]
            assert sum(row[2] for row in mixture) == pytest.approx(1)
            name, _, _, top_terms = max(mixture, key=lambda row: row[2])
            assert name == "blank" or {term[:3] for term in top_terms.split()} == {
                name[:3]
            }


def get_dominant_topics(mixtures):
    return {row[0]: row for row in sorted(mixtures, key=lambda row: row[2])}


def test_topic_model_recovers_topic_of_rare_terms(spark, tmp_path):
    rng = random.Random(0)
    common = generate_words(9000, "c")
    rare = generate_words(12, "rare")
    corpus = [(f"common{n}", " ".join(rng.sample(common, 3000))) for n in range(60)]
    corpus += [(f"rare{n}", " ".join(rng.sample(rare, 8))) for n in range(5)]
    library = Library(spark, write_library(tmp_path, corpus=corpus))
    dominant_topics = get_dominant_topics(
        rows(train(models.train_topics, library, tmp_path / "out", 4))
    )
    assert dominant_topics.keys() == dict(corpus).keys()
    for name, (_, _, proportion, top_terms) in dominant_topics.items():
        assert proportion > 0.25 and {term[0] for term in top_terms.split()} == {
            name[0]
        }


def test_dominant_topics_align_with_subject_labels(sample, tmp_path):
    dominant_topics = get_dominant_topics(
        rows(train(models.train_topics, sample, tmp_path))
    )
    labels = set(rows(sample.table("book_subjects").dropna()))
    counts = Counter(
        (dominant_topics[name][1], subject)
        for name, subject in labels
        if name in dominant_topics
    )
    majority_counts = {
        topic: count for (topic, _), count in reversed(counts.most_common())
    }
    assert sum(majority_counts.values()) / counts.total() >= 0.63


def test_every_frequent_word_in_large_vocabulary_has_neighbours(spark, tmp_path):
    rng = random.Random(0)
    topics = [generate_words(20, prefix) for prefix in generate_words(100, "")]
    texts = [" ".join(rng.choices(topic, k=6000)) for topic in topics[:-1]]
    texts.append(" ".join(rng.sample(topics[-1] * 10, 200)))
    library = Library(
        spark, write_library(tmp_path, corpus=[(t[:3], t) for t in texts])
    )
    actual = rows(train(models.train_word_vectors, library, tmp_path / "out", 1))
    assert [row[0] for row in actual] == sorted(
        word for topic in topics for word in topic
    )
    assert (
        np.mean([word[:3] == neighbour[:3] for word, _, neighbour, _ in actual]) >= 0.99
    )


def test_nearest_words_belong_to_same_topic(themed, tmp_path):
    actual = rows(train(models.train_word_vectors, themed, tmp_path))
    vocabulary = sorted(word for words in TOPIC_WORDS.values() for word in words)
    assert [row[:2] for row in actual] == [
        (word, k) for word in vocabulary for k in range(1, 6)
    ]
    assert all(
        word != neighbour and word[:3] == neighbour[:3]
        for word, _, neighbour, _ in actual
    )
