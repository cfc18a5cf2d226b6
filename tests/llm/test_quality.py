"""Tests for the quality classifier on held-out documents and synthetic data with known patterns."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.llm import additive_model, quality, queries
from shelfscope.llm.quality_features import FEATURES, extract_text_features
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    sorted_rows,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labelled():
    """Return rows with clean text for even IDs and deliberately degraded text for odd IDs."""
    rng = random.Random(0)
    texts = [generate_text(rng, 80) for _ in range(200)]
    texts[1::2] = [text.upper().replace(" ", "!! ") for text in texts[1::2]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def model(spark, labelled):
    label_rows = [(n, 1 - n % 2) for n, _ in labelled]
    edge_case_labels = [(None, 1), (0, None), (2, 7), (4, 0), (6, 1), (999, 1)]
    return quality.train(
        documents(spark, labelled + labelled[:3]),
        labels(spark, label_rows + edge_case_labels),
    )


def test_features_match_hand_computed_values():
    _, row, _ = extract_text_features(pa.array(["", "Ha Ha ha!\n\n12 # é", "ha!"]))
    features = dict(zip(FEATURES, row))
    expected = {
        "upper_case_share": 2 / 18,
        "non_ascii_share": 2 / 18,
        "symbol_share": 1 / 18,
        "words": 6,
        "word_length": 2,
        "distinct_word_share": 5 / 6,
        "top_word_share": 2 / 6,
        "doubled_word_share": 1 / 6,
        "lines": 2,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not extract_text_features(pa.array([""])).any()


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    targets = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(fitted_model):
        return np.mean(
            (fitted_model.probabilities(features[3000:]) > 0.5) == targets[3000:]
        )

    pairwise_model = additive_model.fit(features[:3000], targets[:3000], pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(additive_model.fit(features[:3000], targets[:3000], pairs=0))
        < 0.6
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = generate_edge_case_rows()
    row_scores = [
        model.probabilities(extract_text_features(pa.array([text or ""])))[0]
        for _, text in rows
    ]
    assert all(0 <= score <= 1 for score in row_scores)
    expected = [(doc_id, float(score)) for (doc_id, _), score in zip(rows, row_scores)]
    assert sorted_rows(quality.score(documents(spark, rows), model)) == sorted_rows(
        expected
    )


def test_filter_retains_high_quality_documents_with_all_columns(spark, labelled, model):
    docs_df = documents(spark, labelled)
    assert sorted_rows(quality.filter_by_quality_score(docs_df, model)) == sorted_rows(
        docs_df.filter("doc_id % 2 = 0")
    )


def test_training_respects_max_training_rows(spark, labelled, monkeypatch):
    monkeypatch.setattr(additive_model, "fit", lambda rows, _: len(rows))
    labels_df = labels(spark, [(n, n % 2) for n, _ in labelled])
    assert (
        quality.train(documents(spark, labelled * 2), labels_df, max_training_rows=30)
        == 30
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    empty_model = quality.train(empty_df, labels(spark, []))
    assert quality.score(empty_df, empty_model).collect() == []
    assert sorted_rows(quality.score(documents(spark, [(1, None)]), empty_model)) == [
        (1, 0.5)
    ]


def test_accuracy_on_held_out_documents(spark, sample_libraries):
    folder = sample_libraries / "sf0.1"
    label_columns = pq.read_table(folder / "labels.parquet").to_pydict()
    true_labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    result_rows = queries.quality_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result_rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 50 and np.mean(np.equal(predictions, label)) >= 0.9


def test_training_excludes_held_out_labels(spark, labelled, tmp_path):
    held_out_labels = [
        (n, 1 - n % 2) for n, _ in labelled if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    labels(spark, held_out_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        queries.train_quality_model(
            spark, documents(spark, labelled), str(tmp_path)
        ).terms
        == []
    )
