"""Tests for nearest-neighbour search against brute-force inner products."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.llm import dimension_scan, nearest, queries
from tests.llm.corpora import sorted_rows

SCHEMA = "vec_id long, embedding array<float>, score string, list string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def recall_of(result_rows, matrix, query_ids, k):
    """Validate the structure and scores of the search results, and return their recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(result_rows):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, ranked in neighbours_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in ranked}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, sample_libraries):
    folder = sample_libraries / "sf0.1"
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    result_rows = queries.nearest_vectors(spark, str(folder)).collect()
    assert recall_of(result_rows, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "VECTORS_PER_CELL", 40)
    monkeypatch.setattr(nearest, "QUERIES_PER_CELL", 20)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(15, 32))[np.arange(1500) % 15] + 0.3 * rng.normal(
        size=(1500, 32)
    )
    matrix = (matrix * rng.uniform(1, 2, (1500, 1))).astype(np.float32).astype(float)
    matrix[1000:] = 2 * matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    index = nearest.build_index(vectors_df, sample_size=400)
    queries_df = nearest.filter_valid_vectors(vectors_df.filter("vec_id % 7 = 0"))
    audit = nearest.RecallAudit(index, queries_df, 5)
    num_probes = audit.probes_for(0.95)
    result_df = nearest.search(index, queries_df, 5, num_probes)
    recall = recall_of(result_df.collect(), matrix, range(0, 1500, 7), 5)
    assert (
        index.entries.count() == 1500
        and num_probes < len(index.quantizer.centroids) / 2
    )
    assert 0.95 <= recall == pytest.approx(audit.recall_of(result_df))


def test_early_pruning_drops_most_candidates_with_high_recall():
    rng = np.random.default_rng(1)
    rotation = dimension_scan.Rotation.random(128, 0.01, rng)
    matrix = rng.normal(size=(2000, 128))
    matrix += 1.5 * rng.normal(size=(40, 128))[np.arange(2000) % 40]
    table = pa.table({"vec_id": range(2000), "embedding": matrix.tolist()})
    query_vectors, candidates = (
        dimension_scan.Vectors(part, rotation) for part in (table[:50], table)
    )
    scores = matrix[:50] @ matrix.T
    thresholds = np.sort(scores)[:, -10]
    query_vectors.blocks = query_vectors.blocks[:1]
    unpruned_pairs = dimension_scan.prune_candidates(
        query_vectors, thresholds, candidates, slice(0, 2000), rotation
    )
    assert len(unpruned_pairs[0]) < 0.05 * scores.size
    assert (scores[unpruned_pairs] >= thresholds[unpruned_pairs[0]]).sum() >= 0.99 * 500


def test_edge_case_rows_match_hand_computed_results(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [-1.0, 4.0]),
        (4, [9.0]),
    ]
    vectors_df = vectors(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), k=20
    )
    assert sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (4, 1, 2, 2.0),
        (4, 2, 1, -1.0),
        (4, 3, 3, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = vectors(spark, rows)
    assert nearest.nearest_neighbours(vectors_df, vectors_df, k=3).collect() == []
