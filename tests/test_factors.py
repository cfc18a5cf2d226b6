"""Test that the memory usage of a factorization pass is independent of batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfscope.kernels.factors import Factors, solve_nnls
from shelfscope.models import topics
from shelfscope.operators.tfidf import build_term_bags
from tests import brute_force
from tests.libraries import generate_words


def test_large_batch_is_processed_in_chunks():
    rng = np.random.default_rng(0)
    num_rows = 6000
    num_features = 500
    counts = rng.integers(1, 9, (num_rows, num_features))
    loadings = rng.random((num_features, 4))
    offsets = np.arange(num_rows + 1) * num_features
    features = np.tile(np.arange(num_features), num_rows)
    columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (features, counts.ravel())
    ]
    batch = pa.record_batch(columns, ["features", "weights"])
    factors = Factors(np.arange(num_features), np.ones(num_features), loadings)

    tracemalloc.start()
    try:
        sums = pa.Table.from_batches(factors.equations([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    normalized = brute_force.normalize_rows(1 + np.log(counts))
    coefficients = solve_nnls(normalized @ loadings, loadings.T @ loadings)
    expected = np.hstack([normalized, coefficients]).T @ coefficients
    np.testing.assert_allclose(np.column_stack(sums.columns[1:]), expected)
    assert peak_bytes < batch.nbytes / 2


def test_worker_input_uses_about_eight_bytes_per_count(spark):
    words = generate_words(1000, "w")
    text = " ".join(words + words[:1] * 70_000)
    books_df = spark.createDataFrame([("a", text)], ["file_name", "text"])
    counts = topics._feature_counts(build_term_bags(books_df, [])).toArrow()
    assert sorted(counts["weights"][0].as_py()) == [1] * 999 + [70_001]
    assert counts.nbytes < 9 * len(words)
