"""Detect benchmark passages in documents, tolerating case, punctuation and small edit differences.

The benchmark's q-gram index is sent to the executors, so no text is shuffled. Each index covers at
most :data:`INDEX_CHARACTERS` of the benchmark; larger benchmarks require one scan per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat,
    size,
    sort_array,
)

from shelfscope.llm.batches import make_batched_udf, sanitize_text
from shelfscope.llm.qgram_filter import PassageIndex, MatchTolerance
from shelfscope.llm.rows import wrap_documents
from shelfscope.plans.scratch import spool

INDEX_CHARACTERS = 1 << 20
BATCH_SIZE = 1 << 20
_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int>>"


def _iter_benchmark_chunks(
    benchmark: DataFrame,
) -> Iterator[list[tuple[int | None, str]]]:
    """Stream benchmark items to the driver in size-limited chunks."""
    items = benchmark.select(col("item_id").cast("long"), sanitize_text())
    chunk, chunk_size = [], 0
    for item_id, text in items.toLocalIterator():
        if chunk and chunk_size + len(text) > INDEX_CHARACTERS:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, text))
        chunk_size += len(text) + 1
    if chunk:
        yield chunk


def _detect_leaks(
    spark: SparkSession, items: list[tuple], tolerance: MatchTolerance
) -> Column:
    ids, texts = zip(*items)
    item_ids = pa.array(ids, pa.int64())
    index = PassageIndex(texts, tolerance)

    def find_leaks(batch: pa.Array) -> pa.ListArray:
        doc_idx, item_idx, edits = np.unique(index.matches(batch.to_pylist()), axis=0).T
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), edits], ["item_id", "edits"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, range(len(batch) + 1)), matches
        )

    return make_batched_udf(spark, find_leaks, _LEAKS_SCHEMA, BATCH_SIZE)(
        sanitize_text("document.text")
    )


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    df = wrap_documents(documents, leaks=array().cast(_LEAKS_SCHEMA))
    for chunk_idx, items in enumerate(_iter_benchmark_chunks(benchmark)):
        leaks = concat("leaks", _detect_leaks(documents.sparkSession, items, tolerance))
        # Materialize between chunks so that a worker never holds two indexes in memory.
        df = (spool(df) if chunk_idx else df).withColumn("leaks", leaks)
    return df


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, edits)`` for each row of ``documents``.

    ``item_ids`` is the sorted list of ``benchmark (item_id, text)`` items with a passage in the
    text. ``edits`` is the edit distance of the closest match, or null if there is none. Before
    matching, text is case folded and each run of non-alphanumeric characters becomes one space.

    Null or empty texts and items never match. Items without an id are listed as null, and item ids
    are deduplicated. Rows are checked independently, so null and duplicate document ids are
    preserved. Other columns are ignored. If the benchmark is empty, no row is contaminated.
    """
    return _with_leaks(documents.select("doc_id", "text"), benchmark, tolerance).select(
        "document.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        sort_array(array_distinct("leaks.item_id")).alias("item_ids"),
        array_min("leaks.edits").alias("edits"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving all columns unchanged."""
    df = _with_leaks(documents, benchmark, tolerance)
    return df.filter(size("leaks") == 0).select("document.*")
