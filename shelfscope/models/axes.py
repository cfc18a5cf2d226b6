"""A small set of vectors in hashed TF-IDF space, such as centroids or singular vectors."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from shelfscope.functions import vectors
from shelfscope.operators import hashed
from shelfscope.sources.sinks import write_parquet


def matrix_literal(matrix: np.ndarray) -> Column:
    """Convert a small matrix to a literal column holding an array of its rows."""
    return from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")


@dataclass(frozen=True)
class Axes:
    """Axis vectors, one per row of ``matrix``, and the ``idf`` weights to apply to new books.

    Model size depends only on the number of hashed features, not on the size of the corpus.
    """

    idf: Sequence[float]
    matrix: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``(feature, idf, coordinates)`` to Parquet, with one coordinate per axis."""
        table = pa.table(
            {
                "feature": pa.array(range(len(self.idf)), pa.int32()),
                "idf": self.idf,
                "coordinates": pa.array(self.matrix.T.tolist(), pa.list_(pa.float64())),
            }
        )
        write_parquet(spark.createDataFrame(table).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Axes:
        """Load axes written by :meth:`save`."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            [row.idf for row in rows], np.array([row.coordinates for row in rows]).T
        )

    def unit_vectors(self, counts: DataFrame) -> DataFrame:
        """Convert ``tf`` vectors to L2-normalized TF-IDF ``features`` using the model's IDF."""
        return hashed.unit_length(hashed.weigh(counts, self.idf))

    def dot(self, axis_index: Column) -> Column:
        """Return the dot product of ``features`` and the axis at the zero-based ``axis_index``."""
        return vectors.dot("features", matrix_literal(self.matrix)[axis_index])
