"""Scratch storage for intermediate results that must survive executor loss.

Reused results and iteration state are written to the shared directory configured in
``spark.checkpoint.dir``. Only a local session without that setting falls back to the system
temporary directory.
"""

import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfscope.sources import filesystem

_scratch_folders: dict[tuple[str, str | None], str] = {}


def _get_default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_scratch_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (spark.sparkContext.applicationId, configured_dir)
    if cache_key not in _scratch_folders:
        parent_dir = configured_dir or _get_default_scratch_root(spark)
        _scratch_folders[cache_key] = filesystem.make_temporary_folder(
            spark, parent_dir
        )
    return _scratch_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return filesystem.join_path(
        _get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage. Use for narrow tables and iteration state."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_folder(spark))
    return frame.checkpoint()


def spool(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Use for large tables that are scanned again."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "spool")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``frame`` using ``materialize`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get
