"""Helpers for partitioning, parallelism and avoiding recomputation."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is expensive relative to its input size.

    Adaptive query execution sizes partitions by input, so these stages need an explicit count.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def block_count(spark: SparkSession, num_items: int, block_size: int) -> int:
    """Return the number of hash blocks to use for a pairwise block computation.

    Blocks hold at most about ``block_size`` items. Smaller blocks are used if there would
    otherwise be too few block pairs to keep all cores busy.
    """
    target_pairs = min(4 * spark.sparkContext.defaultParallelism, num_items)
    return max(math.ceil(num_items / block_size), math.isqrt(target_pairs), 1)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few splits to one partition per core. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *keys)
    )


def repartition_for_explode(
    df: DataFrame, num_output_rows: int, rows_per_task: int
) -> DataFrame:
    """Add partitions as needed before ``df`` is exploded to ``num_output_rows`` and shuffled.

    Shuffle output that does not fit in a task's memory spills to disk and is written twice.
    Repartitioning the compact input first is much cheaper.
    """
    num_partitions = num_output_rows // rows_per_task
    return (
        df
        if num_partitions <= df.rdd.getNumPartitions()
        else df.repartition(num_partitions)
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from later filters.

    Catalyst pushes a filter below a plain projection by inlining the expression, which would
    evaluate a regex twice per book. Filters on a generator's output are not pushed down.
    """
    return df.select(inline(array(struct(*columns))))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle.

    Results are returned in input order. If an action fails, its error is raised after the rest finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
