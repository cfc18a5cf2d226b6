"""Rankings and running totals that avoid moving a large table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from shelfscope.plans.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_overall(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank`` as the first column.

    The limit is applied first, so the single-partition window only processes ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank`` after the group columns.

    Spark plans this as a window group limit, which trims every group to ``k`` rows before the
    shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per group. Spark applies a window group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def add_running_totals(
    df: DataFrame, order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named amount.

    ``order_by`` must have no ties. Rows are range-partitioned, and each partition's running sum is
    offset by the total of the preceding partitions. Range boundaries are sampled, so the data is
    checkpointed before being read twice. The broadcast offsets have one row per partition.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = partitioned_df.groupBy("_range").agg(
        *(
            F.sum(F.sum(amount)).over(offset_window).alias(f"_{name}")
            for name, amount in amounts.items()
        )
    )
    totals = [
        (coalesce(f"_{name}", lit(0)) + F.sum(amount).over(running_window)).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, *totals
    )
