"""Helpers for measuring shuffle writes from the Spark session's task metrics."""

from pyspark.sql.functions import spark_partition_id


def _get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_shuffle_write(spark, action):
    """Run ``action()`` and return its result and the number of shuffle bytes written."""
    bytes_before = _get_shuffle_write_bytes(spark)
    result = action()
    return result, _get_shuffle_write_bytes(spark) - bytes_before


def get_max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )
