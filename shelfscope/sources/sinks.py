"""Writers for the job output formats, with readers that round-trip the data exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    split,
    substring_index,
    xxhash64,
)

from shelfscope.plans.layout import get_task_count
from shelfscope.sources import filesystem

LINES_PER_COUNTS_FILE = 2_000_000

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that only overwrites previous Spark output, in case ``path`` is mistyped."""
    if not filesystem.contains_only_spark_output(df.sparkSession, path):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return df.write.mode("overwrite")


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return a scan of it."""
    _safe_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_by_word(entries: DataFrame) -> DataFrame:
    """Repartition index entries by word and sort each partition by word.

    Rebalancing splits partitions skewed by very common words. A global sort would do so too, but
    it samples its input first, which requires recomputing or materializing the whole index.
    """
    return entries.hint("rebalance", "word").sortWithinPartitions("word")


def _bucket_name(word: Column, num_buckets: Column) -> Column:
    """Return a word's bucket name, e.g. ``7-of-200``, which gives readers the bucket count."""
    return concat_ws("-of-", pmod(xxhash64(word), num_buckets), num_buckets)


def write_index(entries: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with an index for :func:`look_up` and return a full scan of it.

    Words are hashed into one bucket folder per shuffle partition, and each file is sorted by word.
    Rebalancing splits a bucket skewed by a very common word across several tasks.
    """
    spark = entries.sparkSession
    bucketed = entries.withColumn(
        "bucket", _bucket_name(col("word"), lit(get_task_count(spark)))
    )
    clustered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "word"
    )
    _safe_overwrite_writer(clustered, path).partitionBy("bucket").parquet(path)
    return spark.read.schema(bucketed.schema).parquet(path).drop("bucket")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Return a word's entries from a stored index, pruning to its partition and Parquet pages."""
    num_buckets = substring_index("bucket", "-", -1).cast("int")
    bucket_filter = col("bucket") == _bucket_name(lit(word), num_buckets)
    return (
        spark.read.parquet(path)
        .filter(bucket_filter & (col("word") == word))
        .drop("bucket")
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that have a header row, and return a scan of them."""
    _safe_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**_CSV_OPTIONS).schema(df.schema).csv(path)


def write_report(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Overwrite ``path`` with a short report in a single text file."""
    report = spark.range(1, numPartitions=1).select(lit("\n".join(lines)))
    _safe_overwrite_writer(report, path).text(path)


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write unquoted ``word<TAB>count`` lines to a new folder, globally sorted by word."""
    if filesystem.exists(counts.sparkSession, path):
        raise FileExistsError(f"the output folder {path} exists already")
    lines = counts.orderBy("word").select(concat_ws("\t", "word", "count"))
    lines.write.option("maxRecordsPerFile", LINES_PER_COUNTS_FILE).text(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_counts_text` back as ``(word, count)``.

    Files are read as binary because the text reader would treat a U+FEFF at the start of a file's
    first word as a byte order mark. The writer caps the length of each file.
    """
    files = spark.read.load(path, "binaryFile")
    lines = files.select(
        explode(split(col("content").cast("string"), "\n")).alias("line")
    )
    return lines.filter(col("line") != "").select(
        substring_index("line", "\t", 1).alias("word"),
        substring_index("line", "\t", -1).cast("long").alias("count"),
    )
