"""Line-level streaming jobs whose input may be late, out of order or duplicated.

Arbitrarily late lines are counted, so there are no watermarks and state is never evicted. State is
one or two bits per line, stored in bitmasks of 64 lines. Each bitmask has its own key, so a very
large file is distributed across all tasks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_set,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring_index,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions import text
from shelfscope.operators.lines import drop_empty_lines
from shelfscope.operators.words import word_count_normalized
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import spool
from shelfscope.sources.store import Commit, Store
from shelfscope.streaming.runner import Pacing, merge_into_store, read_stream

_SECONDS_PER_DAY = 86_400
_LINES_PER_MASK = 64
_MASK_KEY_COLUMNS = ["file_name", "start"]


def _mask_start_and_bit() -> tuple[Column, Column]:
    """Return the first line number of the bitmask containing ``line_no``, and that line's bit."""
    offset = pmod(col("line_no") - 1, lit(_LINES_PER_MASK))
    bit = call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
    return (col("line_no") - offset).alias("start"), bit


class WordCountStream:
    """Maintains running counts of normalized words over deduplicated lines.

    The bitmasks of counted lines are a table in the store and are committed atomically with the
    counts, so the executors are stateless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, counts=["word"], masks=_MASK_KEY_COLUMNS)

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming lines from ``source``."""
        lines = drop_empty_lines(
            read_stream(self.store.spark, "book_lines", source, trigger)
        )
        return merge_into_store(lines.drop("read_at"), self.store, self._merge, trigger)

    def _with_stored(self, df: DataFrame, table: str, column: str) -> DataFrame:
        """Add a ``before`` column with the stored value for each row's key, defaulting to 0."""
        if not self.store.has(table):
            return df.withColumn("before", lit(0))
        df, key = spool(df), self.store.keys[table]
        stored = LookupTable(df.select(key), key, load=1).join_few(
            self.store.read(table), "left_semi"
        )
        previous = stored.withColumnRenamed(column, "before")
        return df.join(previous, key, "left").fillna(0, "before")

    def _merge(self, lines: DataFrame, commit: Commit) -> None:
        start, bit = _mask_start_and_bit()
        masks = lines.groupBy("file_name", start).agg(
            bit_or(bit).alias("counted"),
            collect_set(struct(bit.alias("bit"), "text")).alias("lines"),
        )
        masks = spool(self._with_stored(masks, "masks", "counted"))
        previous = col("before")
        merged_mask = previous.bitwiseOR(col("counted")).alias("counted")
        commit.upsert("masks", masks.select(*_MASK_KEY_COLUMNS, merged_mask))

        exploded = ensure_min_partitions(masks, *_MASK_KEY_COLUMNS).select(
            "before", inline("lines")
        )
        deltas = word_count_normalized(
            exploded.filter(previous.bitwiseAND(col("bit")) == 0)
        )
        total = (previous + col("count")).alias("count")
        commit.upsert(
            "counts", self._with_stored(deltas, "counts", "count").select("word", total)
        )

    def result(self) -> DataFrame:
        """Return the running counts as ``(word, count)``."""
        return self.store.read("counts")


class DailyTopTermsStream:
    """Maintains the ``k`` most frequent terms per UTC day, updated as late lines arrive."""

    def __init__(
        self, spark: SparkSession, path: str, stop_words: Iterable[str], k: int = 10
    ):
        self.store = Store(spark, path, top_terms=["day", "rank"])
        self.stop_words = list(stop_words)
        self.k = k

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming lines from ``source``."""
        # Use days since the epoch so the result is independent of the session time zone.
        epoch_days = floor(unix_seconds("read_at") / _SECONDS_PER_DAY)
        counts = (
            read_stream(self.store.spark, "book_lines", source, trigger)
            .withColumn("day", date_from_unix_date(epoch_days.cast("int")))
            .select("day", explode(text.terms("text", self.stop_words)).alias("term"))
            .groupBy("day", "term")
            .count()
        )
        return merge_into_store(counts, self.store, self._merge, trigger)

    def _merge(self, updated_counts: DataFrame, commit: Commit) -> None:
        """Re-rank each day's previous top k and updated terms; this suffices as counts only grow."""
        order_by = [desc("count"), "term"]
        top_terms = top_per_group(updated_counts, ["day"], order_by, self.k)
        if self.store.has("top_terms"):
            candidates = top_terms.unionByName(self.result()).groupBy("day", "term")
            latest_counts = candidates.agg(F.max("count").alias("count"))
            top_terms = top_per_group(latest_counts, ["day"], order_by, self.k)
        commit.upsert("top_terms", top_terms)

    def result(self) -> DataFrame:
        """Return the top terms as ``(day, rank, term, count)``."""
        return self.store.read("top_terms")


class FileProgressStream:
    """Tracks ingestion progress and missing lines for each file."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, masks=_MASK_KEY_COLUMNS, files=["file_name"])

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming lines from ``source``."""
        start, bit = _mask_start_and_bit()
        masks = (
            read_stream(self.store.spark, "book_lines", source, trigger)
            .groupBy("file_name", start)
            .agg(
                bit_or(bit).alias("arrived"),
                bit_or(when(col("text").isNull(), bit).otherwise(0)).alias(
                    "unreadable"
                ),
                count("*").alias("rows"),
                F.max("line_no").alias("last_line_no"),
                F.max("read_at").alias("last_read_at"),
            )
        )
        return merge_into_store(masks, self.store, self._merge, trigger)

    def _merge(self, updated_masks: DataFrame, commit: Commit) -> None:
        updated_files = (
            commit.upsert("masks", updated_masks).select("file_name").distinct()
        )
        masks = LookupTable(updated_files, "file_name").join(
            commit.read("masks"), "left_semi"
        )
        commit.upsert("files", _progress(masks))

    def result(self) -> DataFrame:
        """Return per-file line counts (received, duplicate, unreadable, missing) and last read time."""
        return self.store.read("files")


def _progress(masks: DataFrame) -> DataFrame:
    """Aggregate the bitmasks into progress metrics for each file.

    The first gap is at an unset bit or at the start of a missing mask. That mask is either the
    file's first or follows an existing one, so empty masks are added at those positions.
    """
    padding_start = explode(array(lit(1), col("start") + _LINES_PER_MASK)).alias(
        "start"
    )
    metric_columns = [
        name for name in masks.columns if name not in ("file_name", "start")
    ]
    padded_masks = (
        masks.unionByName(
            masks.select("file_name", padding_start), allowMissingColumns=True
        )
        .groupBy("file_name", "start")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .fillna(0, "arrived")
    )
    missing_bits = bitwise_not("arrived")
    trailing_zeros = length(substring_index(F.bin(missing_bits), "1", -1))
    is_in_range = col("start") >= 1
    first_gap = F.min(
        when(is_in_range & (missing_bits != 0), col("start") + trailing_zeros)
    )
    line_count = F.sum(bit_count("arrived"))
    last_line_no = F.max("last_line_no")
    in_range_count = F.sum(when(is_in_range, bit_count("arrived")).otherwise(0))
    return padded_masks.groupBy("file_name").agg(
        line_count.alias("line_count"),
        (F.sum("rows") - line_count).alias("repeated_rows"),
        F.sum(bit_count("unreadable")).alias("unreadable_lines"),
        last_line_no.alias("last_line_no"),
        (greatest(last_line_no, lit(0)) - in_range_count).alias("missing_lines"),
        when(first_gap < last_line_no, first_gap).alias("first_missing"),
        F.max("last_read_at").alias("last_read_at"),
    )
