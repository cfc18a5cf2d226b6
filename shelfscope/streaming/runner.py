"""Shared streaming utilities: sources, trigger configuration and exactly-once sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfscope.sources import filesystem
from shelfscope.sources.library import SCHEMAS
from shelfscope.sources.store import RETAINED_VERSIONS, Commit, Store

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Pacing:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    ``files_per_batch`` limits each micro-batch, so that a backlog is committed incrementally.
    """

    interval: str | None = None
    files_per_batch: int = 100_000

    def source_options(self) -> dict[str, str]:
        """Return the options for a file source."""
        return {
            "maxFilesPerTrigger": str(self.files_per_batch),
            "maxFileAge": _MAX_FILE_AGE,
        }

    def start(self, writer: DataStreamWriter, output_path: str) -> StreamingQuery:
        """Start or resume a streaming query that checkpoints under ``output_path``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = filesystem.join_path(output_path, "_progress")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def read_stream(
    spark: SparkSession, table: str, path: str, trigger: Pacing
) -> DataFrame:
    """Stream Parquet data from a folder or a single file, using a library table's schema."""
    pattern = filesystem.escape_glob(path)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        folder, slash, name = pattern.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    return spark.readStream.load(
        pattern, "parquet", SCHEMAS[table], **trigger.source_options()
    )


def append_to_table(df: DataFrame, path: str, trigger: Pacing) -> StreamingQuery:
    """Append each row to a Parquet table exactly once."""
    return trigger.start(df.writeStream.format("parquet").option("path", path), path)


def merge_into_store(
    df: DataFrame,
    store: Store,
    merge: Callable[[DataFrame, Commit], None],
    trigger: Pacing,
) -> StreamingQuery:
    """Call ``merge`` with each micro-batch's new or updated rows, in one commit per batch.

    On restart, Spark replays the last batch. The store tracks committed batch IDs, so the batch is
    not merged twice. It is still evaluated, because that is what persists the query's own state.
    The stream periodically vacuums the parts it wrote that compaction has since replaced.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.reload()
        if store.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as commit:
            merge(batch_df, commit)
        if store.version % RETAINED_VERSIONS == 0:
            store.vacuum()

    writer = df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return trigger.start(writer, store.path)
