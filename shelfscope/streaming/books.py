"""Book-level streaming jobs for file ingestion and corpus updates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators import hashed
from shelfscope.operators.metadata import metadata_columns
from shelfscope.operators.search import KeywordMatcher
from shelfscope.operators.updates import (
    REVISION_COLUMNS,
    as_revisions,
    get_latest_updates,
    filter_newer_revisions,
)
from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.plans.ranking import first_per_group
from shelfscope.plans.scratch import checkpoint
from shelfscope.sources import folder as folders
from shelfscope.sources.filesystem import join_path, escape_glob
from shelfscope.sources.store import Commit, Store
from shelfscope.streaming.runner import (
    Pacing,
    append_to_table,
    merge_into_store,
    read_stream,
)


def watch_folder(
    spark: SparkSession, folder: str, corpus_path: str, trigger: Pacing = Pacing()
) -> StreamingQuery:
    """Append each ``.txt`` book that arrives in ``folder`` to the Parquet corpus, exactly once.

    Files must appear atomically, for example by being moved into the folder. With many small files,
    limit the session's listing tasks, as :func:`~shelfscope.session.build_session` does.
    """
    files = spark.readStream.load(
        escape_glob(folder),
        "binaryFile",
        folders.BINARY_FILE_SCHEMA,
        **folders.BOOK_FILES_OPTIONS,
        **trigger.source_options(),
    )
    return append_to_table(folders.extract_books(files, folder), corpus_path, trigger)


def _read_text_updates(spark: SparkSession, source: str, trigger: Pacing) -> DataFrame:
    return read_stream(spark, "book_updates", source, trigger).dropna(
        subset=["file_name", "text"]
    )


class CatalogStream:
    """Incrementally maintains book metadata and book counts by language and year."""

    _GROUP = ["language", "year"]

    def __init__(self, spark: SparkSession, path: str):
        book_key = ["file_name"]
        self.store = Store(
            spark, path, metadata=book_key, revisions=book_key, counts=self._GROUP
        )

    @staticmethod
    def _described(revisions: DataFrame) -> DataFrame:
        is_present = col("text").isNotNull().alias("present")
        return revisions.select(
            "file_name", *metadata_columns(), *REVISION_COLUMNS, is_present
        )

    def _record(self, metadata_df: DataFrame, commit: Commit) -> None:
        """Upsert revisions and metadata. Deleted books keep a revision to reject stale updates."""
        revisions = metadata_df.select(
            "file_name", *REVISION_COLUMNS, "present", *self._GROUP
        )
        commit.upsert("revisions", revisions)
        # Non-null text always yields a non-null (possibly empty) release date.
        is_deleted = col("release_date").isNull()
        commit.upsert(
            "metadata",
            metadata_df.drop(*REVISION_COLUMNS, "present"),
            delete_where=is_deleted,
        )

    def build(self, corpus: DataFrame) -> None:
        """Initialize the catalog from the corpus. No-op if already initialized."""
        if not self.store.has("counts"):
            metadata_df = checkpoint(self._described(as_revisions(corpus)))
            with self.store.commit() as commit:
                self._record(metadata_df, commit)
                commit.upsert("counts", metadata_df.groupBy(*self._GROUP).count())

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming book updates from ``source``."""
        updates = read_stream(self.store.spark, "book_updates", source, trigger)
        return merge_into_store(updates, self.store, self._merge, trigger)

    def _merge(self, updates: DataFrame, commit: Commit) -> None:
        latest = self._described(get_latest_updates(updates))
        changes = checkpoint(
            filter_newer_revisions(latest, self.store.read("revisions"))
        )
        self._record(changes.drop("previous"), commit)
        increments, decrements = (
            books.filter("present").select(*self._GROUP, lit(delta).alias("count"))
            for books, delta in ((changes, 1), (changes.select("previous.*"), -1))
        )
        combined = self.result().unionByName(increments).unionByName(decrements)
        counts = combined.groupBy(*self._GROUP).agg(F.sum("count").alias("count"))
        commit.upsert("counts", counts, delete_where=col("count") == 0)

    def metadata(self) -> DataFrame:
        """Return the header fields of all non-deleted books."""
        return self.store.read("metadata")

    def result(self) -> DataFrame:
        """Return ``(language, year, count)`` for non-deleted books, including null group keys."""
        return self.store.read("counts")


class SimilarityStream:
    """Scores updates by cosine similarity to a target book, with IDF fitted once on the corpus."""

    def __init__(self, spark: SparkSession, path: str, stop_words: Iterable[str]):
        self.model = Store(
            spark, join_path(path, "model"), idf=["feature"], target=["file_name"]
        )
        self.scores = join_path(path, "scores")
        self.stop_words = list(stop_words)

    def build(self, corpus: DataFrame, target: str | None = None) -> None:
        """Fit and store the IDF weights and the target vector. No-op if already fitted."""
        if not self.model.has("idf"):
            tfidf = hashed.HashedTfIdf(corpus, self.stop_words)
            with self.model.commit() as commit:
                idf = hashed.idf_values(commit.upsert("idf", tfidf.idf_table()))
                commit.upsert(
                    "target", hashed.weigh(hashed.target_row(tfidf.counts, target), idf)
                )

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming book updates from ``source``."""
        target = hashed.find_target(self.model.read("target"))
        idf = hashed.idf_values(self.model.read("idf"))
        updates = _read_text_updates(self.model.spark, source, trigger)
        weighted = hashed.weigh(
            hashed.count_features(updates, self.stop_words, len(idf)), idf
        )
        similarity = target.similarity() if target else lit(0.0).alias("similarity")
        scores = weighted.select("update_id", "file_name", similarity)
        return append_to_table(
            scores.dropDuplicates(["update_id"]), self.scores, trigger
        )

    def result(self) -> DataFrame:
        """Return the scores as ``(update_id, file_name, similarity)``."""
        schema = "update_id bigint, file_name string, similarity double"
        return self.model.spark.read.schema(schema).parquet(self.scores)


class SearchAlertStream:
    """Maintains one alert per saved search and book, for the first update matching all keywords."""

    _ALERT = ["search_id", "file_name"]

    def __init__(self, spark: SparkSession, path: str, searches: DataFrame):
        self.store = Store(spark, path, alerts=self._ALERT)
        self._matcher = KeywordMatcher(searches)

    def start(self, source: str, trigger: Pacing = Pacing()) -> StreamingQuery:
        """Start streaming book updates from ``source``."""
        updates = _read_text_updates(self.store.spark, source, trigger)
        columns = ["file_name", "update_id", "received_at", "text"]
        return merge_into_store(
            updates.select(columns), self.store, self._merge, trigger
        )

    def _merge(self, updates: DataFrame, commit: Commit) -> None:
        """Upsert alerts, replacing one only if an out-of-order match was received earlier."""
        order_by = ["received_at", "update_id"]
        matches = self._matcher.matches(
            ensure_min_partitions(updates, "update_id")
        ).drop("hits")
        alerts = first_per_group(matches, self._ALERT, order_by)
        if self.store.has("alerts"):
            existing = self.result().select(
                *self._ALERT, struct(*order_by).alias("raised")
            )
            is_earliest = col("raised").isNull() | (struct(*order_by) < col("raised"))
            alerts = (
                alerts.join(existing, self._ALERT, "left")
                .filter(is_earliest)
                .drop("raised")
            )
        commit.upsert("alerts", alerts)

    def result(self) -> DataFrame:
        """Return the alerts as ``(search_id, file_name, update_id, received_at)``."""
        return self.store.read("alerts")
