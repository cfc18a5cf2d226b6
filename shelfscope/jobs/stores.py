"""Incrementally maintained tables whose update cost scales with the changed books.

Each class wraps a :class:`~shelfscope.sources.store.Store`. It is built once from the corpus, and
then accepts update batches in any order. The store tracks each book's latest revision, including
deletes, so duplicate or stale updates are no-ops. Each batch is one atomic commit: if the job
fails, the previous state stays readable and the batch can be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, inline, lit, when

from shelfscope.functions import text
from shelfscope.functions.arrays import element_counts
from shelfscope.operators import words
from shelfscope.operators.network import cohorts
from shelfscope.operators.network.edges import (
    EDGE_COLUMNS,
    edge_changes,
    influence_edges,
)
from shelfscope.operators.updates import (
    REVISION_COLUMNS,
    as_revisions,
    detect_folder_changes,
    get_latest_updates,
    filter_newer_revisions,
)
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.scratch import checkpoint, spool
from shelfscope.sources import sinks
from shelfscope.sources.folder import read_books
from shelfscope.sources.store import Store

BOOK_KEY = ["file_name"]


class StoredCorpus:
    """A copy of the corpus that ingests updates and new folders without a full rewrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark,
            path,
            books=BOOK_KEY,
            revisions=BOOK_KEY,
            unnamed_updates=["update_id"],
        )

    def build(self, corpus: DataFrame) -> None:
        """Run the initial load of the corpus, unless the store is already built."""
        if not self.store.has("books"):
            with self.store.commit() as commit:
                commit.upsert("books", as_revisions(corpus).drop("revised_at"))

    def books(self) -> DataFrame:
        """Return ``(file_name, text, update_id)``; the id is null unless an update set the text."""
        return self.store.read("books")

    def apply(self, updates: DataFrame) -> None:
        """Merge updates, quarantining those without a file name in ``unnamed_updates``."""
        effective_updates = get_latest_updates(updates)
        if self.store.has("revisions"):
            effective_updates = filter_newer_revisions(
                effective_updates, self.store.read("revisions")
            ).drop("previous")
        with self.store.commit() as commit:
            upserted = commit.upsert(
                "books", effective_updates, delete_where=col("text").isNull()
            )
            commit.upsert("revisions", upserted.drop("text"))
            commit.upsert(
                "unnamed_updates", updates.filter(col("file_name").isNull()).distinct()
            )

    def sync(self, folder: str) -> DataFrame:
        """Upsert a folder's new and changed books without deleting any.

        Returns all books after the sync as ``(file_name, text, status)``. The status is ``added``,
        ``changed``, ``unchanged``, or ``kept`` if the book is not in the folder.
        """
        incoming = spool(read_books(self.store.spark, folder))
        changes = LookupTable(
            detect_folder_changes(incoming, self.books()), BOOK_KEY, load=1
        )
        new_or_changed = changes.join(incoming).filter(col("status") != "unchanged")
        with self.store.commit() as commit:
            commit.upsert("books", as_revisions(new_or_changed))
        return changes.join_few(self.books().drop("update_id"), "left").fillna(
            "kept", "status"
        )


class _TextDerivedStore:
    """Base class for stores that need a changed book's old text to retract its contribution.

    The corpus is not copied. The store keeps only each book's latest update. Any other book's text
    is looked up in the corpus, which must not change after the store is built.
    """

    store: Store

    def _effective(self, corpus: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the updates that supersede a book's current revision, with its ``old_text``."""
        current = as_revisions(corpus)
        if self.store.has("revisions"):
            revisions = self.store.read("revisions")
            unrevised = LookupTable(
                revisions.select(BOOK_KEY), BOOK_KEY, load=1
            ).join_few(current, "left_anti")
            current = unrevised.unionByName(revisions)
        effective_updates = filter_newer_revisions(get_latest_updates(updates), current)
        with_old_text = effective_updates.withColumn(
            "old_text", col("previous.text")
        ).drop("previous")
        return checkpoint(
            with_old_text.repartition(get_task_count(self.store.spark), *BOOK_KEY)
        )

    @staticmethod
    def _versions(effective_updates: DataFrame) -> DataFrame:
        """Unpivot changed books to ``old`` and ``new`` rows of ``(file_name, version, text)``."""
        changed = effective_updates.filter(~col("text").eqNullSafe(col("old_text")))
        text_pairs = changed.select("file_name", "old_text", "text").toDF(
            "file_name", "old", "new"
        )
        return text_pairs.unpivot("file_name", ["old", "new"], "version", "text")


class StoredWordCounts(_TextDerivedStore):
    """Incrementally maintained normalized word counts of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, counts=["word"], revisions=BOOK_KEY)

    def build(self, corpus: DataFrame) -> None:
        """Count the words of the full corpus, unless the store is already built."""
        if not self.store.has("counts"):
            with self.store.commit() as commit:
                commit.upsert("counts", words.word_count_normalized(corpus))

    def counts(self) -> DataFrame:
        """Return ``(word, count)`` as of the last commit."""
        return self.store.read("counts")

    def apply(self, corpus: DataFrame, updates: DataFrame) -> None:
        """Apply the changed books' word count deltas, deleting words whose count drops to 0."""
        effective_updates = self._effective(corpus, updates)
        sign = when(col("version") == "new", 1).otherwise(-1)
        deltas = (
            self._versions(effective_updates)
            .select(sign.alias("sign"), explode(text.words("text")).alias("word"))
            .groupBy("word")
            .agg(F.sum("sign").alias("difference"))
            .filter(col("difference") != 0)
        )
        updated_counts = deltas.join(self.counts(), "word", "left").select(
            "word", (coalesce("count", lit(0)) + col("difference")).alias("count")
        )
        with self.store.commit() as commit:
            commit.upsert("revisions", effective_updates.drop("old_text"))
            commit.upsert("counts", updated_counts, delete_where=col("count") == 0)


class StoredIndex(_TextDerivedStore):
    """Incrementally maintained inverted index of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, entries=["word", *BOOK_KEY], revisions=BOOK_KEY)

    def build(self, corpus: DataFrame) -> None:
        """Index the full corpus, unless the store is already built."""
        if not self.store.has("entries"):
            with self.store.commit() as commit:
                commit.upsert(
                    "entries", sinks.cluster_by_word(words.inverted_index(corpus))
                )

    def entries(self) -> DataFrame:
        """Return ``(word, file_name, tf)`` as of the last commit."""
        return self.store.read("entries")

    def apply(self, corpus: DataFrame, updates: DataFrame) -> DataFrame:
        """Reindex changed books and return the changes as ``(word, file_name, old_tf, new_tf)``.

        The stored index is not read: a book's old entries are recomputed from its old text.
        """
        effective_updates = self._effective(corpus, updates)
        tf_aggs = [
            F.sum(when(col("version") == version, col("tf")).otherwise(0)).alias(
                f"{version}_tf"
            )
            for version in ("old", "new")
        ]
        changes = checkpoint(
            self._versions(effective_updates)
            .select(
                *BOOK_KEY, "version", inline(element_counts(text.words("text"), "word"))
            )
            .groupBy("word", *BOOK_KEY)
            .agg(*tf_aggs)
            .filter(col("old_tf") != col("new_tf"))
        )
        entries = changes.select("word", *BOOK_KEY, col("new_tf").alias("tf"))
        with self.store.commit() as commit:
            commit.upsert("revisions", effective_updates.drop("old_text"))
            commit.upsert("entries", entries, delete_where=col("tf") == 0)
        return changes


class StoredNetwork:
    """Incrementally maintained author network edges. ``window`` is fixed at build time."""

    def __init__(
        self, spark: SparkSession, path: str, window: int = cohorts.WINDOW_YEARS
    ):
        self.store = Store(
            spark, path, edges=EDGE_COLUMNS, books=BOOK_KEY, settings=["window"]
        )
        self.window = cohorts.validate_window(window)
        if self.store.has("settings"):
            stored_window = self.store.read("settings").first().window
            if stored_window != self.window:
                raise ValueError(
                    f"the store at {path} has a window of {stored_window} years"
                )

    @staticmethod
    def _dating(revisions: DataFrame) -> DataFrame:
        return revisions.select(
            *BOOK_KEY, *REVISION_COLUMNS, *cohorts.author_year_columns()
        )

    def _careers(self, books: DataFrame) -> DataFrame:
        return cohorts.canonical_author_years(
            books.dropna(subset=["author", "year"]), self.window
        )

    def build(self, corpus: DataFrame) -> None:
        """Compute the edges of the full corpus, unless the store is already built."""
        if not self.store.has("edges"):
            with self.store.commit() as commit:
                books = commit.upsert("books", self._dating(as_revisions(corpus)))
                graph = cohorts.CohortGraph(self._careers(books), self.window)
                commit.upsert("edges", influence_edges(graph))
                one_row = self.store.spark.range(1, numPartitions=1)
                commit.upsert(
                    "settings", one_row.select(lit(self.window).alias("window"))
                )

    def edges(self) -> DataFrame:
        """Return ``(influencer, influenced)`` as of the last commit."""
        return self.store.read("edges")

    def apply(self, updates: DataFrame) -> DataFrame:
        """Update the edges and return the changes, with ``status`` set to ``added`` or ``removed``.

        The stored edges are not read: changes are derived from the authors' old and new years.
        """
        old_books = self.store.read("books")
        effective_updates = filter_newer_revisions(
            self._dating(get_latest_updates(updates)), old_books
        ).drop("previous")
        with self.store.commit() as commit:
            upserted = commit.upsert("books", effective_updates)
            new_books = old_books.join(upserted, BOOK_KEY, "left_anti").unionByName(
                upserted
            )
            changes = spool(
                edge_changes(
                    self._careers(old_books), self._careers(new_books), self.window
                )
            )
            commit.upsert("edges", changes, delete_where=col("status") == "removed")
        return changes
