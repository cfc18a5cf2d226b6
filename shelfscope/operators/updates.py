"""Process book inserts, updates and deletes, given as ``(update_id, file_name, text, revised_at)``.

Updates may arrive late, duplicated or out of order. The latest update for each book takes effect,
ordered by ``revised_at`` and then ``update_id``. Null text is a tombstone that withdraws the book.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from shelfscope.functions import headers
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.ranking import first_per_group
from shelfscope.plans.scratch import checkpoint, spool

REVISION_COLUMNS = ["revised_at", "update_id"]


def as_revisions(books: DataFrame) -> DataFrame:
    """Convert books to the update schema, with a null revision that sorts before any update."""
    return books.select(
        "file_name",
        "text",
        lit(None).cast("timestamp").alias("revised_at"),
        lit(None).cast("long").alias("update_id"),
    )


def _drop_unnamed_updates(updates: DataFrame) -> DataFrame:
    return updates.dropna(subset="file_name").select(
        "file_name", "text", *REVISION_COLUMNS
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null ``file_name``."""
    return first_per_group(
        _drop_unnamed_updates(updates),
        ["file_name"],
        [desc(name) for name in REVISION_COLUMNS],
    )


def filter_newer_revisions(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows of ``latest`` that are newer than the matching row in ``current``.

    Both inputs have one row per ``file_name`` with its revision. The replaced row is added as the
    struct ``previous``, which is null for a new book. ``current`` may be much larger: it is scanned
    once and pre-filtered to roughly the keys in ``latest``, regardless of how many there are.
    """
    latest = spool(latest)
    updated_keys = LookupTable(latest.select("file_name"), "file_name", load=1)
    matched_rows = updated_keys.join_few(current, "left_semi")
    previous = matched_rows.select(
        "file_name", struct(*current.columns).alias("previous")
    )
    is_newer = struct(*REVISION_COLUMNS) > struct(
        *(f"previous.{name}" for name in REVISION_COLUMNS)
    )
    return latest.join(previous, "file_name", "left").filter(is_newer)


def detect_folder_changes(loaded_books: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``(file_name, status)`` for each loaded book: ``added``, ``changed`` or ``unchanged``.

    Texts are compared by their SHA-256 digests, so the corpus text is never shuffled.
    """
    new_digests, old_digests = (
        df.select("file_name", unhex(sha2("text", 256)).alias(name))
        for df, name in ((loaded_books, "new"), (books, "old"))
    )
    status = (
        when(col("old").isNull(), "added")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    return new_digests.join(old_digests, "file_name", "left").select(
        "file_name", status.alias("status")
    )


def header_states(books: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``(file_name, revised_at, update_id, state)`` per corpus book and distinct update."""
    state = struct(
        headers.extract_header_field("title"),
        headers.extract_header_field("author"),
        headers.year(),
        col("text").isNull().alias("withdrawn"),
    )
    revisions = as_revisions(books).unionByName(_drop_unnamed_updates(updates))
    return revisions.select(
        "file_name", *REVISION_COLUMNS, state.alias("state")
    ).distinct()


def metadata_history(books: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of title, author and year, with ``valid_from`` and ``valid_to``.

    Updates may be heavily skewed towards one book, so its states are range-partitioned instead of
    sorted in a single task. Values needed across partition boundaries come from one summary row
    per book and range.
    """
    range_keys = ["file_name", "range"]
    states = checkpoint(
        header_states(books, updates)
        .repartitionByRange("file_name", *REVISION_COLUMNS)
        .withColumn("range", spark_partition_id())
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*REVISION_COLUMNS)
    book_window = Window.partitionBy("file_name").orderBy("range")

    last_state = max_by("state", struct(*REVISION_COLUMNS))
    previous_range_states = states.groupBy(*range_keys).agg(
        lag(last_state).over(book_window).alias("handed_on")
    )
    versions = checkpoint(
        states.join(previous_range_states, range_keys)
        .withColumn("before", coalesce(lag("state").over(range_window), "handed_on"))
        .filter(~col("state").eqNullSafe(col("before")))
        .select(*range_keys, *REVISION_COLUMNS, "state")
    )
    range_boundaries = versions.groupBy(*range_keys).agg(
        (F.sum(count("*")).over(book_window) - count("*")).alias("earlier"),
        lead(F.min("revised_at")).over(book_window).alias("next_piece_from"),
    )
    return versions.join(range_boundaries, range_keys).select(
        "file_name",
        (col("earlier") + row_number().over(range_window)).cast("int").alias("version"),
        "state.*",
        col("revised_at").alias("valid_from"),
        coalesce(lead("revised_at").over(range_window), "next_piece_from").alias(
            "valid_to"
        ),
    )
