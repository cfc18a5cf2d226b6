"""Schemas and readers for the Parquet tables in a library folder."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.sources import filesystem

SCHEMAS = {
    "corpus": "file_name string, text string",
    "book_files": "path string, modified_at timestamp, content binary",
    "book_lines": "file_name string, line_no bigint, text string, read_at timestamp",
    "book_updates": (
        "update_id bigint, file_name string, text string, "
        "revised_at timestamp, received_at timestamp"
    ),
    "book_subjects": "file_name string, subject string",
    "saved_searches": "search_id bigint, phrase string",
    "target_books": "file_name string",
    "stop_words": "word string",
}

MAX_STOP_WORDS = 100_000


class MissingTableError(ValueError):
    """Raised when a path does not contain the required table."""


def scan_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read Parquet at ``path`` with the table's schema from :data:`SCHEMAS`, without validation."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(
    spark: SparkSession, table: str, path: str, advice: str = ""
) -> DataFrame:
    """Like :func:`scan_table`, but fail fast if the data or a required column is missing.

    A declared schema alone would read a missing column as nulls, so jobs would write bad data.
    """
    columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    error_message = f"no {table} table with {' and '.join(columns)} at {path}{advice}"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise MissingTableError(error_message) from error
    if not set(columns) <= set(df.columns):
        raise MissingTableError(error_message)
    return df.select(columns)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored corpus as ``(file_name, text)``."""
    return read_table(spark, "corpus", path, advice="; load the books first")


def _collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect stop words, enforcing a size limit because the tokenizer embeds them as a literal."""
    rows = stop_words.dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"over {MAX_STOP_WORDS} words are too many for a stop list")
    return [row.word for row in rows]


def read_stop_words(spark: SparkSession, path: str | None = None) -> list[str]:
    """Read the stop words at ``path``, defaulting to Spark's English list."""
    if path is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    return _collect_stop_words(read_table(spark, "stop_words", path))


@dataclass(frozen=True)
class Library:
    """A folder containing ``<table>.parquet`` for the tables in :data:`SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return filesystem.join_path(self.folder, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return scan_table(self.spark, table, self.path(table))

    def books(self) -> DataFrame:
        """Return the corpus, with enough partitions to process full texts on all cores."""
        return ensure_min_partitions(self.table("corpus"), "file_name")

    def lines(self) -> DataFrame:
        """Return the ``book_lines`` table, with enough partitions to use all cores."""
        return ensure_min_partitions(self.table("book_lines"), "file_name", "line_no")

    def stop_words(self) -> list[str]:
        """Return the library's stop words."""
        return _collect_stop_words(self.table("stop_words"))
