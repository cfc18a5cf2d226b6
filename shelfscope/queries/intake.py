"""Ingestion queries over raw files and line records."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import text as jobs
from shelfscope.operators import files, lines
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw files the loader skips and why, and which would lose characters on decoding."""
    return files.folder_audit(Library(spark, folder).table("book_files"))


def drop_empty_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop empty input lines and deduplicate the rest."""
    return lines.deduplicate_lines(
        lines.drop_empty_lines(Library(spark, folder).table("book_lines"))
    )


def assemble_books(spark: SparkSession, folder: str) -> DataFrame:
    """Reassemble books in line order from out-of-order and duplicated line records."""
    return lines.assemble_books(Library(spark, folder).table("book_lines"))


def file_word_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length and vocabulary statistics for each ingested file."""
    return lines.file_word_statistics(Library(spark, folder).lines())


def body_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words inside and outside book bodies to show how boilerplate distorts the counts."""
    return lines.body_word_count(Library(spark, folder).lines())


def positional_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a positional index of the words in each ingested file."""
    input_path = Library(spark, folder).path("book_lines")
    return jobs.build_positional_index(
        spark, input_path, new_scratch_path(spark, "positions")
    )
