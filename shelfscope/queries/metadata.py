"""Metadata queries: header fields, their distributions and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import reports
from shelfscope.operators import metadata
from shelfscope.plans.scratch import checkpoint, new_scratch_path
from shelfscope.sources.library import Library


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books in the corpus."""
    return metadata.corpus_size(Library(spark, folder).table("corpus"))


def extract_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each book's title, author, year, language, encoding and release date."""
    return metadata.extract_metadata(Library(spark, folder).table("corpus"))


def metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the header fields, their distributions and a summary; return the fields."""
    corpus_path = Library(spark, folder).path("corpus")
    return reports.report_metadata(
        spark, corpus_path, new_scratch_path(spark, "metadata")
    )


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report header field completeness and the range of release years."""
    return metadata.coverage(extract_metadata(spark, folder))


def books_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Export book counts per release year as CSV and return the exported rows."""
    output_path = new_scratch_path(spark, "years")
    return reports.export_distribution(
        extract_metadata(spark, folder), "year", output_path
    )


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Export book counts per declared language as CSV and return the exported rows with ranks."""
    output_path = new_scratch_path(spark, "languages")
    exported_df = reports.export_distribution(
        extract_metadata(spark, folder), "language", output_path
    )
    return metadata.rank_distribution(exported_df, "language")


def encoding_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count books per declared character encoding."""
    return metadata.distribution(extract_metadata(spark, folder), "encoding")


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten authors by book count."""
    return metadata.top_values(extract_metadata(spark, folder), "author", 10)


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five languages by book count."""
    return metadata.top_values(extract_metadata(spark, folder), "language", 5)


def metadata_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize field coverage, year range, top languages and top authors in one table."""
    fields_df = extract_metadata(spark, folder).select(*metadata.COVERED_FIELDS)
    return metadata.summary(checkpoint(fields_df))


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing or inconsistent header fields for each affected book."""
    return metadata.header_audit(Library(spark, folder).table("corpus"))


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count books and distinct authors by year, language and encoding, with all subtotals."""
    return metadata.catalog_cube(extract_metadata(spark, folder))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's book and title counts, active years, main language and word count."""
    return metadata.author_profiles(Library(spark, folder).books())


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map author names that differ only in case or whitespace to a canonical spelling."""
    return metadata.author_name_variants(extract_metadata(spark, folder))
