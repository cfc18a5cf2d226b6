"""Extract catalogue metadata from book headers, and build reports and audits on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from shelfscope.functions import headers, text
from shelfscope.operators import summaries
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import select_without_pushdown
from shelfscope.plans.ranking import first_per_group, add_running_totals, top_overall
from shelfscope.plans.scratch import checkpoint, spool

COVERED_FIELDS = ("title", "author", "year", "language")


def metadata_columns() -> list[Column]:
    """Return the expressions that parse the metadata fields from the ``text`` column."""
    return [
        headers.extract_header_field("title"),
        headers.extract_header_field("author"),
        headers.year(),
        headers.extract_header_field("language"),
        headers.extract_header_field("encoding"),
        headers.release_date(),
    ]


def extract_metadata(books: DataFrame) -> DataFrame:
    """Extract the title, author, year, language, encoding and release date of each book."""
    return books.select("file_name", *metadata_columns())


def corpus_size(books: DataFrame) -> DataFrame:
    """Return a single row with the ``total_books`` count."""
    return books.agg(count("*").alias("total_books"))


def coverage(metadata: DataFrame) -> DataFrame:
    """Return a single row with each field's non-null count and percentage, and the year range."""
    total = count("*")
    return metadata.agg(
        total.alias("total_books"),
        *(count(name).alias(f"with_{name}") for name in COVERED_FIELDS),
        *(
            try_divide(count(name) * 100.0, total).alias(f"pct_{name}")
            for name in COVERED_FIELDS
        ),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def distribution(metadata: DataFrame, field: str) -> DataFrame:
    """Return ``(field, count)``, counting books per non-null value without normalization."""
    return select_without_pushdown(metadata, field).dropna().groupBy(field).count()


def frequency_sort_order(field: str) -> list[Column]:
    """Return the sort keys for a distribution: count descending, with ties broken by value."""
    return [desc("count"), asc(field)]


def rank_distribution(counts: DataFrame, field: str) -> DataFrame:
    """Add a 1-based ``rank`` to a distribution. Free-text headers can have high cardinality."""
    ranked = add_running_totals(counts, frequency_sort_order(field), rank=lit(1))
    return ranked.withColumn("rank", col("rank").cast("int"))


def top_values(metadata: DataFrame, field: str, k: int) -> DataFrame:
    """Return ``(rank, field, count)`` for the ``k`` most frequent values."""
    return top_overall(distribution(metadata, field), frequency_sort_order(field), k)


def summary(metadata: DataFrame, k: int = 5) -> DataFrame:
    """Build a summary table of coverage metrics and the top languages and authors.

    ``metadata`` is scanned three times, so it should be materialized.
    """
    coverage_cols = [
        f"{prefix}_{name}" for name in COVERED_FIELDS for prefix in ("with", "pct")
    ]
    metrics = coverage(metadata).select(
        "total_books", *coverage_cols, "min_year", "max_year"
    )
    return summaries.combine_sections(
        summaries.statistics(metrics),
        summaries.build_ranking_section(
            "languages", top_values(metadata, "language", k), "language", "count"
        ),
        summaries.build_ranking_section(
            "authors", top_values(metadata, "author", k), "author", "count"
        ),
    )


def header_audit(books: DataFrame) -> DataFrame:
    """Return one row per book and issue: a missing field, or a strict/loose year mismatch."""
    fields = books.select("file_name", *metadata_columns(), headers.loose_year())
    checks = {f"no_{name}": col(name).isNull() for name in (*headers.LABELS, "year")}
    checks["year_conflict"] = ~col("year").eqNullSafe(col("loose_year"))
    issues = array_compact(
        array(*(when(cond, issue) for issue, cond in checks.items()))
    )
    return fields.select(
        "file_name", explode(issues).alias("issue"), "year", "loose_year"
    )


def catalog_cube(metadata: DataFrame) -> DataFrame:
    """Count books and distinct authors by year, language and encoding, with all subtotals.

    ``level`` is the bitmask of rolled-up dimensions: 4 for year, 2 for language and 1 for encoding.
    Books are pre-aggregated per author, so the cube expands counts rather than individual books.
    """
    dimensions = ["year", "language", "encoding"]
    return (
        metadata.groupBy(*dimensions, "author")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("count").alias("books"),
            count_distinct("author").alias("authors"),
        )
        .select("level", *dimensions, "books", "authors")
    )


def author_profiles(books: DataFrame) -> DataFrame:
    """Return book, distinct title and raw word counts, year range and main language per author."""
    fields = [
        headers.extract_header_field(name) for name in ("author", "title", "language")
    ]
    word_count = size(text.raw_words("text")).alias("raw_words")
    book_stats = spool(books.select(*fields, headers.year(), word_count)).dropna(
        subset="author"
    )
    totals = book_stats.groupBy("author").agg(
        count("*").alias("books"),
        count_distinct("title").alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("raw_words").alias("raw_words"),
    )
    language_counts = (
        book_stats.dropna(subset="language").groupBy("author", "language").count()
    )
    main_languages = first_per_group(
        language_counts, ["author"], frequency_sort_order("language")
    )
    return totals.join(main_languages, "author", "left").select(
        "author",
        "books",
        "titles",
        "first_year",
        "last_year",
        col("language").alias("main_language"),
        "raw_words",
    )


def author_name_variants(metadata: DataFrame) -> DataFrame:
    """Map each author name to its most frequent variant, ignoring case and whitespace."""
    variants = checkpoint(
        distribution(metadata, "author").select(
            "author",
            text.name_key("author").alias("name_key"),
            col("count").alias("books"),
        )
    )
    canonical_names = variants.groupBy("name_key").agg(
        min_by("author", struct(-col("books"), "author")).alias("main_spelling"),
        F.sum("books").alias("total_books"),
    )
    return (
        LookupTable(canonical_names, "name_key")
        .join(variants)
        .select("author", "name_key", "books", "main_spelling", "total_books")
    )
