"""Jobs that ingest a folder of books into the corpus and generate the three standard reports.

Every job overwrites its outputs, so reruns are idempotent. Each analysis writes its ``summary``
last.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfscope.jobs.text import stored_books
from shelfscope.operators import files, hashed, metadata, summaries
from shelfscope.operators.network import edges
from shelfscope.operators.network.cohorts import (
    WINDOW_YEARS,
    CohortGraph,
    author_years,
    validate_window,
)
from shelfscope.plans.layout import run_concurrently
from shelfscope.plans.scratch import materialize_with_metrics
from shelfscope.sources import filesystem, sinks
from shelfscope.sources.filesystem import join_path
from shelfscope.sources.folder import books_fingerprint, read_books, read_all_files
from shelfscope.sources.library import read_corpus

log = logging.getLogger(__name__)

# The outputs that each analysis writes to its folder.
OUTPUTS = {
    "metadata": (
        "books",
        "books_per_year",
        "books_per_language",
        "books_per_encoding",
        "top_authors",
        "summary",
    ),
    "similarity": ("vectors", "neighbours", "summary"),
    "network": ("dated_books", "edges", "author_metrics", "summary"),
}


def audit_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write an audit of whether the loader accepts each file in a folder, and its encoding."""
    audit = sinks.write_parquet(
        files.folder_audit(read_all_files(spark, folder)), output
    )
    for row in sorted(audit.groupBy("status", "actual_encoding").count().collect()):
        log.info("%s, %s: %d", *row)
    return audit


def load_books(spark: SparkSession, folder: str, corpus: str) -> int:
    """Overwrite the corpus with the ``.txt`` books in a folder and return the book count."""
    _, metrics = materialize_with_metrics(
        read_books(spark, folder),
        lambda books: sinks.write_parquet(books, corpus),
        books=count("*"),
    )
    log.info("Loaded %d books into %s", metrics["books"], corpus)
    return metrics["books"]


def export_distribution(catalogue: DataFrame, field: str, path: str) -> DataFrame:
    """Overwrite a CSV folder with book counts per value; sort years by value, others by count."""
    sort_cols = ["year"] if field == "year" else metadata.frequency_sort_order(field)
    return sinks.write_csv(
        metadata.distribution(catalogue, field).orderBy(*sort_cols), path
    )


def _publish_summary(spark: SparkSession, lines: Sequence[str], output: str) -> None:
    sinks.write_report(spark, lines, join_path(output, "summary"))
    log.info("%s", "\n".join(lines))


def report_metadata(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write every book's header fields, their distributions and a summary; return the fields."""
    book_metadata = metadata.extract_metadata(read_corpus(spark, corpus))
    catalogue = sinks.write_parquet(book_metadata, join_path(output, "books"))
    export_tasks = [
        partial(
            export_distribution,
            catalogue,
            field,
            join_path(output, f"books_per_{field}"),
        )
        for field in ("year", "language", "encoding")
    ]
    top_authors = metadata.top_values(catalogue, "author", 10)
    summary, *_ = run_concurrently(
        spark,
        lambda: metadata.summary(catalogue).collect(),
        lambda: sinks.write_csv(top_authors, join_path(output, "top_authors")),
        *export_tasks,
    )
    _publish_summary(spark, summaries.render_report("Book metadata", summary), output)
    return catalogue


def report_similarity(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: Iterable[str],
    target: str | None = None,
    k: int = 5,
    num_features: int = hashed.NUM_FEATURES,
    trial_books: int | None = None,
) -> DataFrame:
    """Write the books' hashed TF-IDF vectors and the ``k`` books most similar to the target.

    The target defaults to the first file name in sort order. ``trial_books`` limits the number of
    books for a trial run. Returns ``(rank, file_name, similarity, target, total_books)``.
    """
    books = stored_books(spark, corpus)
    if trial_books is not None:
        books = hashed.limit_corpus(books, trial_books)
    model = hashed.HashedTfIdf(books, stop_words, num_features)
    target_row = hashed.find_target(model.vectors(), target)
    name = target_row.file_name if target_row else None

    book_vectors = sinks.write_parquet(model.vectors(), join_path(output, "vectors"))
    top_k = hashed.top_similar(
        hashed.cosine_to_target(book_vectors, target_row), k
    ).withColumns(
        {
            "target": lit(name).cast("string"),
            "total_books": lit(model.total_books).cast("long"),
        }
    )
    top_k = sinks.write_parquet(top_k, join_path(output, "neighbours"))
    report = [
        "Book similarity",
        "",
        f"Books: {model.total_books}",
        f"Target: {name or 'none'}",
        f"Features: {num_features}",
        "",
        *(
            f"{rank}. {book}: {score:.4f}"
            for rank, book, score, *_ in sorted(top_k.collect())
        ),
    ]
    _publish_summary(spark, report, output)
    return top_k


def report_network(
    spark: SparkSession, corpus: str, output: str, window: int = WINDOW_YEARS
) -> DataFrame:
    """Write the author network's edges, degrees and summary; return the degrees."""
    window = validate_window(window)
    books = read_corpus(spark, corpus)
    dated_books = sinks.write_parquet(
        author_years(books), join_path(output, "dated_books")
    )
    edges_df, degrees = edges.build_edges_and_metrics(
        CohortGraph.of(dated_books, window)
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: sinks.write_parquet(degrees, join_path(output, "author_metrics")),
        lambda: sinks.write_parquet(edges_df, join_path(output, "edges")),
    )
    summary = edges.summary(dated_books, metrics, window).collect()
    _publish_summary(spark, summaries.render_report("Author network", summary), output)
    return metrics


def folder_to_reports(
    spark: SparkSession, folder: str, output: str, stop_words: Iterable[str]
) -> DataFrame:
    """Load a folder and write all three reports to ``output``; return one row of key metrics.

    An interrupted run can be resumed and skips completed steps whose inputs are unchanged. Using
    a different folder, adding, removing or modifying a book, or changing the stop words reruns
    every step that depends on that input.
    """
    corpus = join_path(output, "corpus")
    fingerprint = books_fingerprint(spark, folder)

    def run_step(
        step: str, outputs: Iterable[str], job: Callable[[], object], *params
    ) -> None:
        marker_path = join_path(output, "_inputs", step)
        inputs = json.dumps([fingerprint, *params])
        if (
            filesystem.exists(spark, marker_path)
            and filesystem.read_text(spark, marker_path) == inputs
            and all(filesystem.is_write_complete(spark, path) for path in outputs)
        ):
            log.info("The %s step is finished already", step)
            return
        # Invalidate the marker first so an interruption can't pair new outputs with old inputs.
        filesystem.write_text(spark, marker_path, "unfinished")
        job()
        filesystem.write_text(spark, marker_path, inputs)

    def run_analysis(
        name: str, analysis: Callable[..., DataFrame], *params: list[str]
    ) -> None:
        job = partial(analysis, spark, corpus, join_path(output, name), *params)
        run_step(
            name,
            [join_path(output, name, part) for part in OUTPUTS[name]],
            job,
            *params,
        )

    run_step("corpus", [corpus], partial(load_books, spark, folder, corpus))
    run_concurrently(
        spark,
        partial(run_analysis, "metadata", report_metadata),
        partial(run_analysis, "similarity", report_similarity, sorted(stop_words)),
        partial(run_analysis, "network", report_network),
    )
    return key_figures(spark, output)


def key_figures(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of summary metrics from the outputs of :func:`folder_to_reports`."""

    def read_metric(analysis: str, table: str, agg_expr: str) -> Column:
        return (
            spark.read.parquet(join_path(output, analysis, table))
            .selectExpr(agg_expr)
            .scalar()
        )

    nearest = read_metric(
        "similarity", "neighbours", "min_by(struct(file_name, similarity), rank)"
    )
    return metadata.coverage(
        spark.read.parquet(join_path(output, "metadata", "books"))
    ).select(
        "total_books",
        "with_author",
        "with_year",
        read_metric("similarity", "vectors", "min(file_name)").alias("target"),
        nearest["file_name"].alias("nearest_book"),
        nearest["similarity"].alias("nearest_similarity"),
        read_metric("network", "dated_books", "count(*)").alias("dated_books"),
        read_metric("network", "author_metrics", "count(*)").alias("authors"),
        read_metric("network", "edges", "count(*)").alias("total_edges"),
    )
