"""Edges and degrees of the author graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    sequence,
    transform,
    when,
)

from shelfscope.functions.headers import CALENDAR_YEARS
from shelfscope.operators import summaries
from shelfscope.operators.network.cohorts import (
    WINDOW_YEARS,
    CohortGraph,
    explode_endpoints,
    validate_window,
    years_after,
)
from shelfscope.plans.joins import LookupTable, aggregate_matches
from shelfscope.plans.ranking import add_running_totals, top_overall
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics

AUTHORS_PER_ROSTER = 256

EDGE_COLUMNS = ["influencer", "influenced"]

# Offset added to the new snapshot's years so that no window can span both snapshots.
_NEW_CALENDAR = 3 * CALENDAR_YEARS


def _split_large_cohorts(graph: CohortGraph) -> CohortGraph:
    if graph.largest_cohort <= AUTHORS_PER_ROSTER:
        return graph
    num_splits = ceil(col("size") / AUTHORS_PER_ROSTER).alias("pieces")
    return graph.split(graph.cohorts.select("cohort", num_splits))


def _expand_to_author_edges(graph: CohortGraph, links: DataFrame) -> DataFrame:
    """Expand the ``source`` and ``target`` cohorts into author pairs, excluding self-loops.

    Links are unique and cohorts disjoint, so the large result needs no deduplication or shuffle.
    """
    authors_by_cohort = LookupTable(
        graph.members.groupBy(*graph.key)
        .agg(collect_list("author").alias("authors"))
        .join(graph.cohorts, graph.key)
        .select("cohort", "authors"),
        "cohort",
    )
    extra_columns = [name for name in links.columns if name not in ("source", "target")]
    for endpoint in ("source", "target"):
        links_with_authors = authors_by_cohort.join(
            links.withColumnRenamed(endpoint, "cohort")
        )
        links = links_with_authors.drop("cohort").withColumnRenamed("authors", endpoint)
    return (
        links.withColumn("influencer", explode("source"))
        .select("influencer", explode("target").alias("influenced"), *extra_columns)
        .filter(col("influencer") != col("influenced"))
    )


def influence_edges(graph: CohortGraph) -> DataFrame:
    """Return the distinct ``(influencer, influenced)`` edges."""
    graph = _split_large_cohorts(graph)
    return _expand_to_author_edges(graph, graph.links().select("source", "target"))


def edge_changes(
    before: DataFrame, after: DataFrame, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return ``(influencer, influenced, status)`` for edges added or removed between snapshots.

    Both snapshots have ``(author, years)``. Authors with the same old and new years form a cohort.
    Each link records which snapshots contain it, and only changed links are expanded to edges.
    """
    empty_years = array().cast("array<int>")
    old_years = coalesce("old", empty_years)
    shifted_new_years = transform(
        coalesce("new", empty_years), lambda year: year + _NEW_CALENDAR
    )
    members = (
        before.withColumnRenamed("years", "old")
        .join(after.withColumnRenamed("years", "new"), "author", "full")
        .select("author", concat(old_years, shifted_new_years).alias("years"))
    )
    graph = _split_large_cohorts(CohortGraph(members, window))
    is_new = col("year") >= _NEW_CALENDAR
    links = graph.links_through(
        explode(years_after("years", graph.window)).alias("year"),
        held=bool_or(~is_new),
        holds=bool_or(is_new),
    )
    status = when(col("holds"), "added").otherwise("removed").alias("status")
    changed_links = links.filter(col("held") != col("holds"))
    return _expand_to_author_edges(
        graph, changed_links.select("source", "target", status)
    )


def weighted_influence_edges(
    dated_books: DataFrame, window: int = WINDOW_YEARS
) -> DataFrame:
    """Return each edge with its ``book_pairs`` count, ``min_gap`` in years and ``mutual`` flag.

    Books are pre-aggregated by author and year. Each author then gets one row for every year
    within the window of their releases. It holds the weight that a book from that year adds to an
    outgoing edge, and whether that book creates an incoming edge.
    """
    window = validate_window(window)
    book_counts, metrics = materialize_with_metrics(
        dated_books.groupBy("author", "year").agg(count("*").alias("books")),
        authors=approx_count_distinct("author"),
    )
    gap = col("gap")
    year_weights = (
        book_counts.withColumn("gap", explode(sequence(lit(-window), lit(window))))
        .filter(gap != 0)
        .groupBy(col("author").alias("influencer"), (col("year") + gap).alias("year"))
        .agg(
            F.sum(when(gap > 0, col("books"))).alias("earlier_books"),
            F.min(when(gap > 0, gap)).alias("gap"),
            bool_or(gap < 0).alias("has_later_book"),
        )
    )
    edges = aggregate_matches(
        year_weights,
        book_counts.withColumnRenamed("author", "influenced"),
        "year",
        ("influencer", "influenced"),
        metrics["authors"],
        {
            "book_pairs": F.sum(col("earlier_books") * col("books")),
            "min_gap": F.min("gap"),
            "mutual": bool_or("has_later_book"),
        },
    )
    return edges.filter(
        (col("influencer") != col("influenced")) & col("min_gap").isNotNull()
    )


def distinct_authors(dated_books: DataFrame) -> DataFrame:
    """Return the distinct authors of ``dated_books``, which are the nodes of the graph."""
    return dated_books.select("author").distinct()


def _compute_cohort_degrees(links: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    endpoints = explode_endpoints(
        {"in_degree": zero, "out_degree": col("fan_out")},
        {"in_degree": col("fan_in"), "out_degree": zero},
    )
    degree_sums = [
        F.sum(degree_column).alias(degree_column)
        for degree_column in ("in_degree", "out_degree")
    ]
    return links.select(endpoints).groupBy("cohort").agg(*degree_sums)


def _compute_degree_metrics(graph: CohortGraph, links: DataFrame) -> DataFrame:
    degrees = graph.per_author(_compute_cohort_degrees(links))
    return degrees.select("author", "in_degree", "out_degree").fillna(0)


def author_metrics(graph: CohortGraph) -> DataFrame:
    """Return ``(author, in_degree, out_degree)`` for every author without materializing edges."""
    return _compute_degree_metrics(graph, graph.links())


def positive_degrees(graph: CohortGraph, degree_column: str) -> DataFrame:
    """Return ``author`` with ``in_degree`` or ``out_degree``, where that degree is positive."""
    return (
        author_metrics(graph)
        .select("author", degree_column)
        .filter(col(degree_column) > 0)
    )


def build_edges_and_metrics(graph: CohortGraph) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`influence_edges` and :func:`author_metrics` from one cohort self-join."""
    graph = _split_large_cohorts(graph)
    links = checkpoint(graph.links().select("source", "target", "fan_out", "fan_in"))
    return _expand_to_author_edges(
        graph, links.select("source", "target")
    ), _compute_degree_metrics(graph, links)


def top_by_degree(metrics: DataFrame, degree_column: str, k: int = 5) -> DataFrame:
    """Return ranked metrics for the top ``k`` authors by ``in_degree`` or ``out_degree``."""
    return top_overall(metrics, [desc(degree_column), "author"], k)


def summary(
    dated_books: DataFrame, metrics: DataFrame, window: int, k: int = 5
) -> DataFrame:
    """Build a summary table of the graph's size and its top authors by in- and out-degree.

    ``metrics`` is read three times, so it should be materialized.
    """
    graph_stats = metrics.agg(
        coalesce(F.sum("out_degree"), lit(0)).alias("total_edges")
    ).select(
        dated_books.agg(count("*")).scalar().alias("dated_books"),
        lit(window).alias("window_years"),
        "total_edges",
    )
    rankings = [
        summaries.build_ranking_section(
            section, top_by_degree(metrics, degree_column, k), "author", degree_column
        )
        for section, degree_column in (
            ("top_influencers", "out_degree"),
            ("top_influenced", "in_degree"),
        )
    ]
    return summaries.combine_sections(summaries.statistics(graph_stats), *rankings)


def degree_distribution(graph: CohortGraph) -> DataFrame:
    """Return ``(direction, degree, authors, share_at_least)`` for incoming and outgoing edges."""
    histogram = (
        graph.cohorts.join(_compute_cohort_degrees(graph.links()), "cohort", "left")
        .select("size", col("in_degree").alias("in"), col("out_degree").alias("out"))
        .fillna(0)
        .unpivot("size", ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.sum("size").alias("authors"))
    )
    running_totals = add_running_totals(
        histogram, ["direction", desc("degree")], so_far=col("authors")
    )
    # The "out" totals include the preceding "in" rows, which count every author once.
    cumulative_count = col("so_far") - graph.author_count * (
        col("direction") == "out"
    ).cast("long")
    return running_totals.select(
        *histogram.columns,
        (cumulative_count / graph.author_count).alias("share_at_least")
    )
