"""Author graph metrics by window size and by cutoff year.

Both need actual rather than canonicalized release years, so cohorts here group authors with
identical years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from shelfscope.operators.network.cohorts import (
    WINDOW_YEARS,
    CohortGraph,
    explode_endpoints,
    careers,
)


def _explode_following_years(window: int) -> Column:
    """Explode each ``year`` in the window after a release, with the ``gap`` since the last one."""
    years = col("years")
    year_ranges = transform(
        years,
        lambda year, index: transform(
            sequence(year + 1, least(year + window, get(years, index + 1))),
            lambda later_year: struct(
                later_year.alias("year"), (later_year - year).alias("gap")
            ),
        ),
    )
    return inline(flatten(year_ranges))


def sweep_window_sizes(dated_books: DataFrame, max_window: int = 20) -> DataFrame:
    """Return the edge count, linked author count and maximum out-degree for each window size.

    Window sizes range from 1 to ``max_window``. Links are computed once, each with the smallest
    window that includes it.
    """
    graph = CohortGraph(careers(dated_books), max_window)
    zero = lit(0).cast("long")
    endpoints = explode_endpoints(
        {"size": col("source_size"), "degree": col("fan_out")},
        {"size": col("target_size"), "degree": zero},
    )
    degrees_by_window = (
        graph.links_through(_explode_following_years(graph.window), gap=F.min("gap"))
        .select("gap", endpoints)
        .groupBy("cohort", "size", "gap")
        .agg(F.sum("degree").alias("degree"))
        .withColumn("window_years", explode(sequence("gap", lit(max_window))))
        .groupBy("window_years", "cohort", "size")
        .agg(F.sum("degree").alias("degree"))
        .drop("cohort")
    )
    window_sizes = dated_books.sparkSession.range(1, max_window + 1, numPartitions=1)
    return (
        degrees_by_window.union(window_sizes.select(col("id").cast("int"), zero, zero))
        .groupBy("window_years")
        .agg(
            F.sum(col("size") * col("degree")).alias("total_edges"),
            F.sum("size").alias("linked_authors"),
            F.max("degree").alias("max_out_degree"),
        )
    )


def growth_by_year(dated_books: DataFrame, window: int = WINDOW_YEARS) -> DataFrame:
    """Count new authors and edges per release year, with running totals.

    An edge is counted in the year of the influenced author's earliest book that creates it.
    """
    graph = CohortGraph(careers(dated_books), window)
    new_edges = graph.links_through(
        _explode_following_years(graph.window), year=F.min("year")
    ).select(
        "year",
        lit(0).alias("authors"),
        (col("source_size") * col("fan_out")).alias("edges"),
    )
    new_authors = graph.cohorts.select(
        "size", posexplode("years").alias("place", "year")
    ).select("year", when(col("place") == 0, col("size")).otherwise(0), lit(0))
    # An unpartitioned window is safe here: there is at most one row per four-digit year.
    window_spec = Window.orderBy("year")
    return (
        new_edges.union(new_authors)
        .groupBy("year")
        .agg(F.sum("authors").alias("new_authors"), F.sum("edges").alias("new_edges"))
        .withColumns(
            {
                "total_authors": F.sum("new_authors").over(window_spec),
                "total_edges": F.sum("new_edges").over(window_spec),
            }
        )
    )
