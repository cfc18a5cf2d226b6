"""Reachability, hop distances and connected components of the author graph.

A path enters an author through one of their release years and can leave through any of them, so
only the reached years need tracking and the cost is linear in the number of authors. Tables with
one row per year or era are safe to broadcast because years have at most four digits.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    when,
)

from shelfscope.operators.network.cohorts import CohortGraph, years_after, years_before
from shelfscope.operators.network.edges import author_metrics
from shelfscope.plans.components import connected_components
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics

# A HyperLogLog sketch of 2^12 registers takes 4 KB and has a standard error of 1.6%.
REACH_SKETCH_BITS = 12


def _explode_adjacent_years(window: int) -> Column:
    """Explode the years one hop away, following edges forward if ``outward``, else backward."""
    adjacent_years = when(col("outward"), years_after("years", window))
    return explode(adjacent_years.otherwise(years_before("years", window))).alias(
        "year"
    )


def _compute_hops_to_years(graph: CohortGraph, centre: str | None) -> DataFrame:
    """Return ``(outward, year, hops)`` from a BFS from ``centre`` in both directions at once."""
    visited = (
        graph.members.filter(col("author") == centre)
        .select("years", explode(lit([True, False])).alias("outward"))
        .select("outward", _explode_adjacent_years(graph.window), lit(1).alias("hops"))
    )
    cohort_years = graph.cohorts.select("cohort", explode("years").alias("year"))
    for hops in count(1):
        frontier = broadcast(visited.filter(col("hops") == hops))
        next_hop_years = (
            cohort_years.join(frontier, "year")
            .select("cohort", "outward")
            .distinct()
            .join(graph.cohorts, "cohort")
            .select("outward", _explode_adjacent_years(graph.window), lit(hops + 1))
        )
        visited, metrics = materialize_with_metrics(
            visited.union(next_hop_years)
            .groupBy("outward", "year")
            .agg(F.min("hops").alias("hops")),
            new=count_if(col("hops") > hops),
        )
        if not metrics["new"]:
            return visited


def compute_hop_distances(graph: CohortGraph, centre: str | None = None) -> DataFrame:
    """Return ``(author, hops_from_centre, hops_to_centre)``, null where no directed path exists.

    ``centre`` defaults to the author with the highest out-degree.
    """
    if centre is None:
        top_row = author_metrics(graph).orderBy(desc("out_degree"), "author").first()
        centre = top_row.author if top_row else None
    hops = when(col("author") == centre, 0)
    return (
        graph.members.select("author", explode("years").alias("year"))
        .join(broadcast(_compute_hops_to_years(graph, centre)), "year", "left")
        .groupBy("author")
        .agg(
            F.min(hops.when(col("outward"), col("hops"))).alias("hops_from_centre"),
            F.min(hops.when(~col("outward"), col("hops"))).alias("hops_to_centre"),
        )
    )


def _assign_eras(graph: CohortGraph) -> DataFrame:
    """Sessionize the release years into eras and return ``(year, era)``.

    An era is a run of two or more release years with no gap longer than the window. Within an era,
    every author can reach all authors of its later years. No edge spans two eras.
    """
    window_spec = Window.orderBy("year")
    continues_era = (
        col("year") - lag("year").over(window_spec) <= graph.window
    ).eqNullSafe(True)
    return (
        graph.cohorts.select(explode("years").alias("year"))
        .distinct()
        .withColumn("opens_era", ~continues_era)
        .withColumn("era", count_if("opens_era").over(window_spec))
        .withColumn("length", F.count("*").over(Window.partitionBy("era")))
        .filter(col("length") > 1)
        .select("year", "era")
    )


def _label_weak_components(era_spans: DataFrame) -> DataFrame:
    """Return ``(cohort, label)`` for the weakly connected components.

    Each era is weakly connected, and authors with books in several eras connect those eras.
    """
    era_edges = era_spans.select(
        F.min("era").over(Window.partitionBy("cohort")).alias("first"), "era"
    )
    labels = connected_components(era_edges.distinct()).toDF("era", "label")
    return era_spans.join(broadcast(labels), "era").select("cohort", "label").distinct()


def _find_earliest_reachable_years(eras: DataFrame, era_spans: DataFrame) -> DataFrame:
    """Return ``(year, to_era, to_year)``: the earliest year in each era reachable from ``year``.

    An author with a later book in the same era provides a transition to their first year in each
    of their eras. The transitions are self-joined until they converge, doubling the path length on
    each iteration.
    """
    destinations = era_spans.select(
        "cohort", col("era").alias("to_era"), col("first").alias("to_year")
    )
    earliest_year = F.min("to_year").alias("to_year")
    transitions = (
        era_spans.join(destinations, "cohort")
        .groupBy("era", "last", "to_era")
        .agg(earliest_year)
    )
    paths = (
        transitions.join(broadcast(eras), "era")
        .filter(col("year") < col("last"))
        .select("year", "to_era", "to_year")
        .union(eras.select("year", "era", "year"))
    )
    num_partitions = get_task_count(eras.sparkSession)
    previous_checksum = None
    while True:
        reachable = LookupTable(
            paths.groupBy("year", "to_era").agg(earliest_year), "year"
        )
        checksum = reachable.rows, reachable.table.agg(F.sum("to_year")).first()
        if checksum == previous_checksum:
            return reachable.table
        previous_checksum = checksum
        path_prefixes = reachable.table.select("year", "to_year").toDF("origin", "year")
        extended_paths = reachable.join(
            path_prefixes.repartition(num_partitions, "origin")
        )
        paths = extended_paths.select(col("origin").alias("year"), "to_era", "to_year")


def _label_strong_components(eras: DataFrame, era_spans: DataFrame) -> DataFrame:
    """Return ``(cohort, label)`` for cohorts on a cycle.

    The label is the earliest year of the strongly connected component.
    """
    reachable = _find_earliest_reachable_years(eras, era_spans)
    return_paths = reachable.toDF("to_year", "era", "back_to")
    cycle_labels = (
        reachable.join(broadcast(eras), "year")
        .join(return_paths, ["to_year", "era"])
        .filter(col("back_to") <= col("year"))
        .groupBy(col("year").alias("first"))
        .agg(F.min("to_year").alias("label"))
    )
    span_pairs = era_spans.select("cohort", "first").join(
        era_spans.drop("first"), "cohort"
    )
    return (
        LookupTable(reachable.toDF("first", "era", "back_to"), ["first", "era"])
        .join(span_pairs)
        .filter(col("back_to") < col("last"))
        .join(broadcast(cycle_labels), "first")
        .select("cohort", "label")
        .distinct()
    )


def find_components(graph: CohortGraph) -> DataFrame:
    """Return each author's weakly and strongly connected components and their sizes.

    Each component is labelled with its first author by name.
    """
    eras = checkpoint(_assign_eras(graph))
    era_spans = checkpoint(
        graph.cohorts.select("cohort", explode("years").alias("year"))
        .join(broadcast(eras), "year")
        .groupBy("cohort", "era")
        .agg(F.min("year").alias("first"), F.max("year").alias("last"))
    )
    labelled_cohorts = checkpoint(
        graph.cohorts.select("cohort", "size", "first_author")
        .join(
            _label_weak_components(era_spans).toDF("cohort", "weak"), "cohort", "left"
        )
        .join(
            _label_strong_components(eras, era_spans).toDF("cohort", "strong"),
            "cohort",
            "left",
        )
    )
    cohort_components = labelled_cohorts.select("cohort", "weak", "strong")
    output_columns = []
    for kind in ("weak", "strong"):
        name_column = f"{kind}_component"
        size_column = f"{kind}_size"
        components = labelled_cohorts.groupBy(kind).agg(
            F.min("first_author").alias(name_column), F.sum("size").alias(size_column)
        )
        cohort_components = cohort_components.join(broadcast(components), kind, "left")
        output_columns += [
            coalesce(name_column, "author").alias(name_column),
            coalesce(size_column, lit(1)).alias(size_column),
        ]
    return graph.per_author(cohort_components).select("author", *output_columns)


def approximate_reach(graph: CohortGraph, max_hops: int = 3) -> DataFrame:
    """Return ``(author, hops, reach)``, estimating how many other authors are within ``hops``.

    Implements HyperANF (Boldi, Rosa and Vigna, 2011) with years as intermediate nodes. A year's
    sketch covers its authors and everyone they reach; a cohort merges the sketches of the years it
    reaches.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    exploded_years = explode("years").alias("year")
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    year_sketches = checkpoint(
        graph.members.select("author", exploded_years)
        .groupBy("year")
        .agg(hll_sketch_agg("author", REACH_SKETCH_BITS).alias("sketch"))
    )
    adjacent_years = graph.cohorts.select(
        "cohort", explode(years_after("years", graph.window)).alias("year")
    )
    # Authors may reach themselves. Adding one cohort member makes every sketch overcount by
    # exactly one, which is then subtracted from the estimate.
    state = graph.cohorts.groupBy("cohort", "years").agg(
        hll_sketch_agg("first_author", REACH_SKETCH_BITS).alias("itself"),
        array().cast("array<long>").alias("reaches"),
    )
    estimate = hll_sketch_estimate(hll_union("sketch", "itself")) - 1
    reach_by_hop = array_append(
        "reaches", greatest(estimate, array_max("reaches"), lit(0))
    )
    for hops in range(1, max_hops + 1):
        if hops > 1:
            propagated_sketches = state.select(exploded_years, "sketch")
            year_sketches = checkpoint(
                year_sketches.union(propagated_sketches)
                .groupBy("year")
                .agg(merged_sketch)
            )
        cohort_sketches = (
            adjacent_years.join(broadcast(year_sketches), "year")
            .groupBy("cohort")
            .agg(merged_sketch)
        )
        state = checkpoint(
            state.drop("sketch")
            .join(cohort_sketches, "cohort", "left")
            .withColumn("reaches", reach_by_hop)
        )
    return (
        graph.per_author(state.select("cohort", "reaches"))
        .select("author", posexplode("reaches").alias("place", "reach"))
        .select("author", (col("place") + 1).alias("hops"), "reach")
    )
