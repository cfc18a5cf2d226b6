"""Triangle counts and local clustering via tiled multiplication of the cohort adjacency matrix.

In a dense graph, two-hop paths far outnumber edges, so they are never materialized as rows.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number

from shelfscope.functions.vectors import ratio_or_zero
from shelfscope.kernels import adjacency
from shelfscope.operators.network.cohorts import CohortGraph
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.scratch import checkpoint

COHORTS_PER_BLOCK = 1024


def _count_closed_walks(matrix_entries: DataFrame, side: int) -> DataFrame:
    """Return ``(block, slot, walks)``, counting 3-hop walks from an author back to their cohort."""
    tiles = checkpoint(
        matrix_entries.groupBy("row_block", "column_block").applyInArrow(
            lambda tile: adjacency.pack_tile(tile, side),
            "row_block int, column_block int, tile struct<bits binary, sizes array<double>>",
        )
    )
    num_partitions = get_task_count(matrix_entries.sparkSession)
    return (
        tiles.toDF("block", "via", "first_leg")
        .join(tiles.toDF("via", "far", "second_leg").hint("merge"), "via")
        .repartition(num_partitions, "block", "far")
        .join(tiles.toDF("block", "far", "direct").hint("merge"), ["block", "far"])
        .mapInArrow(
            partial(adjacency.closed_walks, side=side),
            "block int, slot int, walks long",
        )
        .groupBy("block", "slot")
        .agg(F.sum("walks").alias("walks"))
    )


def author_triangles(graph: CohortGraph) -> DataFrame:
    """Return ``(author, neighbours, triangles, clustering)``, treating edges as undirected."""
    links = checkpoint(
        graph.links(directed=False).select("source", "target", "fan_out")
    )
    self_loops = links.filter(col("source") == col("target")).select(
        col("source").alias("cohort"), lit(1).alias("loop")
    )
    num_blocks = max(math.ceil(graph.cohort_count / COHORTS_PER_BLOCK), 1)
    matrix_indices = LookupTable(
        graph.cohorts.select("cohort", "size")
        .withColumn("block", pmod(F.hash("cohort"), lit(num_blocks)))
        .withColumn(
            "slot", row_number().over(Window.partitionBy("block").orderBy("cohort")) - 1
        )
        .join(self_loops, "cohort", "left")
        .fillna(0),
        "cohort",
    )
    side = (matrix_indices.table.agg(F.max("slot")).first()[0] or 0) + 1

    indexed_links = matrix_indices.join(
        links.withColumnRenamed("target", "cohort")
    ).select(
        col("source").alias("cohort"),
        "fan_out",
        col("block").alias("column_block"),
        col("slot").alias("column"),
        col("size").alias("column_size"),
        col("loop").alias("column_loop"),
    )
    matrix_entries = matrix_indices.join(indexed_links).select(
        col("block").alias("row_block"),
        col("slot").alias("row"),
        "column_block",
        "column",
        "column_size",
    )
    neighbour_counts = indexed_links.groupBy("cohort").agg(
        F.sum("fan_out").alias("neighbours"),
        F.sum(col("column_size") * col("column_loop")).alias("looped"),
    )
    # Subtract walks that repeat an author via a cohort self-loop, since they are not triangles.
    # Divide by two because each triangle is counted once in each direction.
    triangle_count = expr("(walks - looped - 2 * loop * neighbours) div 2")
    cohort_metrics = (
        matrix_indices.table.join(neighbour_counts, "cohort")
        .join(_count_closed_walks(matrix_entries, side), ["block", "slot"])
        .select("cohort", "neighbours", triangle_count.alias("triangles"))
    )
    max_triangles = col("neighbours") * (col("neighbours") - 1) / 2
    return (
        graph.per_author(cohort_metrics)
        .select("author", "neighbours", "triangles")
        .fillna(0)
        .withColumn("clustering", ratio_or_zero("triangles", max_triangles))
    )
