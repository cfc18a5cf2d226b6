"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfscope.plans.joins import LookupTable
from shelfscope.plans.scratch import materialize_with_metrics, spool


def _remap_merged_nodes(df: DataFrame, node_col: str, merges: LookupTable) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    joined = merges.join(df.withColumn("_node", col(node_col)), "left")
    return joined.withColumn(node_col, coalesce("_into", node_col)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the two-column edge list ``edges``.

    ``component`` is an arbitrary label that nodes share if and only if they are connected. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of
    its neighbourhood with the smallest hash. The edge count never increases, and the number of
    iterations is logarithmic in the component size, even for a path graph.
    """
    edges = spool(edges.toDF("a", "b"))
    symmetric_edges = inline(
        array(
            struct(col("a").alias("_node"), col("b").alias("_other")),
            struct(col("b").alias("_node"), col("a").alias("_other")),
        )
    )
    labels = None
    for seed in count():
        hashed_node, hashed_neighbour = (
            struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("node"))
            for name in ("_node", "_other")
        )
        representative = F.min(least(hashed_node, hashed_neighbour))["node"].alias(
            "_into"
        )
        merges = LookupTable(
            edges.select(symmetric_edges).groupBy("_node").agg(representative), "_node"
        )
        if labels is None:
            labels = merges.table.toDF("node", "component")
        else:
            # Broadcast joins can be chained in one pass, but a salted join reads its input twice.
            previous_labels = labels if merges.fits_in_memory else spool(labels)
            labels = _remap_merged_nodes(previous_labels, "component", merges)
        contracted_edges = _remap_merged_nodes(
            _remap_merged_nodes(edges, "a", merges), "b", merges
        )
        edges, metrics = materialize_with_metrics(
            contracted_edges.filter(col("a") != col("b")).distinct(),
            spool,
            links=F.count("*"),
        )
        if not metrics["links"]:
            return labels
