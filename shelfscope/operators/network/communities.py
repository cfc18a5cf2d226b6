"""Community detection on the author graph, using local moves to increase Newman's modularity."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfscope.operators.network.cohorts import CohortGraph
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics, spool


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each cohort's current ``community``, its ``best`` candidate and the ``gain`` from moving."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    top_mover: int


def _evaluate_assignment(
    nodes: DataFrame, links: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute the modularity of an assignment and find each cohort's best move.

    ``nodes`` has ``(cohort, size, degree, community)``. An author's affinity for a community is
    their number of edges into it minus the number expected under the null model.
    """
    volume = col("size") * col("degree")
    # Safe to broadcast: communities start as decades (at most 1,000) and no new ones are created.
    volumes = broadcast(nodes.groupBy("community").agg(F.sum(volume).alias("volume")))
    is_self_loop = col("source") == col("target")
    edge_counts = (
        links.join(nodes.select(col("cohort").alias("target"), "community"), "target")
        .groupBy(col("source").alias("cohort"), "community")
        .agg(
            F.sum("fan_out").alias("ties"),
            F.sum(when(is_self_loop, col("fan_out")).otherwise(0)).alias("own_ties"),
        )
    )
    is_current = col("community") == col("home")
    degree_share = col("degree") / total_degree
    affinity = col("ties") - degree_share * col("volume")
    # Exclude the cohort's internal edges and its own volume, since both move with it.
    external_affinity = affinity - when(
        is_current, col("own_ties") - degree_share * volume
    ).otherwise(0)
    gain = 2 * (F.max(external_affinity) - F.max(when(is_current, external_affinity)))
    scored_nodes, metrics = materialize_with_metrics(
        edge_counts.join(volumes, "community")
        .join(nodes.withColumnRenamed("community", "home"), "cohort")
        .groupBy("cohort", "size", "degree", col("home").alias("current"))
        .agg(
            max_by(
                "community", struct(external_affinity, is_current, "community")
            ).alias("best"),
            (gain * col("size") / total_degree).alias("gain"),
            (F.max(when(is_current, affinity)) * col("size") / total_degree).alias(
                "modularity"
            ),
        ),
        spool,
        modularity=F.sum("modularity"),
        total_gain=F.sum("gain"),
        top_mover=max_by("cohort", struct("gain", "cohort")),
    )
    return _CommunityAssignment(
        scored_nodes.withColumnRenamed("current", "community"), **metrics
    )


def _optimize_modularity(
    assignment: _CommunityAssignment,
    links: DataFrame,
    total_degree: int,
    tolerance: float,
) -> _CommunityAssignment:
    """Reassign cohorts until the total remaining modularity gain is at most ``tolerance``.

    Simultaneous moves can cancel out, so a step is accepted only if it increases modularity. The
    fraction of cohorts sampled to move halves after a rejected step, down to the single best move,
    and doubles after an accepted one.
    """
    sample_modulus = 1
    for attempt in count():
        if assignment.total_gain <= tolerance:
            return assignment
        is_sampled = pmod(xxhash64("cohort", lit(attempt)), lit(sample_modulus)) == 0
        should_move = is_sampled | (col("cohort") == assignment.top_mover)
        community = (
            when(should_move, col("best"))
            .otherwise(col("community"))
            .alias("community")
        )
        candidate = _evaluate_assignment(
            assignment.nodes.select("cohort", "size", "degree", community),
            links,
            total_degree,
        )
        if candidate.modularity > assignment.modularity:
            assignment = candidate
            sample_modulus = max(sample_modulus // 2, 1)
        else:
            sample_modulus *= 2


def _linked_cohorts(graph: CohortGraph) -> tuple[DataFrame, DataFrame, dict]:
    links = checkpoint(
        graph.links(directed=False).select("source", "target", "fan_out")
    )
    degrees = links.groupBy(col("source").alias("cohort")).agg(
        F.sum("fan_out").alias("degree")
    )
    size, degree = col("size"), col("degree")
    nodes, metrics = materialize_with_metrics(
        graph.cohorts.join(degrees, "cohort"),
        ends=F.sum(size * degree),
        bulk=F.sum(2.0 * size * (size - 1) * degree * degree),
    )
    return links, nodes, metrics


def detect_communities(graph: CohortGraph, tolerance: float = 0.008) -> DataFrame:
    """Return ``(author, community)``, labelling each community with its first author by name.

    Authors are initially grouped by the decade of their first book. At convergence, the modularity
    gains from moving each author individually sum to at most ``tolerance``. Isolated authors form
    singleton communities.

    Cohorts move as a unit. The extra gain from moving authors individually is bounded by a term
    quadratic in their cohort's share of all edges, so high-volume cohorts are split first.
    """
    links, nodes, metrics = _linked_cohorts(graph)
    total_degree = metrics["ends"]
    if not total_degree:
        return graph.members.select("author", col("author").alias("community"))
    original_graph = graph
    original_nodes = nodes
    share_per_split = tolerance / 8
    while metrics["bulk"] / total_degree**2 > tolerance / 2:
        num_splits = ceil(
            col("size") * col("degree") / total_degree / share_per_split
        ).alias("pieces")
        graph = original_graph.split(original_nodes.select("cohort", num_splits))
        links, nodes, metrics = _linked_cohorts(graph)
        share_per_split /= 4

    # Add zero-weight self-loops so that every cohort's current community is always scored.
    links = links.union(nodes.select("cohort", "cohort", lit(0)))
    decade = floor(col("years")[0] / 10).alias("community")
    initial = _evaluate_assignment(
        nodes.select("cohort", "size", "degree", decade), links, total_degree
    )
    final = _optimize_modularity(
        initial, links, total_degree, tolerance - metrics["bulk"] / total_degree**2
    )

    assigned_cohorts = final.nodes.select("cohort", "community").join(
        graph.cohorts, "cohort"
    )
    labels = assigned_cohorts.groupBy("community").agg(
        F.min("first_author").alias("name")
    )
    cohort_labels = assigned_cohorts.join(broadcast(labels), "community").select(
        "cohort", "name"
    )
    return graph.per_author(cohort_labels).select(
        "author", coalesce("name", "author").alias("community")
    )
