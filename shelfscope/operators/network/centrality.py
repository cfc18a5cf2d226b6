"""Centrality measures for the author network: PageRank and HITS (hubs and authorities).

All authors in a cohort have the same score, so scores are propagated between cohorts, weighted by
the number of edges that each link represents.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from shelfscope.functions import vectors
from shelfscope.operators.network.cohorts import CohortGraph
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics, spool

STEPS_PER_CHECKPOINT = 5
STEPS_PER_EXTRAPOLATION = 7
MAX_HISTORY_STEPS = 32
FLOWS_PER_PACK = 4096


def _flows(links: DataFrame, src_col: str, dst_col: str, weight: Column) -> DataFrame:
    return links.select(
        col(src_col).alias("cohort"),
        col(dst_col).alias("receiver"),
        weight.alias("factor"),
    )


def _packed(edges: DataFrame, graph: CohortGraph) -> DataFrame:
    """Group each cohort's edges into bounded adjacency lists, making repeated joins far cheaper."""
    bucket = pmod(xxhash64("receiver"), lit(graph.cohort_count // FLOWS_PER_PACK + 1))
    entries = collect_list(struct("receiver", "factor"))
    adjacency = edges.groupBy("cohort", bucket).agg(
        entries["receiver"].alias("receivers"), entries["factor"].alias("factors")
    )
    return checkpoint(adjacency.select("cohort", "receivers", "factors"))


def _propagate_scores(adjacency: DataFrame, scores: DataFrame) -> DataFrame:
    """Propagate ``(cohort, score)`` along the weighted edges and sum by destination cohort.

    The output is already partitioned on the next step's join key, so each step costs one shuffle.
    """
    return (
        adjacency.join(scores.hint("shuffle_hash"), "cohort")
        .selectExpr(
            "score", "inline(arrays_zip(receivers, factors)) AS (cohort, factor)"
        )
        .groupBy("cohort")
        .agg(expr("sum(score * factor) AS score"))
    )


def _credit_flows(graph: CohortGraph, damping: float) -> DataFrame:
    """Return reversed links with damped transition weights, which apply to per-author scores."""
    links = checkpoint(graph.links())
    in_degrees = links.groupBy("target").agg(
        F.sum("fan_in").alias("in_degree"), count("*").alias("links")
    )
    weight = damping * col("fan_out") / col("in_degree")
    return _flows(
        LookupTable(in_degrees, "target", load="links").join(links),
        "target",
        "source",
        weight,
    )


def _propagate_residuals(adjacency: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate the residual ``due`` for several steps, recording the initial and each new iterate.

    Cumulative increments to ``score`` are appended to ``gains``, and residuals to ``dues``. A
    cohort's earlier residuals are carried on its self-loop, marked by a null factor, so each step
    still costs one shuffle.
    """
    residuals = state.selectExpr("cohort", "array(due) AS amounts")
    for step in range(STEPS_PER_EXTRAPOLATION):
        history_exprs = [
            f"sum(amounts[{i}]) FILTER (WHERE factor IS NULL)" for i in range(step + 1)
        ]
        incoming_expr = f"coalesce(sum(amounts[{step}] * factor), 0)"
        residuals = (
            adjacency.join(residuals.hint("shuffle_hash"), "cohort")
            .selectExpr(
                "amounts", "inline(arrays_zip(receivers, factors)) AS (cohort, factor)"
            )
            .groupBy("cohort")
            .agg(expr(f"array({', '.join(history_exprs)}, {incoming_expr}) AS amounts"))
        )
    prefix_sums = transform(
        "amounts", lambda _, step: vectors.array_sum(F.slice("amounts", 1, step))
    )
    return (
        state.join(residuals.hint("shuffle_hash"), "cohort")
        .withColumns(
            {"gains": concat("gains", prefix_sums), "dues": concat("dues", "amounts")}
        )
        .drop("due", "amounts")
    )


def _residual_gram_matrix(history: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the recorded residuals, weighting each cohort by its size."""
    cells = (
        history.selectExpr("size", "dues", "posexplode(dues) AS (step, due)")
        .selectExpr(
            "size", "step", "due", "posexplode(dues) AS (other_step, other_due)"
        )
        .groupBy("step", "other_step")
        .agg(expr("sum(size * due * other_due)"))
        .collect()
    )
    return np.reshape(
        [total for *_, total in sorted(cells)], (math.isqrt(len(cells)), -1)
    )


def _min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the L2 norm of the combined residual."""
    scales = np.sqrt(np.maximum(np.diag(gram), 1e-30 * gram[0, 0]))
    regularized = gram / np.outer(scales, scales) + 1e-14 * np.eye(len(gram))
    weights = np.linalg.solve(regularized, 1 / scales) / scales
    return weights / weights.sum()


def _extrapolate_steps(history: DataFrame) -> tuple[DataFrame, float, float]:
    """Apply reduced rank extrapolation and return the new state, L1 residual and total score.

    The last iterate is used instead if its residual is smaller, so the worst-case convergence rate
    is still set by the damping factor. The latest iterates are kept in the history, so later
    extrapolations need not rediscover the slowest-converging modes.
    """
    history = spool(history)
    gram = _residual_gram_matrix(history)

    def weighted_sum(array_col: str, weights: np.ndarray) -> Column:
        terms = zip_with(
            array_col, vectors.dense_literal(weights), lambda x, weight: x * weight
        )
        return vectors.array_sum(terms)

    candidate_weights = [np.eye(len(gram))[-1], _min_residual_weights(gram)]
    candidates = [
        (weighted_sum("gains", w), weighted_sum("dues", w)) for w in candidate_weights
    ]
    size, score = col("size"), col("score")
    totals = [
        struct(F.sum(size * F.abs(residual)), F.sum(size * (score + delta)))
        for delta, residual in candidates
    ]
    metrics = history.agg(*totals).first()
    delta, residual = candidates[metrics.index(min(metrics))]
    history_size = min(len(gram), MAX_HISTORY_STEPS)
    state = history.withColumns({"gain": delta, "due": residual}).selectExpr(
        "cohort",
        "size",
        "score + gain AS score",
        "due",
        f"transform(slice(gains, -{history_size}, {history_size}), booked -> booked - gain) AS gains",
        f"slice(dues, -{history_size}, {history_size}) AS dues",
    )
    return state, *min(metrics)


def pagerank(
    graph: CohortGraph, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``(author, score)``: PageRank on the reversed graph, so rank flows to influencers.

    Every author starts with a residual of 1. Each step adds the residual to the score and
    propagates it with damping. Dangling nodes (authors without influencers) would redistribute
    theirs uniformly, which only rescales all scores, so the final normalization handles them.
    Iteration stops when the residual can contribute at most ``tolerance`` times the total score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    self_loops = graph.cohorts.select("cohort", "cohort", lit(None))
    adjacency = _packed(_credit_flows(graph, damping).union(self_loops), graph)
    state = graph.cohorts.selectExpr(
        "cohort",
        "size",
        "0D AS score",
        "1D AS due",
        "array() AS gains",
        "array() AS dues",
    )
    residual, total = graph.author_count, 0.0
    while residual / (1 - damping) > tolerance * total:
        state, residual, total = _extrapolate_steps(
            _propagate_residuals(adjacency, state)
        )
    scores = state.select("cohort", try_divide("score", lit(total)).alias("score"))
    return graph.per_author(scores).select("author", "score")


def hubs_and_authorities(graph: CohortGraph, iterations: int = 20) -> DataFrame:
    """Run HITS and return ``(author, hub, authority)``, with each score column summing to 1.

    The updates are linear, so intermediate scores are rescaled only to prevent overflow.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    links = checkpoint(graph.links())
    adjacency = {
        "authority": _packed(_flows(links, "source", "target", col("fan_in")), graph),
        "hub": _packed(_flows(links, "target", "source", col("fan_out")), graph),
    }
    scores = graph.cohorts.select("cohort", lit(1.0).alias("score"))
    update_order = ["authority", "hub"] * (iterations - 1) + ["authority"]
    for start in range(0, len(update_order), STEPS_PER_CHECKPOINT):
        for score_type in update_order[start : start + STEPS_PER_CHECKPOINT]:
            scores = _propagate_scores(adjacency[score_type], scores)
        scores, metrics = materialize_with_metrics(scores, highest=F.max("score"))
        scores = scores.withColumn("score", col("score") / (metrics["highest"] or 1.0))

    hits_scores = checkpoint(
        graph.cohorts.select("cohort", "size")
        .join(
            _propagate_scores(adjacency["hub"], scores).toDF("cohort", "hub"),
            "cohort",
            "left",
        )
        .join(scores.toDF("cohort", "authority"), "cohort", "left")
    )
    normalized_cols = [
        (col(c) / hits_scores.agg(F.sum(col("size") * col(c))).scalar()).alias(c)
        for c in ("hub", "authority")
    ]
    author_scores = graph.per_author(hits_scores.select("cohort", *normalized_cols))
    return author_scores.select("author", "hub", "authority").fillna(0.0)
