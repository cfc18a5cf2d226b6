"""Graph queries over the network of authors whose books were released up to ten years apart."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import reports
from shelfscope.operators.network import (
    centrality,
    cohorts,
    communities,
    edges,
    reachability,
    trends,
    triangles,
)
from shelfscope.plans.scratch import checkpoint, new_scratch_path
from shelfscope.sources.library import Library


def author_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's input: books with both an author and a release year."""
    return cohorts.author_years(Library(spark, folder).table("corpus"))


def _build_graph(spark: SparkSession, folder: str) -> cohorts.CohortGraph:
    return cohorts.CohortGraph.of(author_years(spark, folder))


def author_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the edges, author degrees and a summary; return the degrees."""
    corpus_path = Library(spark, folder).path("corpus")
    return reports.report_network(
        spark, corpus_path, new_scratch_path(spark, "network")
    )


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct authors in the network."""
    return edges.distinct_authors(author_years(spark, folder))


def influence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return directed edges from authors of earlier books to authors of later books."""
    return edges.influence_edges(_build_graph(spark, folder))


def weighted_influence_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges weighted by book pair count, flagging those that are reciprocal."""
    return edges.weighted_influence_edges(author_years(spark, folder))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return nonzero author out-degrees without materializing the edges."""
    return edges.positive_degrees(_build_graph(spark, folder), "out_degree")


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return nonzero author in-degrees without materializing the edges."""
    return edges.positive_degrees(_build_graph(spark, folder), "in_degree")


def author_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every author's in-degree and out-degree without materializing the edges."""
    return edges.author_metrics(_build_graph(spark, folder))


def top_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five authors by out-degree."""
    return edges.top_by_degree(author_metrics(spark, folder), "out_degree")


def top_influenced(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five authors by in-degree."""
    return edges.top_by_degree(author_metrics(spark, folder), "in_degree")


def network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize network size and the top authors by in-degree and out-degree in one table."""
    author_years_df = checkpoint(author_years(spark, folder))
    graph = cohorts.CohortGraph.of(author_years_df)
    return edges.summary(
        author_years_df, checkpoint(edges.author_metrics(graph)), graph.window
    )


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the authors with each in-degree and out-degree."""
    return edges.degree_distribution(_build_graph(spark, folder))


def influence_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network size for windows of 1 to 20 years, to help tune the window size."""
    return trends.sweep_window_sizes(author_years(spark, folder))


def network_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network growth by year."""
    return trends.growth_by_year(author_years(spark, folder))


def author_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Measure local clustering around each author using triangle counts."""
    return triangles.author_triangles(_build_graph(spark, folder))


def author_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank, scoring authors higher for influencing other influential authors."""
    return centrality.pagerank(_build_graph(spark, folder))


def author_hubs_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub and authority scores, which refine the out-degree and in-degree rankings."""
    return centrality.hubs_and_authorities(_build_graph(spark, folder))


def author_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the network's weakly and strongly connected components."""
    return reachability.find_components(_build_graph(spark, folder))


def influence_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hop distances from and to the most influential author."""
    return reachability.compute_hop_distances(_build_graph(spark, folder))


def approx_author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of authors reachable from each author within three hops."""
    return reachability.approximate_reach(_build_graph(spark, folder))


def author_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect densely connected communities of authors."""
    return communities.detect_communities(_build_graph(spark, folder))
