"""Compare network analyses with dense-matrix reference results across graph topologies."""

import random
from itertools import product

import numpy as np
import pytest

from shelfscope.operators.network import (
    centrality,
    communities,
    edges,
    reachability,
    triangles,
)
from shelfscope.operators.network.cohorts import CohortGraph
from tests import brute_force
from tests.comparing import rows


def generate_author_years(seed, num_authors, years, max_books):
    rng = random.Random(seed)
    return {
        f"w{n:03d}": rng.sample(years, rng.randint(1, max_books))
        for n in range(num_authors)
    }


# Widely separated clusters of years, connected only by authors who publish in more than one.
DISCONNECTED_YEARS = [
    start + step for start in range(1000, 3400, 100) for step in (0, 6, 12)
]

GRAPH_TOPOLOGIES = {
    "dense": generate_author_years(1, 150, range(1960, 2025), 4)
    | {"alone": [1200], "apart": [3000, 3001]},
    "islands": generate_author_years(2, 60, DISCONNECTED_YEARS, 2),
    "hot year": generate_author_years(3, 60, range(1980, 2021), 2)
    | {f"x{n}": [2000] for n in range(40)},
    "no edges": {"a": [1990], "b": [1990], "c": [2001]},
}
parametrize_topologies = pytest.mark.parametrize(
    "careers", GRAPH_TOPOLOGIES.values(), ids=GRAPH_TOPOLOGIES
)


def build_cohort_graph(spark, careers, window=10):
    author_years = [
        (author, year) for author, years in careers.items() for year in years
    ]
    return CohortGraph.of(
        spark.createDataFrame(author_years, "author string, year int"), window
    )


def collect_in_author_order(df, careers):
    rows_by_author = {row[0]: tuple(row[1:]) for row in df.collect()}
    assert rows_by_author.keys() == careers.keys()
    return [rows_by_author[author] for author in careers]


def test_gap_of_one_to_ten_years_creates_edge(spark):
    careers = {
        "A": [1990, 2005, 2005],
        "B": [2000],
        "C": [2000],
        "D": [2011],
        "E": [2050],
    }
    graph = build_cohort_graph(spark, careers)
    assert [src + dst for src, dst in rows(edges.influence_edges(graph))] == [
        "AB",
        "AC",
        "AD",
        "BA",
        "CA",
    ]
    degrees = collect_in_author_order(edges.author_metrics(graph), careers)
    assert degrees == [(2, 3), (1, 1), (1, 1), (1, 0), (0, 0)]


@pytest.mark.parametrize("window", [1, 3, 40])
def test_cohort_graph_preserves_edges_for_any_window(spark, window):
    careers = generate_author_years(window, 60, range(1990, 2020), 9)
    authors = list(careers)
    adjacency = brute_force.adjacency_matrix(careers, window)
    expected = [(authors[src], authors[dst]) for src, dst in np.argwhere(adjacency)]
    assert (
        rows(edges.influence_edges(build_cohort_graph(spark, careers, window)))
        == expected
    )


def test_rejects_zero_year_window(spark):
    with pytest.raises(ValueError, match="at least 1 year"):
        build_cohort_graph(spark, GRAPH_TOPOLOGIES["no edges"], window=0)


def assert_pagerank(spark, careers, tolerance):
    adjacency = brute_force.adjacency_matrix(careers)
    num_authors = len(careers)
    in_degrees = adjacency.sum(axis=0)
    transition = np.where(
        in_degrees > 0, adjacency / np.maximum(in_degrees, 1), 1 / num_authors
    )
    expected = np.linalg.solve(
        np.eye(num_authors) - 0.85 * transition,
        np.full(num_authors, 0.15 / num_authors),
    )
    scores = collect_in_author_order(
        centrality.pagerank(build_cohort_graph(spark, careers), tolerance=tolerance),
        careers,
    )
    assert np.abs(np.ravel(scores) - expected).sum() < 2 * tolerance


@parametrize_topologies
def test_pagerank_matches_exact_solution(spark, careers):
    assert_pagerank(spark, careers, 1e-9)


def test_pagerank_on_path_graph(spark):
    assert_pagerank(spark, {f"w{n:02d}": [10 * n] for n in range(20)}, 1e-9)


@pytest.mark.parametrize("shape", ["hot year", "no edges"])
def test_hubs_and_authorities_after_twenty_iterations(spark, shape):
    careers = GRAPH_TOPOLOGIES[shape]
    adjacency, hub = brute_force.adjacency_matrix(careers), np.ones(len(careers))
    for _ in range(20):
        authority = adjacency.T @ hub
        hub = adjacency @ authority
        hub, authority = (scores / (scores.sum() or 1) for scores in (hub, authority))
    scores = collect_in_author_order(
        centrality.hubs_and_authorities(build_cohort_graph(spark, careers)), careers
    )
    np.testing.assert_allclose(scores, np.column_stack([hub, authority]), rtol=1e-9)


@parametrize_topologies
def test_components(spark, careers):
    adjacency = brute_force.adjacency_matrix(careers)
    authors = np.array(list(careers))
    reachable = np.isfinite(brute_force.hop_counts(adjacency))
    weak = np.isfinite(brute_force.hop_counts(adjacency + adjacency.T))
    strong = reachable & reachable.T
    expected = [
        (min(authors[w]), w.sum(), min(authors[s]), s.sum())
        for w, s in zip(weak, strong)
    ]
    assert (
        collect_in_author_order(
            reachability.find_components(build_cohort_graph(spark, careers)), careers
        )
        == expected
    )


@pytest.mark.parametrize(
    "careers",
    [
        GRAPH_TOPOLOGIES["islands"],
        GRAPH_TOPOLOGIES["no edges"],
        {f"w{(n - 4) % 30:02d}": [10 * n] for n in range(30)},
    ],
    ids=["islands", "no edges", "chain"],
)
def test_hop_distances_from_and_to_max_out_degree_author(spark, careers):
    adjacency = brute_force.adjacency_matrix(careers)
    centre_index = min(zip(-adjacency.sum(axis=1), careers, range(len(careers))))[2]
    hops = brute_force.hop_counts(adjacency)
    hops = np.where(np.isfinite(hops), hops, None)
    expected = list(zip(hops[centre_index], hops[:, centre_index]))
    assert (
        collect_in_author_order(
            reachability.compute_hop_distances(build_cohort_graph(spark, careers)),
            careers,
        )
        == expected
    )


@parametrize_topologies
def test_triangles(spark, careers):
    adjacency = brute_force.adjacency_matrix(careers)
    undirected = np.maximum(adjacency, adjacency.T)
    expected = list(
        zip(undirected.sum(axis=1), np.diag(undirected @ undirected @ undirected) / 2)
    )
    actual = collect_in_author_order(
        triangles.author_triangles(build_cohort_graph(spark, careers)), careers
    )
    assert [row[:2] for row in actual] == expected


@pytest.mark.parametrize(
    "careers",
    [
        GRAPH_TOPOLOGIES["islands"],
        GRAPH_TOPOLOGIES["no edges"],
        generate_author_years(4, 700, range(1900, 2025), 2),
    ],
    ids=["islands", "no edges", "large"],
)
def test_approximate_reach_is_within_tolerance(spark, careers):
    hops = dict(
        zip(careers, brute_force.hop_counts(brute_force.adjacency_matrix(careers)))
    )
    actual = rows(reachability.approximate_reach(build_cohort_graph(spark, careers)))
    assert [row[:2] for row in actual] == list(product(sorted(careers), (1, 2, 3)))
    for author, max_hops, estimate in actual:
        exact = (hops[author] <= max_hops).sum() - 1
        assert abs(estimate - exact) <= (max(exact / 10, 2) if exact else 0)
    assert (np.diff(np.reshape([row[2] for row in actual], (-1, 3))) >= 0).all()


@parametrize_topologies
def test_community_modularity_meets_decade_baseline_and_is_near_local_optimum(
    spark, careers
):
    authors = np.array(list(careers))
    adjacency = brute_force.adjacency_matrix(careers)
    undirected = np.maximum(adjacency, adjacency.T)
    degrees = undirected.sum(axis=1)
    total_degree = undirected.sum() or 1
    modularity_matrix = (
        undirected - np.outer(degrees, degrees) / total_degree
    ) / total_degree
    np.fill_diagonal(modularity_matrix, 0)

    labels = np.ravel(
        collect_in_author_order(
            communities.detect_communities(build_cohort_graph(spark, careers)), careers
        )
    )
    assert all(label == min(authors[labels == label]) for label in labels)
    assert all((labels == label).sum() == 1 for label in labels[degrees == 0])

    same_community = labels[:, None] == labels
    decades = np.array([min(years) // 10 for years in careers.values()])
    assert (
        modularity_matrix[same_community].sum()
        >= modularity_matrix[decades[:, None] == decades].sum() - 1e-12
    )
    community_gains = modularity_matrix @ same_community
    assert (
        2 * (community_gains.max(axis=1).clip(min=0) - np.diag(community_gains)).sum()
        <= 0.01
    )
