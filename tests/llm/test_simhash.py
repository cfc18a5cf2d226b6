"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfscope.llm import bk_trees, queries, simhash
from shelfscope.plans.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    sorted_rows,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(fingerprints, radius=3):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def brute_force_simhash_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance({fp for _, fp in fingerprints})
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in clusters[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def generate_near_duplicate_rows():
    rng = random.Random(3)
    original = generate_text(rng, 900)
    return generate_edge_case_rows(5000) + [
        (200 + n, f"{original} {generate_text(rng, n)}") for n in range(12)
    ]


def generate_clustered_fingerprints(rng):
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints[-40:]) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_edge_case_clusters_match_brute_force(spark):
    rows = generate_near_duplicate_rows()
    result_rows = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_rows((a, b % 2**64, c) for a, b, c in result_rows) == sorted_rows(
        brute_force_simhash_clusters(rows)
    )


def test_bk_tree_children_are_keyed_by_hamming_distance():
    fingerprints = [0b0000, 0b0001, 0b0011, 0b0010, 0b0100]
    assert bk_trees.plant(pa.array([fingerprints, [7]])).to_pylist() == [
        [0, 0, 0, 1, 3],
        [0],
    ]


@pytest.mark.parametrize(
    "broadcast_bytes, radius, population",
    [(1 << 20, 3, 400), (0, 3, 10**7), (1 << 20, 5, 400)],
)
def test_skewed_shards_preserve_connected_components(
    spark, settings, monkeypatch, broadcast_bytes, radius, population
):
    monkeypatch.setattr(simhash, "TREE_SIZE", 6)
    settings(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    fingerprints = generate_clustered_fingerprints(random.Random(radius))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius, population
    ).collect()
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == cluster_by_hamming_distance(fingerprints.tolist(), radius)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_deduplication_retains_exactly_one_row_per_cluster(
    spark, settings, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    rows = generate_near_duplicate_rows() + [(50, "twice the same row")] * 2
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    deduped_rows = [(row.doc_id, fingerprint(row.text)) for row in deduped_df.collect()]
    canonical_ids = {
        fp: canonical_id for _, fp, canonical_id in brute_force_simhash_clusters(rows)
    }
    clusters = cluster_by_hamming_distance(set(canonical_ids))
    assert len({clusters[fp] for _, fp in deduped_rows}) == len(deduped_rows)
    assert len(deduped_rows) == len(set(clusters.values()))
    assert all(doc_id == canonical_ids[fp] for doc_id, fp in deduped_rows)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_report_matches_brute_force(spark, corpus_folder, sample_rows):
    expected = [
        (n, f"{fp:016x}", canonical_id)
        for n, fp, canonical_id in brute_force_simhash_clusters(sample_rows)
    ]
    assert sorted_rows(queries.simhash_groups(spark, corpus_folder)) == sorted_rows(
        expected
    )
