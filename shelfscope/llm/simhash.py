"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated before the search. The distinct fingerprints are sharded so that any
two within the Hamming radius share a shard: the 64 bits are split into blocks, and each combination
of all but ``radius`` blocks is a shard key (Manku, Jain and Das Sarma, 2007). Each shard is one
BK-tree, which is queried with its own members. An oversized shard is split into several trees,
which are broadcast to all its members. Tasks emit only enough edges to connect their matches,
never all pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfscope.llm import bk_trees
from shelfscope.llm.batches import (
    make_batched_udf,
    get_value_lengths,
    iter_batch_slices,
)
from shelfscope.llm.rows import wrap_documents
from shelfscope.plans.components import connected_components
from shelfscope.plans.joins import LookupTable, grid_join
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.ranking import first_per_group
from shelfscope.plans.scratch import materialize_with_metrics, spool

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TREE_SIZE = 512
NODES_PER_BATCH = 1 << 19
TREES_PER_GRID_SIDE = 32


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(
    spark: SparkSession, text: str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is 1 if it is set in
    the XXH64 of more than half the shingles, counting duplicates. A text with too few words is a
    single shingle. A text that is null or has no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in texts.to_pylist()]
        )

    return make_batched_udf(spark, compute_fingerprints, "long")(
        coalesce(text, lit("")).cast("binary")
    )


def _shard_masks(radius: int, population: int) -> list[int]:
    """Return bit masks such that fingerprints within ``radius`` are equal under at least one.

    Larger populations get more and wider masks, so that an average shard still fits in one tree.
    """
    required_bits, blocks_per_key = math.log2(max(population / TREE_SIZE, 1)), 1
    while 64 * blocks_per_key / (blocks_per_key + radius) < required_bits:
        blocks_per_key += 1
    bounds = [
        64 * block // (blocks_per_key + radius)
        for block in range(blocks_per_key + radius + 1)
    ]
    block_masks = [
        (1 << stop) - (1 << start) for start, stop in zip(bounds, bounds[1:])
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, blocks_per_key)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _match_across_trees(trees_df: DataFrame) -> DataFrame:
    """Join each tree of an oversized shard with the members of that shard's earlier trees.

    Uses a broadcast join if the trees are under the size limit, and a grid join otherwise.
    """
    tree_lookup = LookupTable(trees_df, "shard")
    probes_df = trees_df.select(
        "shard", col("tree").alias("home"), col("nodes").alias("probes")
    )
    if tree_lookup.fits_in_memory:
        joined_df = tree_lookup.join(
            probes_df.repartition(
                get_task_count(trees_df.sparkSession), "shard", "home"
            )
        )
    else:
        joined_df = grid_join(
            probes_df, tree_lookup.table, ["shard"], TREES_PER_GRID_SIDE
        )
    return joined_df.filter(col("home") < col("tree")).select(
        "nodes", "parents", "probes"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, population: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``radius``.

    The edges give the same connected components as the full set of near-duplicate pairs.
    ``population`` is the approximate number of fingerprints. It affects sharding, not the result.
    """
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in _shard_masks(radius, population)
    ]
    members_df = fingerprints_df.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    shard_sizes_df = members_df.groupBy("shard").agg(count("*").alias("crowd"))
    oversized_shards = LookupTable(
        shard_sizes_df.filter(col("crowd") > TREE_SIZE), "shard", load="crowd"
    )
    tree_id = pmod(xxhash64("fingerprint"), ceil(col("crowd") / TREE_SIZE)).alias(
        "tree"
    )
    build_tree_udf = make_batched_udf(
        fingerprints_df.sparkSession, bk_trees.plant, "array<int>", NODES_PER_BATCH
    )
    trees_df = spool(
        oversized_shards.join(members_df, "left")
        .groupBy("shard", tree_id)
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter((size("nodes") > 1) | col("tree").isNotNull())
        .withColumn("parents", build_tree_udf("nodes"))
    )
    searches_df = trees_df.select("nodes", "parents", col("nodes").alias("probes"))
    if oversized_shards.rows:
        searches_df = searches_df.union(
            _match_across_trees(trees_df.filter(col("tree").isNotNull()))
        )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                get_value_lengths(batch["nodes"]), NODES_PER_BATCH
            ):
                edges = bk_trees.search(*batch[row_slice].columns, radius)
                yield pa.record_batch(list(edges), ["a", "b"])

    return searches_df.mapInArrow(search_trees, "a long, b long")


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(doc_id, fingerprint, leader)``; ``leader`` is the group's smallest such pair."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError("shingles need a word, and the distance must be from 0 to 15")
    simhash = fingerprint(documents.sparkSession, "text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = spool(documents.select("doc_id", simhash))
    distinct_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ),
        spool,
        population=count("*"),
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, metrics["population"])
    )
    grouped_df = spool(
        distinct_df.join(
            components_df.toDF("fingerprint", "group"), "fingerprint", "left"
        )
        .filter(col("group").isNotNull() | (col("copies") > 1))
        .withColumn("group", coalesce("group", "fingerprint"))
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "fingerprint")
    representatives_df = grouped_df.groupBy("group").agg(
        F.min(sort_key).alias("leader"), count("*").alias("size")
    )
    assignments_df = LookupTable(representatives_df, "group", load="size").join(
        grouped_df
    )
    return (
        LookupTable(
            assignments_df.select("fingerprint", "copies", "leader"),
            "fingerprint",
            load="copies",
        )
        .join(fingerprints_df, "left")
        .select("doc_id", "fingerprint", coalesce("leader", sort_key).alias("leader"))
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the row's connected component. Texts that are null or have no words share
    the fingerprint 0, which is matched like any other. Rows are matched on text only, so a
    duplicate id may appear in two groups, and ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input produces empty output.
    """
    return _with_representatives(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest fingerprint,
    then text, then the other values. The texts of documents without duplicates are not shuffled.
    """
    assignments_df = _with_representatives(documents, shingle_words, max_distance)
    is_representative = struct("doc_id", "fingerprint") == struct(
        "leader.doc_id", "leader.fingerprint"
    )
    id_key = struct("doc_id").alias("id")
    id_stats_df = assignments_df.groupBy(id_key).agg(
        count("*").alias("rows"), bool_or(is_representative).alias("leads")
    )
    ids_to_dedupe = LookupTable(
        id_stats_df.filter((col("rows") > 1) | ~col("leads")), "id", load="rows"
    )
    keyed_df = wrap_documents(documents, id=id_key)
    unique_df = ids_to_dedupe.join_few(keyed_df, "left_anti").select("document.*")
    shared_ids_df = ids_to_dedupe.table.filter("leads")
    if shared_ids_df.isEmpty():
        return unique_df

    key_columns = ["id", "fingerprint"]
    simhash = fingerprint(documents.sparkSession, "document.text", shingle_words)
    candidates_df = LookupTable(shared_ids_df, "id", load="rows").join_few(
        keyed_df, "left_semi"
    )
    sort_columns = ["document.text", col("document").cast("string")]
    deduped_df = first_per_group(
        candidates_df.withColumn("fingerprint", simhash), key_columns, sort_columns
    )
    representatives_df = deduped_df.join(
        assignments_df.filter(is_representative).select(id_key, "fingerprint"),
        key_columns,
        "left_semi",
    )
    return unique_df.union(representatives_df.select("document.*"))
