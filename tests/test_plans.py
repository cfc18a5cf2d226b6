"""Test the join, ranking and checkpoint helpers and the physical plans they produce."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from shelfscope.operators import metadata, words
from shelfscope.plans import joins, scratch
from shelfscope.plans.components import connected_components
from shelfscope.plans.ranking import add_running_totals, top_per_group
from shelfscope.sources.library import Library
from tests.comparing import rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    row_counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(300).select("id", expr("if(id % 3 > 0, 0, id % 50) AS key"))


@pytest.fixture
def corpus(spark, sample_libraries):
    return Library(spark, str(sample_libraries / "sf0.001")).table("corpus")


def test_small_lookup_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in plan(
        joins.LookupTable(spark.range(9).toDF("key"), "key").join(skewed)
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark, settings):
    settings(joins.BROADCAST_BYTES_SETTING, "1000")
    lookup_df = spark.range(1).selectExpr(
        "id", "array(struct(repeat('x', 2000))) AS nested"
    )
    assert not joins.LookupTable(lookup_df, "id").fits_in_memory


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, skewed, how):
    lookup_df = spark.range(40).selectExpr("id % 20 AS key", "id AS value")
    joined_df = joins.LookupTable(lookup_df, "key").join(skewed, how)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_broadcasts_only_hot_keys(spark, settings, skewed, how):
    settings(joins.BROADCAST_BYTES_SETTING, "100")
    lookup_df = skewed.filter("key < 30").groupBy("key").count()
    joined_df = joins.LookupTable(lookup_df, "key", load="count").join(skewed, how)
    assert "BroadcastHashJoin" in plan(joined_df) and "SortMergeJoin" in plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_grid_join_distributes_key_skewed_on_both_sides(at_scale, skewed):
    right_df = skewed.filter("id < 200").toDF("other", "key")
    joined_df = joins.grid_join(skewed, right_df, ["key"], side=20)
    assert rows(joined_df) == rows(skewed.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("block_size", [1024, 1])
def test_aggregate_matches_equals_join_then_group_by(spark, monkeypatch, block_size):
    monkeypatch.setattr(joins, "BLOCK_SIZE", block_size)
    left_df = spark.range(70).selectExpr(
        "id AS a", "explode(array(-1, id % 7, 7 + id % 3)) AS key"
    )
    right_df = left_df.toDF("b", "key")
    pairs_df = joins.aggregate_matches(
        left_df, right_df, "key", ("a", "b"), 70, {"sum": F.sum("key")}
    )
    assert rows(pairs_df) == rows(
        left_df.join(right_df, "key").groupBy("a", "b").sum("key")
    )
    assert get_max_partition_fraction(pairs_df) < 0.6


def test_running_totals_continue_across_range_partitions(spark, at_scale):
    totals_df = add_running_totals(
        spark.range(100), [desc("id")], rank=lit(1), sum=col("id")
    )
    assert rows(totals_df) == [(n, 100 - n, sum(range(n, 100))) for n in range(100)]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (300, 301), (302, 301), (400, 400)]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        sorted(chain),
        [300, 301, 302],
        [400],
    ]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "label"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="app", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "label"
        )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "3, Partial" in plan(top_per_group(skewed, ["key"], ["id"], 3))


def test_inverted_index_avoids_shuffle_and_tokenizes_once(corpus):
    physical_plan = plan(words.inverted_index(corpus))
    assert (
        "Exchange" not in physical_plan
        and physical_plan.count("regexp_extract_all") == 1
    )


def test_distribution_reads_only_text_column_and_extracts_field_once(corpus):
    physical_plan = plan(
        metadata.distribution(metadata.extract_metadata(corpus), "author")
    )
    assert "ReadSchema: struct<text:string>" in physical_plan
    assert physical_plan.count("regexp_extract") == 1
