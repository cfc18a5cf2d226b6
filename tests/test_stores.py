"""Test that stores match a full rebuild regardless of update batching, ordering or replay."""

from unittest.mock import patch

import pytest

from shelfscope.jobs import stores
from shelfscope.operators.updates import as_revisions, filter_newer_revisions
from shelfscope.queries import network_sql, updates_sql, words_sql
from shelfscope.sources import filesystem, store
from shelfscope.sources.library import SCHEMAS, Library
from tests import brute_force
from tests.comparing import assert_same_table, rows, run_reference_sql
from tests.libraries import (
    FILES,
    START,
    generate_edge_case_tables,
    write_files,
    write_library,
)

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    return write_library(tmp_path_factory.mktemp("before"), **TABLES)


@pytest.fixture(scope="module")
def rebuilt(tmp_path_factory, library):
    """Write a library with all updates merged into its corpus and return its path."""
    books = run_reference_sql(updates_sql.CORPUS_UPSERT, library).to_pylist()
    corpus = [(book["file_name"], book["text"]) for book in books]
    return write_library(tmp_path_factory.mktemp("after"), corpus=corpus)


@pytest.fixture
def corpus(spark, library):
    return Library(spark, library).table("corpus")


@pytest.fixture
def deliveries(spark):
    """Return the updates as two batches out of revision order, followed by a full replay."""
    updates = TABLES["book_updates"]
    batches = [updates[::2], updates[1::2], updates]
    return [spark.createDataFrame(batch, SCHEMAS["book_updates"]) for batch in batches]


def test_corpus(spark, tmp_path, library, corpus, deliveries):
    for batch_df in deliveries:
        corpus_store = stores.StoredCorpus(spark, str(tmp_path))
        corpus_store.build(corpus)
        corpus_store.apply(batch_df)
    assert_same_table(
        corpus_store.books(), run_reference_sql(updates_sql.CORPUS_UPSERT, library)
    )
    unnamed_ids = {
        (update[0],) for update in TABLES["book_updates"] if update[1] is None
    }
    assert (
        rows(corpus_store.store.read("unnamed_updates").select("update_id"))
        == sorted(unnamed_ids)
        != []
    )


def test_word_counts(spark, tmp_path, rebuilt, corpus, deliveries):
    word_count_store = stores.StoredWordCounts(spark, str(tmp_path))
    word_count_store.build(corpus)
    for batch_df in deliveries:
        word_count_store.apply(corpus, batch_df)
    assert_same_table(
        word_count_store.counts(),
        run_reference_sql(words_sql.WORD_COUNT_NORMALIZED, rebuilt),
    )


def test_index(spark, tmp_path, rebuilt, corpus, deliveries):
    index_store = stores.StoredIndex(spark, str(tmp_path))
    index_store.build(corpus)
    unchanged = [
        index_store.apply(corpus, batch_df).isEmpty() for batch_df in deliveries
    ]
    assert unchanged == [False, False, True]
    assert_same_table(
        index_store.entries(), run_reference_sql(words_sql.INVERTED_INDEX_JOB, rebuilt)
    )


def test_network(spark, tmp_path, rebuilt, corpus, deliveries):
    network_store = stores.StoredNetwork(spark, str(tmp_path))
    network_store.build(corpus)
    assert [network_store.apply(batch_df).isEmpty() for batch_df in deliveries] == [
        False,
        False,
        True,
    ]
    assert_same_table(
        network_store.edges(), run_reference_sql(network_sql.INFLUENCE_EDGES, rebuilt)
    )


def test_interrupted_merge_can_be_retried(
    spark, tmp_path, monkeypatch, library, corpus, deliveries
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    stores.StoredCorpus(spark, str(tmp_path)).build(corpus)
    with monkeypatch.context() as patches, pytest.raises(KeyboardInterrupt):
        patches.setattr(filesystem, "publish_text", raise_interrupt)
        stores.StoredCorpus(spark, str(tmp_path)).apply(deliveries[-1])

    corpus_store = stores.StoredCorpus(spark, str(tmp_path))
    assert rows(corpus_store.books().drop("update_id")) == rows(corpus)
    corpus_store.apply(deliveries[-1])
    assert_same_table(
        corpus_store.books(), run_reference_sql(updates_sql.CORPUS_UPSERT, library)
    )


def test_network_store_rejects_mismatched_window(spark, tmp_path, corpus):
    stores.StoredNetwork(spark, str(tmp_path), window=3).build(corpus)
    with pytest.raises(ValueError, match="a window of 3 years"):
        stores.StoredNetwork(spark, str(tmp_path))


def count_shuffled_text_rows(df):
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``text``."""

    def count_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        is_text_shuffle = (
            node.nodeName() == "Exchange" and "text" in node.schema().simpleString()
        )
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_text_shuffle
            else 0
        )
        return node_rows + sum(
            count_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_unchanged_texts_are_not_shuffled_even_without_broadcast(
    spark, at_scale, tmp_path
):
    books_df = spark.range(2000).selectExpr(
        "concat('b', id) AS file_name", "'old' AS text"
    )
    update_rows = [(n, f"b{n}", "new", START, START) for n in range(5)]
    updates_df = spark.createDataFrame(update_rows, SCHEMAS["book_updates"])
    corpus_store = stores.StoredCorpus(spark, str(tmp_path))
    corpus_store.build(books_df)
    corpus_store.apply(updates_df)
    assert rows(corpus_store.books().groupBy("text").count()) == [
        ("new", 5),
        ("old", 1995),
    ]
    assert 0 < count_shuffled_text_rows(corpus_store.books()) <= 20
    assert (
        0
        < count_shuffled_text_rows(
            filter_newer_revisions(updates_df, as_revisions(books_df))
        )
        <= 20
    )


@patch.object(store, "MAX_PARTS", 2)
def test_writer_vacuums_only_its_own_obsolete_parts(spark, tmp_path):
    def write_versions(versions):
        writer = store.Store(spark, str(tmp_path), numbers=["id"])
        for version in versions:
            with writer.commit() as commit:
                commit.upsert("numbers", spark.range(version, version + 1))
        return writer

    previous_obsolete = write_versions(range(3)).obsolete_parts(kept_versions=1)
    writer = write_versions(range(3, 6))
    all_obsolete = writer.obsolete_parts(kept_versions=1)
    writer.vacuum(kept_versions=1)
    assert (
        set()
        < set(previous_obsolete)
        <= set(writer.obsolete_parts(kept_versions=1))
        < set(all_obsolete)
    )
    assert rows(writer.read("numbers")) == [(number,) for number in range(6)]


def test_folder_sync_is_idempotent(spark, tmp_path):
    initial_books = {
        "a.txt": "one\ntwo",
        "b.txt": "outdated",
        "z.txt": "only in the corpus",
    }
    corpus_store = stores.StoredCorpus(spark, str(tmp_path / "store"))
    corpus_store.build(
        spark.createDataFrame(list(initial_books.items()), SCHEMAS["corpus"])
    )
    folder = write_files(tmp_path / "books", FILES)
    merged_books = sorted((initial_books | dict(brute_force.books(FILES))).items())

    status = {"a.txt": "unchanged", "b.txt": "changed", "z.txt": "kept"}
    assert rows(corpus_store.sync(folder)) == [
        (name, text, status.get(name, "added")) for name, text in merged_books
    ]
    expected_resync = [
        (name, text, "kept" if name == "z.txt" else "unchanged")
        for name, text in merged_books
    ]
    assert rows(corpus_store.sync(folder)) == expected_resync
