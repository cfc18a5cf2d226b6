"""Test that streams match batch results across micro-batches, restarts and batch replays."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfscope.queries import metadata_sql, streams_sql, updates_sql
from shelfscope.sources.library import Library, read_corpus
from shelfscope.streaming import books, lines
from shelfscope.streaming.runner import Pacing
from tests import brute_force
from tests.comparing import assert_same_table, rows, run_reference_sql
from tests.libraries import (
    FILES,
    STOP_WORDS,
    generate_edge_case_tables,
    table,
    write_files,
    write_library,
)

TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    return Library(spark, write_library(tmp_path_factory.mktemp("library"), **TABLES))


def simulate_crash_before_commit(output_dir):
    """Delete the latest commit log entry to simulate a crash between a batch's write and commit."""
    latest_commit = max(
        output_dir.rglob("_progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def run_stream_with_restart(tmp_path, table_name, create_stream):
    """Stream a table as three files, simulating a crash and restart before the third."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for parts in ([0, 1], [2]):
        for part in parts:
            pq.write_table(
                table(table_name, TABLES[table_name][part::3]),
                input_dir / f"{part}.parquet",
            )
        stream = create_stream(str(output_dir))
        stream.start(str(input_dir), Pacing(files_per_batch=1)).awaitTermination()
        simulate_crash_before_commit(output_dir)
    return stream


def test_word_counts(spark, tmp_path, library):
    stream = run_stream_with_restart(
        tmp_path, "book_lines", lambda path: lines.WordCountStream(spark, path)
    )
    assert_same_table(
        stream.result(),
        run_reference_sql(streams_sql.STREAM_WORD_COUNT, library.folder),
    )


def test_daily_top_terms_use_utc_days(spark, settings, tmp_path, library):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    stream = run_stream_with_restart(
        tmp_path,
        "book_lines",
        lambda path: lines.DailyTopTermsStream(spark, path, STOP_WORDS),
    )
    expected = run_reference_sql(streams_sql.STREAM_DAILY_TOP_TERMS, library.folder)
    assert_same_table(stream.result(), expected)


def test_file_progress(spark, tmp_path, library):
    stream = run_stream_with_restart(
        tmp_path, "book_lines", lambda path: lines.FileProgressStream(spark, path)
    )
    expected = run_reference_sql(streams_sql.STREAM_FILE_PROGRESS, library.folder)
    assert_same_table(stream.result(), expected)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/_progress/offsets/0").read_text()
    )


def test_catalog(spark, tmp_path, library):
    def create_stream(path):
        stream = books.CatalogStream(spark, path)
        stream.build(library.table("corpus"))
        return stream

    stream = run_stream_with_restart(tmp_path, "book_updates", create_stream)
    assert_same_table(
        stream.result(), run_reference_sql(streams_sql.STREAM_CATALOG, library.folder)
    )
    current_books = run_reference_sql(
        updates_sql.CORPUS_UPSERT, library.folder
    ).to_pylist()
    corpus = [(book["file_name"], book["text"]) for book in current_books]
    rebuilt_dir = write_library(tmp_path, corpus=corpus)
    assert_same_table(
        stream.metadata(), run_reference_sql(metadata_sql.EXTRACT_METADATA, rebuilt_dir)
    )


def test_search_alerts(spark, tmp_path, library):
    searches_df = library.table("saved_searches")
    stream = run_stream_with_restart(
        tmp_path,
        "book_updates",
        lambda path: books.SearchAlertStream(spark, path, searches_df),
    )
    expected = run_reference_sql(streams_sql.STREAM_SEARCH_ALERTS, library.folder)
    assert_same_table(stream.result(), expected)


def test_similarity_uses_corpus_idf_weights(spark, tmp_path, library):
    def create_stream(path):
        stream = books.SimilarityStream(spark, path, STOP_WORDS)
        stream.build(library.table("corpus"))
        return stream

    scores = rows(
        run_stream_with_restart(tmp_path, "book_updates", create_stream).result()
    )

    updates = sorted(
        {update[:3] for update in TABLES["book_updates"] if None not in update}
    )
    texts = [(str(update_id), text) for update_id, _, text in updates]
    updates_dir = write_library(tmp_path, corpus=texts, stop_words=TABLES["stop_words"])
    corpus_counts = brute_force.hashed_counts(
        library.folder, sorted(dict(TABLES["corpus"]))
    )
    update_counts = brute_force.hashed_counts(updates_dir, list(dict(texts)))
    tfidf = brute_force.normalize_rows(
        np.vstack([corpus_counts[0], update_counts])
        * brute_force.compute_idf(corpus_counts)
    )
    assert [score[:2] for score in scores] == [update[:2] for update in updates]
    np.testing.assert_allclose([score[2] for score in scores], tfidf[1:] @ tfidf[0])


def test_watch_folder_ingests_books_exactly_once_regardless_of_file_age(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    corpus_dir = tmp_path / "corpus"
    paths = list(FILES)
    for batch_paths, modified_at in ((paths[::2], 2_000_000_000), (paths[1::2], 1)):
        write_files(input_dir, {path: FILES[path] for path in batch_paths})
        for path in batch_paths:
            os.utime(input_dir / path, (modified_at, modified_at))
        trigger_config = Pacing(files_per_batch=4)
        books.watch_folder(
            spark, str(input_dir), str(corpus_dir), trigger_config
        ).awaitTermination()
        simulate_crash_before_commit(corpus_dir)
    assert rows(read_corpus(spark, str(corpus_dir))) == brute_force.books(FILES)
