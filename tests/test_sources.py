"""Test folder readers, export sinks and updatable stores."""

import gzip

import pytest
from pyspark.sql.functions import col, lit

from shelfscope.sources import folder, library, sinks
from shelfscope.sources.store import Store
from tests import brute_force
from tests.comparing import rows
from tests.libraries import FILES, write_files


@pytest.fixture
def raw_folder(tmp_path):
    return write_files(tmp_path / "raw [new] books", FILES)


def test_read_books_loads_non_empty_lines_of_visible_top_level_txt_files(
    spark, raw_folder
):
    actual = rows(folder.read_books(spark, raw_folder))
    assert actual == brute_force.books(FILES)
    assert ("a.txt", "one\ntwo") in actual and ("bom.txt", "hi") in actual


def test_read_lines_accepts_any_file_type(spark, raw_folder):
    contents = brute_force.visible_files(FILES).values()
    expected = sorted(
        (line,) for content in contents for line in brute_force.lines(content)
    )
    assert rows(folder.read_lines(spark, raw_folder)) == expected


def test_read_lines_accepts_single_file(spark, raw_folder):
    assert rows(folder.read_lines(spark, f"{raw_folder}/b.txt")) == [
        (" ",),
        ("x",),
        ("y",),
    ]


def test_read_lines_decompresses_gzip_when_enabled(spark, tmp_path):
    path = write_files(tmp_path, {"a.txt.gz": gzip.compress(b"one\ntwo\n")})
    assert rows(folder.read_lines(spark, path, decompress=True)) == [("one",), ("two",)]


def test_line_numbers_count_empty_lines(spark, raw_folder):
    assert rows(folder.read_file_lines(spark, raw_folder)) == brute_force.file_lines(
        FILES
    )


def test_line_numbers_continue_across_file_splits(
    spark, at_scale, settings, raw_folder
):
    settings("spark.sql.files.maxPartitionBytes", "97")
    assert rows(folder.read_file_lines(spark, raw_folder)) == brute_force.file_lines(
        FILES
    )


def test_readers_return_no_rows_for_empty_folder(spark, tmp_path):
    for read in (folder.read_books, folder.read_lines, folder.read_file_lines):
        assert read(spark, str(tmp_path)).count() == 0


def test_csv_round_trip_preserves_commas_quotes_and_spaces(spark, tmp_path):
    values = [
        "English ",
        " ",
        'a, "b"',
        '"',
        "\\",
        '\\",',
        "#x",
        "language",
        "\ufeffx",
        "a\0b",
    ]
    df = spark.createDataFrame(
        [(value, 1) for value in values], "language string, count long"
    )
    assert rows(sinks.write_csv(df, str(tmp_path))) == rows(df)


def test_read_corpus_rejects_missing_table_or_wrong_schema(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    for name in ("nothing", "numbers"):
        with pytest.raises(library.MissingTableError, match="file_name and text"):
            library.read_corpus(spark, str(tmp_path / name))


def test_read_stop_words_rejects_oversized_list(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(library, "MAX_STOP_WORDS", 2)
    spark.range(3).selectExpr("string(id) AS word").write.parquet(
        str(tmp_path / "words")
    )
    with pytest.raises(ValueError, match="too many"):
        library.read_stop_words(spark, str(tmp_path / "words"))


def upsert_pairs(store, pairs, batch_id=None):
    with store.commit(batch_id) as commit:
        changes_df = store.spark.createDataFrame(pairs, "key string, value int")
        commit.upsert("values", changes_df, delete_where=col("value") == 0)


def test_store_upserts_deletes_and_compacts(spark, at_scale, tmp_path):
    store = Store(spark, str(tmp_path), values=["key"])
    upsert_pairs(store, [("a", 1), ("b", 1), (None, 1), ("d", None)])
    first_snapshot_df = store.read("values")
    upsert_pairs(store, [("a", 2), ("b", 0), (None, 2)])
    assert rows(store.read("values")) == [(None, 2), ("a", 2), ("d", None)]
    upsert_pairs(store, [("b", 3), ("c", 3), (None, 0)])
    upsert_pairs(store, [("c", 0), ("unknown", 0)])

    reader = Store(spark, str(tmp_path))
    assert rows(reader.read("values")) == [("a", 2), ("b", 3), ("d", None)]
    assert (
        len({path.rsplit("/", 1)[0] for path in reader.read("values").inputFiles()})
        == 2
    )
    assert rows(first_snapshot_df) == [(None, 1), ("a", 1), ("b", 1), ("d", None)]


def test_small_changes_are_compacted_without_rewriting_base_files(
    spark, at_scale, tmp_path
):
    store = Store(spark, str(tmp_path), values=["key"])
    upsert_pairs(store, [(key, 1) for key in "abcdefghij"])
    base_files = set(store.read("values").inputFiles())
    for change in (("a", 0), ("b", 2), ("b", 3)):
        upsert_pairs(store, [change])
    assert rows(store.read("values")) == [("b", 3), *((key, 1) for key in "cdefghij")]
    assert base_files < set(store.read("values").inputFiles())


def test_aborted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path), values=["key"])
    upsert_pairs(store, [("a", 1)], batch_id=0)
    with pytest.raises(KeyboardInterrupt), store.commit(batch_id=1) as commit:
        commit.upsert("values", store.read("values").withColumn("value", lit(2)))
        raise KeyboardInterrupt
    reader = Store(spark, str(tmp_path))
    assert rows(reader.read("values")) == [("a", 1)]
    assert reader.has_batch(0) and not reader.has_batch(1)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        Store(spark, str(tmp_path), values=["key"]) for _ in range(2)
    )
    upsert_pairs(first_writer, [("a", 1)])
    with pytest.raises(FileExistsError):
        upsert_pairs(second_writer, [("a", 2)])
