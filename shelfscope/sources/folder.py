"""Readers for a folder of raw text files.

Books and lines are read only from top-level files whose names do not start with ``.`` or ``_``.
These filters apply to file metadata, so excluded files are never opened.
"""

import posixpath
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from shelfscope.functions import decoding
from shelfscope.plans.layout import select_without_pushdown, get_task_count
from shelfscope.plans.scratch import spool
from shelfscope.sources import filesystem

BOOK_SUFFIX = ".txt"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
WHOLE_FILE_BYTES = 64 * 1024 * 1024

# Recursive lookup disables partition discovery for subfolders named like ``year=2020``.
# Local files are read without Hadoop's checksum layer, which fails on names with a colon.
ALL_FILES_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
BOOK_FILES_OPTIONS = {**ALL_FILES_OPTIONS, "pathGlobFilter": f"*{BOOK_SUFFIX}"}

# File extensions that Spark's text reader treats as compressed.
_CODEC_SUFFIX = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def is_hidden(file_name: Column) -> Column:
    """Return whether a file name denotes a hidden or metadata file."""
    return file_name.startswith(".") | file_name.startswith("_")


def _file_name() -> Column:
    """Return the decoded input file name. Spark URL-encodes it but leaves ``+`` unescaped."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _filter_top_level_files(df: DataFrame, folder: str) -> DataFrame:
    path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    depth = regexp_count(path, lit("/")) - filesystem.depth(df.sparkSession, folder)
    return df.filter((depth <= 1) & ~is_hidden(col("_metadata.file_name")))


def _scan(
    spark: SparkSession, folder: str, file_format: str, options: dict[str, str]
) -> DataFrame:
    df = spark.read.load(filesystem.escape_glob(folder), file_format, **options)
    return _filter_top_level_files(df, folder)


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files recursively as ``(path, content)``, with paths relative to the folder.

    Spark's readers skip hidden files, so tasks list and read the files through Arrow's filesystem
    API, one directory level at a time.
    """
    fs, root = filesystem.get_arrow_filesystem(spark, folder)
    if fs.get_file_info(root).type != FileType.Directory:
        raise FileNotFoundError(f"{folder} is no folder")

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                if entries := fs.get_file_info(
                    FileSelector(posixpath.join(root, path))
                ):
                    paths = [posixpath.relpath(entry.path, root) for entry in entries]
                    yield pa.record_batch(
                        {"path": paths, "type": [int(e.type) for e in entries]}
                    )

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with fs.open_input_file(f"{root}/{path}") as file:
                    yield pa.record_batch({"path": [path], "content": [file.read()]})

    def filter_and_repartition(df: DataFrame, file_type: FileType) -> DataFrame:
        return df.filter(col("type") == int(file_type)).repartition(
            get_task_count(spark), "path"
        )

    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listings = []
    while not folders.isEmpty():
        listings.append(
            spool(folders.mapInArrow(list_children, "path string, type long"))
        )
        folders = filter_and_repartition(listings[-1], FileType.Directory)
    files = filter_and_repartition(reduce(DataFrame.union, listings), FileType.File)
    return files.mapInArrow(read_contents, "path string, content binary")


def extract_books(files: DataFrame, folder: str) -> DataFrame:
    """Extract ``(file_name, text)`` from a batch or streaming ``binaryFile`` scan of ``folder``."""
    text = decoding.decode_book_text(col("content")).alias("text")
    return select_without_pushdown(
        _filter_top_level_files(files, folder), _file_name(), text
    ).filter(col("text") != "")


def read_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``(file_name, text)`` row per ``.txt`` file that has a non-empty line.

    Each file is read whole by a single task, which avoids a shuffle and preserves line order.
    """
    files = spark.read.load(
        filesystem.escape_glob(folder), "binaryFile", **BOOK_FILES_OPTIONS
    )
    return extract_books(files, folder)


def books_fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of the book files without opening them."""
    files = _scan(spark, folder, "binaryFile", BOOK_FILES_OPTIONS)
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files.agg(concat_ws("-", count("*"), digest)).first()[0]


def read_lines(spark: SparkSession, path: str, decompress: bool = False) -> DataFrame:
    """Return one ``(text)`` row per line of a file, or of a folder's files of any type.

    Large files are split across tasks. By default, bytes are read as is, regardless of extension.
    With ``decompress``, files with extensions such as ``.gz`` or ``.bz2`` are decompressed first.
    """
    lines = _scan(spark, path, "text", ALL_FILES_OPTIONS)
    valid_text = make_valid_utf8("value").alias("text")
    if decompress:
        return lines.select(valid_text)
    has_codec_suffix = col("_metadata.file_name").rlike(_CODEC_SUFFIX)
    binary_files = _scan(spark, path, "binaryFile", ALL_FILES_OPTIONS).filter(
        has_codec_suffix
    )
    trimmed_text = regexp_replace(
        decoding.decode(col("content")), r"(\r\n|\r|\n)\z", ""
    )
    return (
        lines.filter(~has_codec_suffix)
        .select(valid_text)
        .union(binary_files.select(explode(decoding.split_lines(trimmed_text))))
    )


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of the folder's ``.txt`` files as ``(file_name, line_no, text)``.

    ``line_no`` is 1-based and counts empty lines. Files up to ``WHOLE_FILE_BYTES`` are read and
    numbered in a single task; larger files are read and numbered in splits.
    """
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    numbered = posexplode(decoding.split_lines(decoding.decode(col("content"))))
    small_file_lines = (
        _scan(spark, folder, "binaryFile", BOOK_FILES_OPTIONS)
        .filter(~is_large)
        .select(_file_name(), "content")
        .select("file_name", numbered.alias("place", "text"))
        .select("file_name", (col("place").cast("long") + 1).alias("line_no"), "text")
    )
    large_file_lines = _number_lines_across_splits(
        _scan(spark, folder, "text", BOOK_FILES_OPTIONS).filter(is_large)
    )
    return small_file_lines.unionByName(large_file_lines).filter(col("text") != "")


def _number_lines_across_splits(df: DataFrame) -> DataFrame:
    """Number lines within each split, offset by the line count of the file's preceding splits."""
    split_key = ["file_name", "split"]
    lines = df.select(
        _file_name(),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        make_valid_utf8("value").alias("text"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets = lines.groupBy(*split_key).agg(
        (F.sum(count("*")).over(cumulative_window) - count("*")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("read_order")
    )
    return lines.join(offsets, split_key).select(
        "file_name", (col("earlier") + row_number).alias("line_no"), "text"
    )
