"""Operators on ``(file_name, line_no, text)`` rows, which arrive unordered and with duplicates.

The data can be heavily skewed towards one file. Order-dependent work is therefore done on chunks of
consecutive line numbers (the ``stretch`` column), and per-file sorts see one summary row per chunk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    inline,
    lag,
    lead,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscope.functions import text
from shelfscope.functions.arrays import element_counts
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import ensure_min_partitions
from shelfscope.plans.scratch import spool

LINES_PER_STRETCH = 16_384

# Prefixes of the lines that delimit the body of a book.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"

_CHUNK_KEY = ["file_name", "stretch"]


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Rows with the same file and line number are assumed to be identical."""
    return lines.select("file_name", "line_no", "text").distinct()


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop null and zero-length lines; whitespace-only lines are kept."""
    return lines.filter(col("text") != "")


def _group_into_chunks(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, stretch, lines)`` with sorted, distinct ``(line_no, text)`` per chunk.

    Deduplicating, grouping and sorting take a single shuffle. Duplicates are dropped map-side.
    """
    chunk_id = expr(f"line_no div {LINES_PER_STRETCH}").alias("stretch")
    sorted_lines = sort_array(collect_set(struct("line_no", "text")))
    return lines.groupBy("file_name", chunk_id).agg(sorted_lines.alias("lines"))


def _multi_chunk_files(chunks: DataFrame) -> LookupTable:
    """Return the files with multiple chunks. Most have one and need no cross-chunk aggregation."""
    chunk_counts = chunks.groupBy("file_name").count()
    return LookupTable(chunk_counts.filter(col("count") > 1), "file_name", load="count")


def _chunk_text() -> Column:
    return array_join("lines.text", "\n")


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("stretch")


def assemble_books(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, text, line_count)``, joining a file's non-empty lines in order with LF.

    Chunks are deduplicated, sorted and converted to text in parallel. The task that emits a book
    only concatenates them.
    """
    sorted_chunks = sort_array(
        collect_list(struct("stretch", _chunk_text().alias("text")))
    )
    return (
        _group_into_chunks(drop_empty_lines(lines))
        .groupBy("file_name")
        .agg(
            array_join(sorted_chunks["text"], "\n").alias("text"),
            F.sum(size("lines")).alias("line_count"),
        )
    )


def file_word_statistics(lines: DataFrame) -> DataFrame:
    """Count each file's lines, raw and normalized words, distinct words and words used once."""
    materialized = spool(_group_into_chunks(lines))
    long_files = _multi_chunk_files(materialized)
    chunks = ensure_min_partitions(materialized, *_CHUNK_KEY)
    short_file_stats = _statistics_within_rows(long_files.join_few(chunks, "left_anti"))
    return _statistics_across_rows(
        long_files.join_few(chunks, "left_semi")
    ).unionByName(short_file_stats)


def _statistics_within_rows(single_chunk_files: DataFrame) -> DataFrame:
    tokenized = single_chunk_files.withColumns(
        {"raw": text.raw_words(_chunk_text()), "normalized": text.words(_chunk_text())}
    )
    return tokenized.withColumn(
        "uses", element_counts(col("normalized"), "word")["tf"]
    ).select(
        "file_name",
        size("lines").alias("line_count"),
        size("raw").alias("raw_words"),
        size(array_distinct("raw")).alias("distinct_raw_words"),
        size("normalized").alias("words"),
        size("uses").alias("distinct_words"),
        size(F.filter("uses", lambda tf: tf == 1)).alias("single_words"),
    )


def _statistics_across_rows(chunks: DataFrame) -> DataFrame:
    """Compute word statistics for files of any length by shuffling their words across all tasks.

    A raw word normalizes to at most one word, so the text is tokenized once and only each file's
    distinct raw words are normalized. A chunk's lines are counted only on its first word's row.
    """
    exploded_words = posexplode_outer(text.raw_words(_chunk_text())).alias(
        "place", "raw_word"
    )
    with_line_counts = chunks.withColumn("length", size("lines"))
    occurrences = with_line_counts.select("file_name", "length", exploded_words)
    raw_counts = occurrences.groupBy("file_name", "raw_word").agg(
        F.sum(when(col("place") > 0, 0).otherwise(col("length"))).alias("lines"),
        count("raw_word").alias("uses"),
    )
    word_counts = raw_counts.groupBy(
        "file_name", text.normalize("raw_word").alias("word")
    ).agg(
        F.sum("lines").alias("lines"),
        F.sum("uses").alias("uses"),
        count("raw_word").alias("spellings"),
    )
    is_word = col("word") != ""
    return word_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum("uses").alias("raw_words"),
        F.sum("spellings").alias("distinct_raw_words"),
        F.sum(when(is_word, col("uses")).otherwise(0)).alias("words"),
        count_if(is_word).alias("distinct_words"),
        count_if(is_word & (col("uses") == 1)).alias("single_words"),
    )


def _body_bounds(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, start, end)``, the body's exclusive bounds, for files with a marker."""
    is_start = col("text").startswith(START_MARKER)
    markers = lines.filter(is_start | col("text").startswith(END_MARKER))
    starts = (
        lines.filter(is_start).groupBy("file_name").agg(F.min("line_no").alias("start"))
    )
    is_valid_end = ~is_start & (col("start").isNull() | (col("line_no") > col("start")))
    return (
        LookupTable(starts, "file_name")
        .join(markers, "left")
        .groupBy("file_name", "start")
        .agg(F.min(when(is_valid_end, col("line_no"))).alias("end"))
    )


def body_word_count(lines: DataFrame) -> DataFrame:
    """Return ``(word, body_count, other_count)``: occurrences inside and outside book bodies.

    The body lies strictly between the first start marker and the first end marker after it. If a
    marker is missing, the body extends to that end of the file.
    """
    with_bounds = LookupTable(_body_bounds(lines), "file_name").join(
        deduplicate_lines(drop_empty_lines(lines)), "left"
    )
    is_outside = (col("line_no") <= col("start")) | (col("line_no") >= col("end"))
    return (
        with_bounds.withColumn("outside", is_outside.eqNullSafe(True))
        .select("outside", explode(text.words("text")).alias("word"))
        .groupBy("word")
        .agg(
            count_if(~col("outside")).alias("body_count"),
            count_if("outside").alias("other_count"),
        )
    )


def positional_index(lines: DataFrame) -> DataFrame:
    """Return ``(word, file_name, position, line_no)``, with 1-based word positions per file."""
    word_count = size(text.words(_chunk_text()))
    chunks = spool(
        _group_into_chunks(drop_empty_lines(lines)).withColumn("length", word_count)
    )
    word_offset = F.sum("length").over(_chunk_order_window()) - col("length")
    offsets = chunks.select(*_CHUNK_KEY, word_offset.alias("offset")).filter(
        col("offset") > 0
    )
    words_by_line = transform(
        "lines",
        lambda line: transform(
            text.words(line["text"]),
            lambda word: struct(word.alias("word"), line["line_no"].alias("line_no")),
        ),
    )
    position = (col("offset") + col("place") + 1).alias("position")
    return (
        LookupTable(offsets, _CHUNK_KEY, load=1)
        .join_few(ensure_min_partitions(chunks, *_CHUNK_KEY), "left")
        .fillna(0, "offset")
        .select(
            "file_name",
            "offset",
            posexplode(flatten(words_by_line)).alias("place", "entry"),
        )
        .select("entry.word", "file_name", position, "entry.line_no")
    )


def with_adjacent_lines(
    lines: DataFrame, chunk_filter: Callable[[Column], Column]
) -> DataFrame:
    """Return non-empty lines with the nearest ``previous_text`` and ``next_text`` in their file.

    A chunk is exploded into lines only if its full text satisfies ``chunk_filter``.
    """
    texts = col("lines.text")
    line_count = size("lines")
    boundary_cols = {
        "first_text": element_at(texts, 1),
        "last_text": element_at(texts, -1),
    }
    chunks = spool(
        _group_into_chunks(drop_empty_lines(lines)).withColumns(boundary_cols)
    )
    boundaries = chunks.select(
        *_CHUNK_KEY,
        lag("last_text").over(_chunk_order_window()).alias("before"),
        lead("first_text").over(_chunk_order_window()).alias("after"),
    )
    matching_chunks = ensure_min_partitions(chunks, *_CHUNK_KEY).filter(
        chunk_filter(_chunk_text())
    )
    zipped_lines = arrays_zip(
        "lines.line_no",
        F.slice(array_prepend(texts, col("before")), 1, line_count),
        texts,
        F.slice(array_append(texts, col("after")), 2, line_count),
    )
    boundary_lookup = LookupTable(
        boundaries.dropna(how="all", subset=["before", "after"]), _CHUNK_KEY, load=1
    )
    return boundary_lookup.join_few(matching_chunks, "left").select(
        "file_name",
        inline(zipped_lines).alias("line_no", "previous_text", "text", "next_text"),
    )
