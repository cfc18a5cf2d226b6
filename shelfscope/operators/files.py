"""Pre-ingestion checks for a folder of raw files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from shelfscope.functions import decoding
from shelfscope.sources.folder import BOOK_SUFFIX, is_hidden


def folder_audit(files: DataFrame) -> DataFrame:
    """Report the load status, size, BOM and detected encoding of each ``(path, content)`` file.

    ``status`` is the first reason for skipping the file, or ``loaded``. Decoding is lossy for files
    whose ``actual_encoding`` is ``other``.
    """
    path, content = col("path"), col("content")
    status = (
        when(path.contains("/"), "nested")
        .when(is_hidden(path), "hidden")
        .when(~path.endswith(BOOK_SUFFIX), "other_type")
        .when(~decoding.decode(content).rlike("[^\r\n]"), "no_text")
        .otherwise("loaded")
    )
    return files.select(
        "path",
        status.alias("status"),
        octet_length(content).cast("long").alias("size_bytes"),
        decoding.has_bom(content).alias("has_bom"),
        decoding.actual_encoding(content).alias("actual_encoding"),
    )
