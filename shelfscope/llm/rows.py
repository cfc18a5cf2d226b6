"""Helpers for sampling rows and joining results back to their source rows."""

from collections.abc import Iterable
from typing import AnyStr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64


def drawn(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows with the smallest hashes of ``key``.

    A pre-filter keeps about twice that many, so the final sort is small for any table size.
    """
    unit_hash = xxhash64(key) / 2.0**64 + 0.5
    candidates_df = df.filter(unit_hash * df.count() <= 2 * size + 100)
    return candidates_df.orderBy(unit_hash, key).limit(size)


def row_key() -> Column:
    """Return a join key for results derived from a row's text. Safe for null and duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def wrap_documents(documents: DataFrame, **keys: Column) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``keys`` to avoid column name collisions."""
    key_columns = [key.alias(name) for name, key in keys.items()]
    return documents.select(struct("*").alias("document"), *key_columns)


def replace_spans(
    text: AnyStr, spans: Iterable[tuple[int, int]], replacement: AnyStr
) -> AnyStr:
    """Replace ``spans`` in ``text`` with ``replacement``. Spans must be sorted and may overlap."""
    segments, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
