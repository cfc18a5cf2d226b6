"""Exact substring deduplication: remove passages found in an earlier document, by suffix sorting.

Each text is split into phrases by prefix-free parsing. Parse entries are partitioned into buckets
by the trigger that ends each phrase, so equal strings land in the same bucket, and each bucket
sorts its suffixes from its own dictionary and parse. Bytes are compared, never just hashes.

- **Map-side combine.** Equal parse entries are combined before the shuffle, so a passage in a
  third of all documents costs only one entry per batch.
- **Skew.** A first pass estimates the number of distinct contexts per trigger. Contexts of a hot
  trigger are partitioned by a longer key, and if necessary by the whole string.
- **Shuffle size.** Entries are shuffled in compressed packs. To keep the packs large, one shuffle
  writes to at most :data:`FAN_OUT` buckets, and a larger corpus needs a second shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfscope.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    run_starts,
    get_value_lengths,
)
from shelfscope.llm.parse_entries import Entries, pack_numbers, unpack_numbers
from shelfscope.llm.prefix_free import Parser
from shelfscope.llm.rows import replace_spans
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.layout import get_task_count
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics

LENGTH = 50
CONTEXTS_PER_BUCKET = 1 << 18
ENTRIES_PER_BATCH = 1 << 18
FAN_OUT = 1 << 13
CROWDED_CONTEXTS = 1 << 15
CENSUS_ONE_IN = 1 << 9
MAX_HOT_KEYS = 1 << 21

_PACK_COLUMNS = ["bucket", "contexts", "owners", "places"]
_PACK_SCHEMA = "bucket long, contexts binary, owners binary, places binary"
_SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]

Batches = Iterator[pa.RecordBatch]


def _parse_batches(batches: Batches, parser: Parser) -> Iterator[Entries]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for contexts, text_indices, offsets in parser.parse(
            *to_byte_buffer(batch["text"])
        ):
            positions = np.column_stack([variants[text_indices], offsets])
            yield Entries(
                contexts,
                doc_ids[text_indices],
                np.ones(len(text_indices), np.int64),
                positions,
            )


def _cells(parser: Parser) -> list[int]:
    """Return the cell sizes that key on the trigger, over half the string, and the whole string."""
    return [parser.reach + 1, parser.reach // 2 + 1, 1]


def _estimate_context_stats(texts: DataFrame, parser: Parser) -> tuple[int, np.ndarray]:
    """Return the estimated number of distinct contexts and the sorted hot keys.

    Counts come from a hash-based sample of the contexts and are only used to balance the buckets.
    A returned key has over ``1 / MAX_HOT_KEYS`` of all hot-key contexts, which bounds the number
    of keys collected to the driver.
    """
    sample_modulus = CENSUS_ONE_IN
    cells = _cells(parser)[:-1]

    def sample_contexts(batches: Batches) -> Batches:
        for batch in batches:
            chunks = (entries.contexts for entries in _parse_batches([batch], parser))
            if samples := [
                chunk[parser.hashes(chunk) % sample_modulus == 0] for chunk in chunks
            ]:
                contexts = np.concatenate(samples)
                for cell in cells:
                    source_indices, parts = parser.split(contexts, cell)
                    keys = parser.keys(parts, cell)
                    hashes = parser.hashes(contexts)[source_indices]
                    yield pa.record_batch(
                        {"cell": 0 * keys + cell, "key": keys, "context": hashes}
                    )

    context_count = col("contexts")
    hot_keys_df, totals = materialize_with_metrics(
        texts.mapInArrow(sample_contexts, "cell long, key long, context long")
        .groupBy("cell", "key")
        .agg((count_distinct("context") * sample_modulus).alias("contexts")),
        lambda counts_df: checkpoint(
            counts_df.filter(context_count > CROWDED_CONTEXTS)
        ),
        all=F.sum(when(col("cell") == cells[0], context_count)),
        crowded=F.sum(when(context_count > CROWDED_CONTEXTS, context_count)),
    )
    top_keys_df = hot_keys_df.filter(
        context_count > (totals["crowded"] or 0) / MAX_HOT_KEYS
    )
    return totals["all"] or 0, np.sort(
        top_keys_df.select("key").toArrow()["key"].to_numpy()
    )


@dataclass(frozen=True)
class _BucketPartitioner:
    """Partitions entries into ``buckets``, keeping ``group`` adjacent ones together in this shuffle.

    A pack without contexts holds spans that are already marked for removal.
    """

    parser: Parser
    crowded: np.ndarray
    buckets: int
    group: int
    batch_size: int

    def _routed(self, entries: Entries, cells: list[int]) -> Iterator[Entries]:
        """Recursively split entries with hot keys into entries with finer-grained keys."""
        is_hot = self._is_crowded(self.parser.keys(entries.contexts, cells[0]))
        if len(cells) == 1 or not is_hot.any():
            yield entries
        else:
            yield entries.take(np.flatnonzero(~is_hot))
            split_entries = entries.take(np.flatnonzero(is_hot)).split(
                self.parser, cells[1]
            )
            yield from self._routed(split_entries, cells[1:])

    def _is_crowded(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(keys), bool)
        return (
            self.crowded.take(np.searchsorted(self.crowded, keys), mode="clip") == keys
        )

    def _buckets(self, contexts: np.ndarray) -> np.ndarray:
        coarsest_cell, *finer_cells = _cells(self.parser)
        keys = self.parser.keys(contexts, coarsest_cell)
        for cell in finer_cells:
            is_hot = self._is_crowded(keys)
            keys[is_hot] = self.parser.keys(contexts[is_hot], cell)
        return keys % self.buckets // self.group

    def _packed(self, parts: list[Entries]) -> Iterator[tuple]:
        entries, spans = _concat_and_clear(parts).combined(self.parser)
        if len(spans):
            yield int(spans[0, 0]) % self.buckets // self.group, b"", b"", pack_numbers(
                spans
            )
        buckets = self._buckets(entries.contexts)
        order = np.argsort(buckets, kind="stable")
        entries = entries.take(order)
        starts = run_starts(buckets[order])
        for bucket, pack in zip(
            buckets[order[starts]], entries.packs(self.parser, starts)
        ):
            yield bucket, *pack

    def _dealt(self, items: Iterable[Entries | tuple]) -> Batches:
        buffer, size = [], 0
        for item in items:
            if isinstance(item, tuple):
                yield _packs_to_batch([item])
                continue
            buffer.append(item)
            if (size := size + len(item)) >= self.batch_size:
                yield _packs_to_batch(self._packed(buffer))
                size = 0
        if size:
            yield _packs_to_batch(self._packed(buffer))

    def from_texts(self, batches: Batches) -> Batches:
        """Parse texts into packs."""
        parsed = _parse_batches(batches, self.parser)
        cells = _cells(self.parser)
        return self._dealt(
            part for entries in parsed for part in self._routed(entries, cells)
        )

    def from_packs(self, batches: Batches) -> Batches:
        """Repartition the packs from a coarser shuffle."""
        return self._dealt(
            (
                Entries.unpacked(self.parser, packed, *rest)
                if packed
                else (bucket, packed, *rest)
            )
            for bucket, packed, *rest in _iter_pack_rows(batches)
        )

    def settle(self, batches: Batches) -> Batches:
        """Compute the spans to remove from packs that are sorted by bucket."""
        for _, packs in groupby(_iter_pack_rows(batches), itemgetter(0)):
            for spans in self._bucket_spans(packs):
                yield pa.record_batch(list(spans.T), _SPAN_COLUMNS)

    def _bucket_spans(self, packs: Iterable[tuple]) -> Iterator[np.ndarray]:
        buffer, size = [], 0
        for _, contexts, owners, positions in packs:
            if not contexts:
                yield unpack_numbers(positions, len(_SPAN_COLUMNS))
                continue
            buffer.append(Entries.unpacked(self.parser, contexts, owners, positions))
            if (size := size + len(buffer[-1])) >= 2 * max(
                self.batch_size, len(buffer[0])
            ):
                entries, spans = _concat_and_clear(buffer).combined(self.parser)
                buffer, size = [entries], len(entries)
                yield spans
        if buffer:
            entries, spans = _concat_and_clear(buffer).combined(self.parser)
            yield spans
            yield from entries.repeats(self.parser)


def _concat_and_clear(parts: list[Entries]) -> Entries:
    """Concatenate ``parts`` and clear the list to avoid keeping two copies in memory."""
    entries = Entries.joined(parts)
    parts.clear()
    return entries


def _packs_to_batch(packs: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in zip(*packs)], _PACK_COLUMNS)


def _iter_pack_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _keyed_texts(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, text)`` with binary text. ``variant`` is 0 for unique ids."""
    text = coalesce("text", lit("")).cast("binary").alias("text")
    texts_df = documents.select(col("doc_id").cast("long"), text)
    id_counts_df = (
        texts_df.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .agg(count("*").alias("uses"))
    )
    duplicate_ids = LookupTable(
        id_counts_df.filter(col("uses") > 1), "doc_id", load="uses"
    )
    variant = when(col("uses").isNull(), 0).otherwise(xxhash64("text")).alias("variant")
    return duplicate_ids.join_few(texts_df, "left").select("doc_id", variant, "text")


def _spans(texts: DataFrame, parser: Parser) -> DataFrame:
    """Return ``(doc_id, variant, start, end)`` for the spans to remove, which may overlap."""
    num_contexts, hot_keys = _estimate_context_stats(texts, parser)
    num_tasks = get_task_count(texts.sparkSession)
    num_buckets = num_tasks * (num_contexts // (num_tasks * CONTEXTS_PER_BUCKET) + 1)
    group_size = FAN_OUT ** max(math.ceil(math.log(num_buckets, FAN_OUT)) - 1, 0)
    partitioner = _BucketPartitioner(
        parser, hot_keys, num_buckets, group_size, ENTRIES_PER_BATCH
    )
    # The map-side combine depends on row order. Sort so that a retried task emits the same packs.
    packs_df = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partitioner.from_texts, _PACK_SCHEMA
    )
    while partitioner.group > 1:
        partitioner = replace(partitioner, group=partitioner.group // FAN_OUT)
        coarse_df = packs_df.hint("rebalance", "bucket").sortWithinPartitions(
            _PACK_COLUMNS
        )
        packs_df = coarse_df.mapInArrow(partitioner.from_packs, _PACK_SCHEMA)
    return (
        packs_df.repartitionById(num_tasks, (col("bucket") % num_tasks).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partitioner.settle, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, spans)`` with overlapping or adjacent spans merged and sorted."""
    key_columns = ["doc_id", "variant"]
    window = Window.partitionBy(key_columns).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    new_span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans.withColumn("opens", new_span_start)
        .select(*key_columns, merged_start.alias("start"), "end")
        .groupBy(*key_columns, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(key_columns)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = list(
        zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    )
    offsets = lengths_to_offsets(get_value_lengths(spans)).tolist()
    spans_per_text = (pairs[start:stop] for start, stop in zip(offsets, offsets[1:]))
    stripped = (
        replace_spans(text.as_py(), text_spans, b"")
        for text, text_spans in zip(texts, spans_per_text)
    )
    return pa.array(stripped, pa.binary(), size=len(texts))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is part of a substring of ``length``
    bytes that also occurs in a document with a smaller id. Substrings are matched against the
    original input and never cross document boundaries. ``spans`` lists the maximal removed ranges
    as ``(start, end)``, end exclusive. ``kept`` holds the remaining bytes; it is binary because a
    span may end inside a multi-byte character.

    A null text is treated as empty, and a text shorter than ``length`` is unchanged. Rows with the
    same id are not deduplicated against each other, and each gets the result for its own text. A
    row with a null id cannot be ordered, so it is unchanged and does not affect other rows. Other
    columns are ignored, and empty input produces empty output.
    """
    texts_df = _keyed_texts(documents)
    spans_df = _merge_overlapping_spans(
        _spans(texts_df.dropna(subset="doc_id"), Parser(length))
    )
    return (
        LookupTable(spans_df, ["doc_id", "variant"], load=1)
        .join_few(texts_df, "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            coalesce("spans", array()).alias("spans"),
            arrow_udf(_strip_spans, "binary")("text", "spans").alias("kept"),
        )
    )
