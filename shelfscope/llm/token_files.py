"""Read and write token ids as bit-packed binary shards, ordered by document id.

Token ids use the minimum bit width for the vocabulary: 15 bits for 32,000 tokens. Shard layout::

    blocks     runs of whole documents; token ids are packed least significant bit first, and each
               block is byte-aligned
    index      five little-endian int64 arrays: block byte offsets, block document offsets, document
               token offsets (all three ending with the total), document ids, and id validity flags
    trailer    block count, document count, bits per id, and the format's magic bytes

This allows reading one document, or any token range, without scanning the rest of the file. Each
task attempt writes to a unique file name, and the Parquet ``manifest`` that Spark commits at the
end lists the valid shards with their starting token offsets. Shards from failed attempts are never
read.
"""

import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit

from shelfscope.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    broadcast_by_value,
    get_value_lengths,
    iter_batch_slices,
    sanitize_text,
)
from shelfscope.llm.tokenizer_files import TextEncoder, load_tokenizer
from shelfscope.plans.layout import get_task_count
from shelfscope.sources import filesystem

BATCH_SIZE = 4 << 20
BLOCK_TOKENS = 1 << 18

_FORMAT_MAGIC = b"TOKBITS1"
_TRAILER_FORMAT = "<qqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def pack_token_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into ``bits`` bits each. Eight ids fill whole bytes, so eight passes suffice."""
    id_groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    id_groups.ravel()[: len(ids)] = ids
    words = np.zeros((len(id_groups), bits // 8 + 1), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= id_groups[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= id_groups[:, lane] >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int, skip_bits: int = 0) -> np.ndarray:
    """Unpack ``count`` ids from ``packed``, starting at bit offset ``skip_bits`` (0 to 7)."""
    id_groups = np.empty((-(-count // 8), 8), np.uint32)
    padded = packed + bytes(bits + 16)
    for lane in range(8):
        byte_offset, shift = divmod(skip_bits + lane * bits, 8)
        words = np.ndarray(len(id_groups), "<u8", padded, byte_offset, strides=(bits,))
        id_groups[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return id_groups.ravel()[:count]


def _write_shard(
    stream: pa.NativeFile, blocks: Iterable[tuple[pa.Array, pa.ListArray]], bits: int
) -> tuple[int, int]:
    """Write blocks of ``(doc_ids, token id lists)`` and return the document and token counts."""
    block_sizes, doc_ids, lengths = [], [], []
    for block_doc_ids, id_lists in blocks:
        block_sizes.append(
            stream.write(pack_token_ids(id_lists.flatten().to_numpy(), bits))
        )
        doc_ids.append(pa.concat_arrays([block_doc_ids]))
        lengths.append(get_value_lengths(id_lists))
    all_doc_ids = pa.concat_arrays(doc_ids)
    token_offsets = lengths_to_offsets(np.concatenate(lengths))
    doc_offsets = lengths_to_offsets([len(block) for block in doc_ids])
    filled_ids = all_doc_ids.fill_null(0)
    has_id = all_doc_ids.is_valid()
    for section in (
        lengths_to_offsets(block_sizes),
        doc_offsets,
        token_offsets,
        filled_ids,
        has_id,
    ):
        stream.write(np.asarray(section, "<i8").tobytes())
    stream.write(
        struct.pack(
            _TRAILER_FORMAT, len(block_sizes), len(all_doc_ids), bits, _FORMAT_MAGIC
        )
    )
    return len(all_doc_ids), int(token_offsets[-1])


class ShardReader:
    """Random-access reader for an open shard file, usable from Spark tasks and data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = max(file.size() - _TRAILER_BYTES, 0)
        trailer = file.read_at(_TRAILER_BYTES, index_end)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_FORMAT_MAGIC):
            raise ValueError("not a complete token shard")
        num_blocks, num_docs, self.bits, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        offsets = lengths_to_offsets(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs, num_docs]
        )
        index = np.frombuffer(
            file.read_at(8 * offsets[-1], index_end - 8 * offsets[-1]), "<i8"
        )
        self._block_bytes, self._block_documents, self.starts, ids, has_id = np.split(
            index, offsets[1:-1]
        )
        self._block_tokens = self.starts[self._block_documents]
        self.doc_ids = pa.array(ids, mask=has_id == 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at shard positions ``[start, stop)``, clamped to the shard's end."""
        chunks = [np.empty(0, np.uint32)]
        stop = min(stop, self.starts[-1])
        while start < stop:
            block = np.searchsorted(self._block_tokens, start, "right") - 1
            count = int(min(stop, self._block_tokens[block + 1]) - start)
            byte_offset, skip_bits = divmod(
                int(start - self._block_tokens[block]) * self.bits, 8
            )
            num_bytes = -(-(skip_bits + count * self.bits) // 8)
            packed = self._file.read_at(
                num_bytes, self._block_bytes[block] + byte_offset
            )
            chunks.append(unpack(packed, self.bits, count, skip_bits))
            start += count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at zero-based ``index`` in this shard."""
        return self.tokens(self.starts[index], self.starts[index + 1])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, their token offsets in the shard, and its token ids."""
        for start, stop in zip(self._block_documents, self._block_documents[1:]):
            offsets = self.starts[start : stop + 1]
            yield self.doc_ids[start:stop], offsets, self.tokens(
                offsets[0], offsets[-1]
            )


def _append_end_id(id_lists: pa.ListArray, end_id: int | None) -> pa.ListArray:
    if end_id is None:
        return id_lists
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None
) -> None:
    """Encode every text with the tokenizer's library and write the shards to a new directory.

    ``end_id`` is appended to each document and is the only token for a null or empty text. Every
    row is written, sorted by id (nulls first) and then by text. Other columns are ignored. Empty
    input produces an empty manifest. There are at least as many range partitions as input
    partitions, so a larger corpus produces more shards rather than larger ones.
    """
    spark = documents.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    if end_id is not None and not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id")
    if filesystem.exists(spark, path):
        raise FileExistsError(f"the output folder {path} exists already")
    bits = max(tokenizer.size - 1, end_id or 1).bit_length()
    encoder = broadcast_by_value(spark, TextEncoder(tokenizer, tokenizer.encode_chunk))
    fs, shard_dir = filesystem.get_arrow_filesystem(spark, path)
    block_tokens = BLOCK_TOKENS

    def encode_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                get_value_lengths(batch["text"]), BATCH_SIZE
            ):
                id_lists = _append_end_id(
                    encoder.value(batch["text"][row_slice]), end_id
                )
                for block_slice in iter_batch_slices(
                    get_value_lengths(id_lists), block_tokens
                ):
                    yield batch["doc_id"][row_slice][block_slice], id_lists[block_slice]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = encode_blocks(batches)
        if first_block := next(blocks, None):
            shard = TaskContext.get().partitionId()
            file_name = f"shard-{shard:08d}-{uuid.uuid4().hex}.bin"
            fs.create_dir(shard_dir)
            with fs.open_output_stream(posixpath.join(shard_dir, file_name)) as stream:
                counts = _write_shard(stream, chain([first_block], blocks), bits)
            row = dict(
                zip(
                    ("shard", "file", "n_documents", "n_tokens"),
                    (shard, file_name, *counts),
                )
            )
            yield pa.RecordBatch.from_pylist([row])

    sort_columns = ["doc_id", "text"]
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    num_partitions = max(get_task_count(spark), texts_df.rdd.getNumPartitions())
    # Range-partition on a text prefix as well, so that a duplicate id does not cause skew.
    shards_df = (
        texts_df.repartitionByRange(num_partitions, "doc_id", left("text", lit(16)))
        .sortWithinPartitions(sort_columns)
        .mapInArrow(
            write_partition, "shard long, file string, n_documents long, n_tokens long"
        )
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = shards_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )
    manifest_df.write.parquet(filesystem.join_path(path, "manifest"))


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document written to ``path``.

    ``start`` is the total token count of all preceding documents. ``ids`` is an array of integers,
    or a buffer of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    fs, shard_dir = filesystem.get_arrow_filesystem(spark, path)

    def iter_document_batches(
        reader: ShardReader, start: int
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shard_offsets, tokens in reader.blocks():
            offsets = shard_offsets - shard_offsets[0]
            if as_bytes:
                ids = from_byte_buffer(
                    tokens.astype("<u4", copy=False), 4 * offsets
                ).view(pa.binary())
            else:
                ids = pa.ListArray.from_arrays(offsets, tokens.view(np.int32))
            columns = {
                "start": start + shard_offsets[:-1],
                "n_tokens": np.diff(shard_offsets),
                "ids": ids,
            }
            yield pa.record_batch({"doc_id": doc_ids, **columns})

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(posixpath.join(shard_dir, entry["file"])) as file:
                yield from iter_document_batches(ShardReader(file), entry["start"])

    manifest_df = spark.read.parquet(filesystem.join_path(path, "manifest"))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    num_partitions = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    partitioned_df = manifest_df.repartitionById(
        num_partitions, col("shard").cast("int")
    )
    return partitioned_df.mapInArrow(read_shards, schema)
