"""Token counting with a fast path for single-token strings.

A vocabulary string does not always encode as one token, because the merges may never produce it.
Each vocabulary string is therefore encoded once, before the job, to find those that do. A pre-token
in that set counts as 1 via a lookup, and only the remaining pre-tokens go through the merges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from shelfscope.llm.batches import make_batched_udf, segment_sums, sanitize_text
from shelfscope.llm.tokenizer_files import (
    JsonTokenizer,
    BatchMemoizer,
    PieceTokenizer,
    load_tokenizer,
)

BATCH_SIZE = 4 << 20


def find_single_token_strings(tokenizer: PieceTokenizer | JsonTokenizer) -> list[str]:
    """Return the vocabulary strings that produce a single token when encoded on their own."""
    return [
        string
        for string in tokenizer.strings()
        if len(tokenizer.encode_chunk(string)) == 1
    ]


class _TokenCounter:
    def __init__(self, tokenizer: PieceTokenizer | JsonTokenizer):
        self._tokenizer = tokenizer
        self._whole = pa.array(find_single_token_strings(tokenizer), pa.string())
        self._merged_length = BatchMemoizer(
            lambda chunk: len(tokenizer.encode_chunk(chunk)), pa.int32()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._tokenizer.chunks(texts)
        needs_merging = pc.invert(pc.is_in(pre_tokens.values, self._whole))
        merged_counts = self._merged_length(pre_tokens.values.filter(needs_merging))
        counts = np.ones(len(needs_merging), np.int32)
        counts[needs_merging.to_numpy(zero_copy_only=False)] = merged_counts.to_numpy()
        return pa.array(segment_sums(counts, pre_tokens.offsets.to_numpy()))


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching the tokenizer library's counts.

    No BOS or EOS token is added, and nothing is truncated. A null or empty text has 0 bytes and
    0 tokens. Rows are counted independently, without a shuffle, so null and duplicate ids pass
    through. Other columns are ignored, and empty input produces empty output.
    """
    counter = _TokenCounter(load_tokenizer(tokenizer_file))
    count_udf = make_batched_udf(documents.sparkSession, counter, "long", BATCH_SIZE)
    return documents.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )
