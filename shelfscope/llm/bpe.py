"""BPE encoding and decoding using the tokenization automaton.

The tokenizer file's normalizer and pre-tokenizer split text into words. The automaton, compiled
once from the file's merges, encodes each word as token ids. Decoding maps each id to its token.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscope.llm.batches import (
    make_batched_udf,
    lengths_to_offsets,
    get_value_lengths,
    sanitize_text,
)
from shelfscope.llm.bpe_automaton import TokenAutomaton
from shelfscope.llm.tokenizer_files import JsonTokenizer, TextEncoder, load_tokenizer

# Byte-level words never contain a space, so it is safe to use as the end-of-word marker.
_WORD_END = " "


def _load(tokenizer_file: str) -> tuple[JsonTokenizer, dict]:
    tokenizer = load_tokenizer(tokenizer_file)
    definition = (
        tokenizer.definition()
        if isinstance(tokenizer, JsonTokenizer)
        else {"model": {}}
    )
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    match_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in definition["added_tokens"] for flag in match_flags):
        raise ValueError(
            f"{tokenizer_file} has added tokens that do not match literally"
        )
    return tokenizer, definition


def compile_merges(model: dict) -> TokenAutomaton:
    """Build the automaton from the ``model`` section of a tokenizer file."""
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"]
    symbols = {token_id: token for token, token_id in vocab.items() if len(token) == 1}
    if suffix:
        symbols |= {
            vocab[symbol + suffix]: symbol + _WORD_END for symbol in symbols.values()
        }
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    return TokenAutomaton(symbols, merges)


class _ChunkEncoder:
    def __init__(self, tokenizer: JsonTokenizer, definition: dict):
        self._automaton = compile_merges(definition["model"])
        self._word_end = _WORD_END if definition["model"]["end_of_word_suffix"] else ""
        self._tokenizer = tokenizer
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")

    def __call__(self, chunk: str) -> list[int]:
        ids = []
        for segment in self._around_added.split(chunk):
            if segment in self._added:
                ids.append(self._added[segment])
            elif segment:
                for word in self._tokenizer.words(segment):
                    ids += self._automaton.encode(word + self._word_end)
        return ids


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the code points used in byte-level tokens to byte values. Printable bytes represent
    themselves and are omitted; all other bytes are assigned code points starting at 256.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate(sorted(set(range(256)) - printable), start=256))


class _Decoder:
    def __init__(self, tokenizer: JsonTokenizer, definition: dict):
        decoder_type = (definition["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        self._spells_bytes = decoder_type == "ByteLevel"
        tokens = [None] * (tokenizer.size + 1)
        char_to_byte = _build_char_to_byte_map()
        for text, token in definition["model"]["vocab"].items():
            token_bytes = (
                text.translate(char_to_byte).encode("latin-1")
                if decoder_type
                else text.encode()
            )
            tokens[token] = token_bytes
        for token in definition["added_tokens"]:
            tokens[token["id"]] = token["content"].encode()
        self._labels = pa.array(tokens, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        tokens = self._labels.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(get_value_lengths(id_lists))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._spells_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, ids)`` per row, matching the tokenizers library's ids for the full text.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or
    empty text yields no ids. Rows are encoded independently, without a shuffle, so null and
    duplicate document ids are preserved. Other columns are ignored. Empty input gives empty output.
    """
    tokenizer, definition = _load(tokenizer_file)
    encoder = TextEncoder(tokenizer, _ChunkEncoder(tokenizer, definition))
    encode_udf = make_batched_udf(documents.sparkSession, encoder, "array<int>")
    return documents.select("doc_id", encode_udf(sanitize_text()).alias("ids"))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, decoded)``, matching the tokenizers library.

    Special tokens are kept. Null and unknown ids are skipped; a null list gives an empty string.
    """
    decode_udf = make_batched_udf(
        encoded.sparkSession, _Decoder(*_load(tokenizer_file)), "string"
    )
    return encoded.select("doc_id", decode_udf("ids").alias("decoded"))


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, ids, decoded)``, combining :func:`encode` and :func:`decode` in one UDF."""
    tokenizer, definition = _load(tokenizer_file)
    encoder = TextEncoder(tokenizer, _ChunkEncoder(tokenizer, definition))
    decoder = _Decoder(tokenizer, definition)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return_type = "struct<ids: array<int>, decoded: string>"
    round_trip_udf = make_batched_udf(
        documents.sparkSession, encode_and_decode, return_type
    )
    return documents.select(
        "doc_id", round_trip_udf(sanitize_text()).alias("both")
    ).select("doc_id", "both.*")
