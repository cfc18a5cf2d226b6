"""Load tokenizer files and split text into chunks that can be encoded independently.

A *chunk* is a word with its leading whitespace, or the punctuation after a word. Tokens never span
chunk boundaries, so encoding a text is equivalent to concatenating the tokens of its chunks. Chunks
repeat often, so each worker caches their encodings. Tokenizer files are read on the driver and
shipped to the tasks.
"""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from shelfscope.llm.batches import from_byte_buffer, to_byte_buffer

ID_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 12 << 20

_SPACE, _LINE_FEED = b" \n"
_INTERNAL_BOUNDARY_PATTERN = re.compile(r"\S[ \n]")
_PROBE_TEXT = "It's  a\ttest,\n\n of 12 ﬁne Étés  \r\n\U0001f9ea\n\U0001f9ea "

# Latin letters, none of which affects adjacent characters during normalization.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Protobuf field that disables add_dummy_prefix when appended to a SentencePiece model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _cut_table(token_strings: list[str]) -> np.ndarray:
    """Build a per-byte lookup table of chunk boundary types: 2 for whitespace to split before,
    1 for punctuation that never follows a letter in ``token_strings``, and 0 otherwise.
    """
    after_letters = set(re.findall(r"(?<=[^\W\d_])[!-~]", "\n".join(token_strings)))
    table = np.zeros(256, np.uint8)
    table[[ord(char) for char in set(string.punctuation) - after_letters]] = 1
    table[[_SPACE, _LINE_FEED]] = 2
    return table


def _split_into_chunks(texts: pa.Array, boundary_table: np.ndarray) -> pa.ListArray:
    """Split before whitespace following a visible character, and punctuation following a letter."""
    data, offsets = to_byte_buffer(texts)
    byte_types = boundary_table.take(data)
    splits = np.flatnonzero(byte_types[1:] > 0) + 1
    prev, prev2 = data[splits - 1], data[splits - 2]
    visible = (prev > _SPACE) & ((prev < 0x80) | ~np.isin(prev2, _WIDE_SPACE_BYTES))
    lower = prev | 0x20
    # 0xC3 is the lead byte of Latin-1 accented letters and the multiplication and division signs.
    letter = ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (prev2 == 0xC3) & (lower != 0xB7)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[splits[np.where(byte_types[splits] == 2, visible, letter)]] = is_start[
        offsets
    ] = True
    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), from_byte_buffer(data, starts)
    )


class PieceTokenizer:
    """A SentencePiece ``.model`` tokenizer with byte fallback and no text normalization."""

    def __init__(self, model: bytes):
        self._original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bare = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_DUMMY_PREFIX
        )
        self._prefix = " " if self._original.normalize("a") != "a" else ""
        self.size: int = self._original.vocab_size()
        self._cut_table = _cut_table(self.strings())

    def strings(self) -> list[str]:
        """Return the text of each token in the vocabulary."""
        return [
            self._bare.id_to_piece(token).replace("▁", " ")
            for token in range(self.size)
        ]

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks, adding the model's dummy prefix to the first chunk."""
        spaced = pc.replace_substring(texts.cast(pa.string()), "▁", " ")
        prefixes = pc.if_else(pc.equal(spaced, ""), "", self._prefix)
        return _split_into_chunks(
            pc.binary_join_element_wise(prefixes, spaced, ""), self._cut_table
        )

    def encode_chunk(self, chunk: str) -> list[int]:
        """Encode a single chunk into token IDs."""
        return self._bare.encode(chunk)

    def encode_text(self, text: str) -> list[int]:
        """Encode a full text into token IDs."""
        return self._original.encode(text)


class JsonTokenizer:
    """A Hugging Face byte-level BPE ``.json`` tokenizer, with truncation and padding disabled."""

    def __init__(self, definition: bytes):
        self.library = tokenizers.Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.size: int = max(self.library.get_vocab().values()) + 1
        self._cut_table = _cut_table(self.strings())

        # Find the byte-level encoding of a leading space and of letters that don't split a word.
        probes = {
            letter: self._library_words(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        letter_map = {
            letter: words[0][1:-1]
            for letter, words in probes.items()
            if len(words) == 1
        }
        self._spelling = str.maketrans(
            letter_map | {" ": self._library_words(" a")[0][:-1]}
        )
        added = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        exclude_added = "".join(
            f"(?!.*{token})" for token in added if token.strip().isalpha()
        )
        self._plain_word = re.compile(f"{exclude_added} ?[{''.join(letter_map)}]+")

    def _library_words(self, text: str) -> list[str]:
        normalizer = self.library.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def words(self, text: str) -> list[str]:
        """Return the normalized byte-level pre-tokens of a text that contains no added tokens."""
        if self._plain_word.fullmatch(text):
            return [text.translate(self._spelling)]
        return self._library_words(text)

    def definition(self) -> dict:
        """Return the tokenizer definition in the current ``tokenizers`` format."""
        return json.loads(self.library.to_str())

    def strings(self) -> list[str]:
        """Return the text of each token. Tokens with an end-of-word suffix represent a chunk."""
        suffix = self.library.model.end_of_word_suffix
        decoder = tokenizers.decoders.ByteLevel()
        return [
            (
                " " + decoder.decode([token.removesuffix(suffix)])
                if suffix and token.endswith(suffix)
                else decoder.decode([token])
            )
            for token in sorted(self.library.get_vocab())
        ]

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks."""
        return _split_into_chunks(texts, self._cut_table)

    def encode_chunk(self, chunk: str) -> list[int]:
        """Encode a single chunk into token IDs."""
        if self._plain_word.fullmatch(chunk):
            word = chunk.translate(self._spelling)
            return [token.id for token in self.library.model.tokenize(word)]
        return self.encode_text(chunk)

    def encode_text(self, text: str) -> list[int]:
        """Encode a full text into token IDs."""
        return self.library.encode(text, add_special_tokens=False).ids


def load_tokenizer(path: str) -> PieceTokenizer | JsonTokenizer:
    """Load a ``.model`` or ``.json`` tokenizer.

    Raises ValueError if the file type is unsupported or chunks cannot be encoded independently.
    """
    tokenizer_cls = {".model": PieceTokenizer, ".json": JsonTokenizer}.get(
        Path(path).suffix
    )
    if tokenizer_cls is None:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    tokenizer = tokenizer_cls(Path(path).read_bytes())
    chunks = tokenizer.chunks(pa.array([_PROBE_TEXT]))[0].as_py()
    chunked_ids = [token for chunk in chunks for token in tokenizer.encode_chunk(chunk)]
    spans_boundary = any(map(_INTERNAL_BOUNDARY_PATTERN.search, tokenizer.strings()))
    if spans_boundary or chunked_ids != tokenizer.encode_text(_PROBE_TEXT):
        raise ValueError(f"{path} does not encode the words of a text independently")
    return tokenizer


class BatchMemoizer:
    """Applies a function to an array of strings, caching the result for each distinct string.

    When the cached keys exceed ``capacity`` bytes, the newer half is evicted, because frequent
    strings tend to be cached first.
    """

    def __init__(
        self, func: Callable, return_type: pa.DataType, capacity: int = MAX_CACHE_BYTES
    ):
        self._function, self._capacity = func, capacity
        self._known = pa.array([], pa.string())
        self._results = pa.array([], return_type)

    def __call__(self, strings: pa.Array) -> pa.Array:
        while len(self._known) and self._known.nbytes > self._capacity:
            older_half = slice(len(self._known) // 2)
            self._known, self._results = (
                self._known[older_half],
                self._results[older_half],
            )
        encoded = strings.dictionary_encode()
        # Build the hash table on the batch and scan the cache, which keeps the table small.
        batch_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        results = pa.array(
            map(self._function, misses.to_numpy(False)), self._results.type
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, results])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])


class TextEncoder:
    """Encodes a batch of texts into lists of token IDs using a per-chunk encoding function."""

    def __init__(
        self, tokenizer: PieceTokenizer | JsonTokenizer, encode_chunk: Callable
    ):
        self._tokenizer = tokenizer
        self._ids_of = BatchMemoizer(encode_chunk, ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._tokenizer.chunks(texts)
        ids = self._ids_of(chunks.values)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)
