"""Batch extraction of language-independent features that measure how prose-like a full text is."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.batches import to_byte_buffer, get_value_lengths

BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(0x80, 0x100)),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
}
FEATURES = (
    *BYTE_CLASSES,
    "symbol_share",
    "words",
    "word_length",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "short_word_share",
    "lines",
    "line_length",
    "distinct_line_share",
    "top_line_share",
    "doubled_line_share",
    "short_line_share",
)
SHORT_WORD_BYTES = 3
SHORT_LINE_BYTES = 30


def _byte_shares(texts: pa.Array) -> np.ndarray:
    n_classes = len(BYTE_CLASSES) + 1
    class_map = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        class_map[list(class_bytes)] = class_id
    data, bounds = to_byte_buffer(texts)
    counts = [
        np.bincount(text, minlength=n_classes)
        for text in np.split(class_map[data], bounds[1:-1])
    ]
    return np.array(counts) / np.maximum(np.diff(bounds), 1)[:, None]


def _unit_features(units: pa.ListArray, max_short_bytes: int) -> np.ndarray:
    """Compute count, length and repetition features for each text's non-empty words or lines."""
    n_texts, values = len(units), units.flatten()
    non_empty = get_value_lengths(values) > 0
    lengths = get_value_lengths(values)[non_empty]
    text_idx = np.repeat(np.arange(n_texts), get_value_lengths(units))[non_empty]
    keys = text_idx << 32 | values.dictionary_encode().indices.to_numpy()[non_empty]
    distinct_keys, frequencies = np.unique(keys, return_counts=True)
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequency, distinct_keys >> 32, frequencies)
    totals = [
        np.bincount(text_idx, lengths, n_texts),
        np.bincount(distinct_keys >> 32, minlength=n_texts),
        max_frequency,
        np.bincount(text_idx[1:][keys[1:] == keys[:-1]], minlength=n_texts),
        np.bincount(text_idx[lengths <= max_short_bytes], minlength=n_texts),
    ]
    n_units = np.bincount(text_idx, minlength=n_texts)
    return np.column_stack(
        [n_units, *(total / np.maximum(n_units, 1) for total in totals)]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All features are 0 for an empty text."""
    return np.column_stack(
        [
            _byte_shares(texts),
            _unit_features(pc.ascii_split_whitespace(texts), SHORT_WORD_BYTES),
            _unit_features(pc.split_pattern(texts, "\n"), SHORT_LINE_BYTES),
        ]
    )
