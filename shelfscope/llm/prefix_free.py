"""Prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019), to a fixed depth.

A *trigger* is a short window whose rolling hash is below a threshold, and a *phrase* ends with a
trigger. Every suffix of the corpus is then a suffix of a phrase, followed by a suffix of the parse.
Phrase suffixes are prefix-free, so corpus suffixes can be sorted by the suffix array of the
dictionary, with ties broken by the suffix array of the parse.

Only the first ``length`` bytes of each suffix, called its *string*, are compared. A position in the
parse therefore needs only its *context* (its phrase and the next few bytes), and duplicate contexts
are sorted only once. A string's *closing window* is its first trigger or, if it has none, its
minimum-hash window. This depends only on the string, so partitioning by closing window co-locates
equal strings.

A context is stored as a row of bytes with the closing window in the middle. A string's *lead* is
the number of bytes before that window. The last two bytes of the row hold the maximum (``far``) and
minimum (``near``) lead of its strings. Bytes outside these strings are zero.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfscope.llm.batches import (
    lengths_to_offsets,
    rolling_hashes,
    run_starts,
    expand_ranges,
)

TRIGGER_BYTES = 14
TRIGGER_ONE_IN = 32
STRETCH_BYTES = 1 << 16
_ROWS_PER_BATCH = 1 << 13


def leads(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum and minimum lead of each context's strings."""
    return contexts[:, -2].astype(np.int64), contexts[:, -1].astype(np.int64)


def _rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte rows and return the first index of each distinct row and each row's dense rank."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]


class Parser:
    """Parses texts into contexts and sorts their strings of ``length`` bytes."""

    def __init__(self, length: int):
        if not 2 <= length <= 200:
            raise ValueError("the length of repeats must be from 2 to 200 bytes")
        self.length = length
        self._window = min(TRIGGER_BYTES, length // 2)
        self.reach = length - self._window
        self.width = -(-(self.reach + length + 2) // 8) * 8
        columns = np.arange(self.width)
        lead = np.arange(self.reach + 1)
        start_mask = columns >= self.reach - lead[:, None, None]
        self._masks = start_mask & (columns < self.reach - lead[:, None] + length)
        self._weights = np.random.default_rng(0).integers(
            1 << 64, size=self.width // 8, dtype="u8"
        )

    def _closing_windows(self, data: np.ndarray) -> np.ndarray:
        """Return the offset of each string's first trigger, or else of its minimum-hash window."""
        hashes = rolling_hashes(data, self._window)
        hashes = np.maximum(hashes, np.uint32((1 << 32) // TRIGGER_ONE_IN))
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima & ((1 << 31) - 1)

    def covered(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Return each context's byte mask for the strings with leads from ``far`` to ``near``."""
        return self._masks[far, near]

    def _limited(
        self, contexts: np.ndarray, far: np.ndarray, near: np.ndarray
    ) -> np.ndarray:
        masked = self.covered(far, near).view(np.uint8)
        masked *= contexts
        masked[:, -2], masked[:, -1] = far, near
        return masked

    def parse(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Parse the texts delimited by ``bounds`` into contexts that cover each string once.

        For each chunk, yield the contexts, their text indices and the offsets of their closing
        windows within those texts.
        """
        for start in range(0, len(data) - self.length + 1, STRETCH_BYTES):
            chunk = data[start : start + STRETCH_BYTES + self.length - 1]
            rows = sliding_window_view(
                np.pad(chunk, (self.reach, self.width)), self.width
            )
            closing_offsets = self._closing_windows(chunk)
            first_idx = run_starts(closing_offsets)
            pos = start + closing_offsets[first_idx]
            text_idx = np.searchsorted(bounds, pos, "right") - 1
            last_pos = start + np.append(first_idx[1:], len(closing_offsets)) - 1
            far = pos - np.maximum(start + first_idx, bounds[text_idx])
            near = pos - np.minimum(last_pos, bounds[text_idx + 1] - self.length)
            pos, text_idx, far, near = np.stack([pos, text_idx, far, near])[
                :, far >= near
            ]
            yield self._limited(rows[pos - start], far, near), text_idx, pos - bounds[
                text_idx
            ]

    def split(self, contexts: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Split contexts into lead buckets of width ``cell``. Return source indices and parts."""
        far, near = leads(contexts)
        counts = far // cell - near // cell + 1
        sources = np.repeat(np.arange(len(contexts)), counts)
        lower = expand_ranges(near // cell, counts) * cell
        far = np.minimum(far[sources], lower + cell - 1)
        near = np.maximum(near[sources], lower)
        return sources, self._limited(contexts[sources], far, near)

    def hashes(self, contexts: np.ndarray) -> np.ndarray:
        """Return a non-negative hash of each context."""
        words = contexts.view("<u8")
        shifted = words >> np.uint64(29)
        mixed = np.bitwise_xor(shifted, words, out=shifted) @ (
            self._weights | np.uint64(1)
        )
        return ((mixed ^ mixed >> np.uint64(32)) >> np.uint64(1)).view(np.int64)

    def keys(self, contexts: np.ndarray, cell: int) -> np.ndarray:
        """For contexts :meth:`split` by ``cell``, hash the bytes shared by all strings in a bucket.
        Equal strings have equal keys, and narrower buckets hash more bytes."""
        if len(contexts) > _ROWS_PER_BATCH:
            return np.concatenate(
                [self.keys(half, cell) for half in np.array_split(contexts, 2)]
            )
        lower = leads(contexts)[1] // cell * cell
        upper = np.minimum(lower + cell - 1, self.reach)
        return self.hashes(self._limited(contexts, lower, upper))

    def _dictionary_ranks(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverse suffix array of the distinct phrases and each context's offset in it.
        The rank of a string's phrase suffix is stored at that offset plus the string's lead.
        """
        unique_idx, phrase_ids = _rank_rows(contexts[:, [*range(self.length), -2]])
        phrases = np.pad(
            contexts[unique_idx, : self.length], ((0, 0), (0, self.reach + 1))
        )
        counts = leads(contexts)[0][unique_idx] + 1
        phrase = np.repeat(np.arange(len(counts)), counts)
        lead = expand_ranges(0 * counts, counts)
        suffixes = sliding_window_view(phrases, self.length + 1, axis=1)[
            phrase, self.reach - lead
        ]
        suffixes[:, -1] = lead
        return _rank_rows(suffixes)[1], lengths_to_offsets(counts)[phrase_ids]

    def corpus_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all strings in suffix order.

        Return their context indices, their leads and the start of each run of equal strings.
        """
        suffix_ranks, phrase_starts = self._dictionary_ranks(contexts)
        continuations = contexts[:, self.reach : self.reach + self.length]
        parse_ranks = _rank_rows(continuations)[1]

        far, near = leads(contexts)
        context_idx = np.repeat(np.arange(len(contexts)), far - near + 1)
        lead = expand_ranges(near, far - near + 1)
        ranks = suffix_ranks[phrase_starts[context_idx] + lead]
        order = np.argsort(ranks << 32 | parse_ranks[context_idx])
        context_idx = context_idx[order]
        lead = lead[order]
        ranks = ranks[order]

        tied = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
        mismatches = (
            continuations[context_idx[tied]] != continuations[context_idx[tied - 1]]
        )
        common_prefix_len = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.length
        )
        is_run_start = np.ones(len(order), bool)
        is_run_start[tied] = lead[tied] + common_prefix_len < self.length
        return context_idx, lead, np.flatnonzero(is_run_start)
