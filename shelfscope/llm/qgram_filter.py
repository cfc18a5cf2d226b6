"""Approximate search for passages in a batch of texts, after Rasmussen, Stoye and Myers (2006).

By the q-gram lemma, a passage of ``m`` characters and a substring within edit distance ``k`` of it
share at least ``m - q + 1 - k * q`` q-grams, and these lie on ``k + 1`` adjacent diagonals.
Counting shared q-grams in overlapping bands of diagonals therefore gives no false negatives, and
only bands that reach the threshold need an alignment. A passage may start anywhere in its item, so
the count uses a sliding window along each band.

A key, ``band << 32 | offset``, encodes an offset into the concatenated items, together with the
diagonals of that band and the next.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfscope.llm.batches import (
    lengths_to_offsets,
    rolling_hashes,
    run_starts,
    expand_ranges,
)

MAX_HITS = 1 << 21
ALIGNMENTS_PER_BATCH = 1 << 12
_SPACE, _GAP = ord(" "), 0
_OFFSET_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MatchTolerance:
    """Contamination thresholds: a passage must match within ``error_rate`` edits per character.

    A passage is any ``passage_length`` consecutive characters of an item, or the whole item if it
    is shorter. Items under ``min_length`` are ignored because they could match by chance.
    """

    passage_length: int = 100
    error_rate: float = 0.1
    min_length: int = 32
    q: int = 8

    def __post_init__(self):
        lengths = np.arange(self.min_length, self.passage_length + 1)
        if (
            self.q < 2
            or self.error_rate < 0
            or min(self.shared_qgrams(lengths), default=0) < 1
        ):
            raise ValueError(
                "a match of these lengths and this error rate need share no q-gram"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(np.round(self.error_rate * lengths, 9)).astype(np.int64)

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share for each passage length."""
        return lengths - self.q + 1 - self.q * self.edits(lengths)


def _iter_alignment_batches(count: int) -> Iterator[slice]:
    return (
        slice(i, i + ALIGNMENTS_PER_BATCH)
        for i in range(0, count, ALIGNMENTS_PER_BATCH)
    )


class PassageIndex:
    """An inverted index of item q-grams, each stored once for all passages that contain it."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self._q = tolerance.q
        self._longest = tolerance.passage_length
        max_edits = int(tolerance.edits(np.array(self._longest)))
        self._band = max_edits + 1
        self._width = 2 * self._band
        self._margin = self._longest + self._width
        # Passages in a group this size overlap too much to match different texts in the same bands.
        self._group_size = self._longest // 2 - max_edits
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._is_alphanumeric = np.char.isalnum(characters)

        symbols, bounds = self._normalized(items)
        starts = bounds[:-1]
        stops = bounds[1:] - self._width
        starts = starts + (symbols[starts] == _SPACE)
        stops = stops - (symbols[stops - 1] == _SPACE)
        self._symbols, self._lengths = symbols, np.minimum(
            stops - starts, self._longest
        )
        self._first_starts, self._last_starts = starts, stops - self._lengths
        self._items = np.searchsorted(
            bounds[1:], np.arange(bounds[-1]), "right"
        ).astype(np.int32)
        self._budgets = tolerance.edits(self._lengths)
        self._needed = tolerance.shared_qgrams(self._lengths)

        # Q-grams are compared by hash slot only. Collisions can inflate a count but never lower it.
        counts = np.where(
            self._lengths >= tolerance.min_length, stops - starts - self._q + 1, 0
        )
        self._slot_bits = min(int(counts.sum()).bit_length() + 5, 24)
        offsets = expand_ranges(starts, counts)
        slots = self._slots(symbols)[offsets]
        self._hit_offsets = offsets[np.argsort(slots)]
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_used = slot_sizes > 0
        self._slot_bounds = lengths_to_offsets(slot_sizes).astype(np.int32)

    def _normalized(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the case-folded code points of the texts and the start offset of each text.

        Each run of non-alphanumeric characters collapses to one space. Every text is followed by
        enough padding to prevent alignments from crossing into the next.
        """
        folded = [text.casefold() + " " * self._width for text in texts]
        bounds = lengths_to_offsets([len(text) for text in folded]) + self._margin
        margin = " " * self._margin
        code_points = np.frombuffer(
            "".join([margin, *folded, margin]).encode("utf-32-le"), "<u4"
        )
        is_alnum = self._is_alphanumeric.take(code_points)
        symbols = np.where(is_alnum, code_points, np.uint32(_SPACE))
        gaps = (bounds[1:, None] - 1 - np.arange(self._width)).ravel()
        symbols[: self._margin] = symbols[-self._margin :] = symbols[gaps] = _GAP
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= is_alnum[:-1]
        return symbols[keep_mask], bounds - np.searchsorted(
            np.flatnonzero(~keep_mask), bounds
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        return rolling_hashes(symbols, self._q) >> np.uint32(32 - self._slot_bits)

    def _hits(self, places: np.ndarray, slots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted batches of q-gram hit keys. Each match is fully contained in some batch."""
        slot_starts = self._slot_bounds[slots]
        counts = self._slot_bounds[slots + 1] - slot_starts
        if counts.sum() > MAX_HITS and len(places) > 4 * self._margin:
            middle = len(places) // 2
            for half in (slice(middle + self._margin), slice(middle, None)):
                yield from self._hits(places[half], slots[half])
            return
        offsets = self._hit_offsets[expand_ranges(slot_starts, counts)]
        keys = (np.repeat(places, counts) - offsets) // self._band << 32 | offsets
        # A band pairs with both neighbours: one pair starts at an even band, one at an odd band.
        for parity in (0, 1 << 32):
            paired = np.sort(keys - ((keys ^ parity) & (1 << 32)))
            yield paired[run_starts(paired)]

    def _candidates(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last key of each run of passages that meet the q-gram threshold."""
        items = self._items[hits & _OFFSET_MASK]
        last_hit_idx = np.arange(len(hits)) + self._needed[items] - 1
        starts = hits.take(last_hit_idx, mode="clip") + self._q - self._lengths[items]
        is_candidate = (last_hit_idx < len(hits)) & (starts <= hits)
        hits = hits[is_candidate]
        items = items[is_candidate]
        starts = starts[is_candidate]
        bands = hits & ~_OFFSET_MASK
        starts = np.maximum(starts, bands | self._first_starts[items])
        ends = np.minimum(hits, bands | self._last_starts[items])
        starts, ends = starts[starts <= ends], ends[starts <= ends]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1] + 1
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]

    def _groups(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group adjacent candidates and yield batches of the groups' first keys and sizes."""
        starts, ends = self._candidates(hits)
        counts = (ends - starts) // self._group_size + 1
        keys = np.repeat(starts, counts) + self._group_size * expand_ranges(
            0 * counts, counts
        )
        sizes = np.minimum(np.repeat(ends, counts) - keys + 1, self._group_size)
        for batch in _iter_alignment_batches(len(keys)):
            yield keys[batch], sizes[batch]

    def _align(
        self, symbols: np.ndarray, keys: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Align ``lengths`` characters starting at each key to a substring of ``symbols``.

        Return the minimum edit distances and the substrings' end offsets. The alignment is banded:
        only the key's diagonals are computed.
        """
        offsets, width = keys & _OFFSET_MASK, self._width
        starts = offsets + (keys >> 32) * self._band
        gap_costs = np.arange(width, dtype=np.int16)[:, None]
        last_row = np.zeros((width, len(keys)), np.int16)
        for batch in _iter_alignment_batches(len(keys)):
            pattern = sliding_window_view(self._symbols, self._longest)[
                offsets[batch]
            ].T.copy()
            text = sliding_window_view(symbols, self._margin)[starts[batch]].T.copy()
            costs = np.zeros_like(last_row[:, batch])
            for row in range(lengths[batch].max()):
                row_costs = costs + (text[row : row + width] != pattern[row])
                np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
                costs = np.minimum.accumulate(row_costs - gap_costs) + gap_costs
                finished = np.flatnonzero(lengths[batch] == row + 1)
                last_row[:, batch.start + finished] = costs[:, finished]
        return np.stack(
            [last_row.min(axis=0), starts + last_row.argmin(axis=0) + lengths]
        )

    def _closest(
        self, symbols: np.ndarray, keys: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the item indices, edit distances and end offsets of candidate passages.

        The result includes the best passage of every matching group. The edit distance of the
        substring shared by a whole group is a lower bound for its passages, so a group needs no
        more alignments if that bound exceeds the edit budget or its first passage attains the bound.
        """
        items = self._items[keys & _OFFSET_MASK]
        min_edits, _ = self._align(
            symbols, keys + sizes - 1, self._lengths[items] - sizes + 1
        )
        valid = min_edits <= self._budgets[items]
        keys = keys[valid]
        sizes = sizes[valid]
        items = items[valid]
        min_edits = min_edits[valid]
        edits, ends = self._align(symbols, keys, self._lengths[items])
        n_extra = np.where(edits > min_edits, sizes - 1, 0)
        extra_items = np.repeat(items, n_extra)
        aligned = self._align(
            symbols, expand_ranges(keys + 1, n_extra), self._lengths[extra_items]
        )
        return np.hstack([[items, edits, ends], [extra_items, *aligned]])

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return ``(text index, item index, edit distance)`` rows for passages found in the texts.
        The best match for each text and item pair is always included."""
        symbols, bounds = self._normalized(texts)
        slots = self._slots(symbols)
        positions = bounds[0] + np.flatnonzero(
            self._is_used.take(slots[bounds[0] : bounds[-1]])
        )
        results = [np.empty((0, 3), np.int64)]
        for hits in self._hits(positions, slots[positions]):
            for keys, sizes in self._groups(hits):
                items, edits, ends = self._closest(symbols, keys, sizes)
                max_edits = self._budgets[items]
                text_idx = np.searchsorted(bounds, ends - max_edits) - 1
                rows = np.column_stack([text_idx, items, edits])[edits <= max_edits]
                results.append(np.unique(rows, axis=0))
        return np.concatenate(results)
