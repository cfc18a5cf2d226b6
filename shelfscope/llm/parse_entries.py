"""Prefix-free parse entries with their occurrence positions, and their shuffle serialization."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard

from shelfscope.llm.batches import (
    lengths_to_offsets,
    run_starts,
    iter_batch_slices,
    expand_ranges,
)
from shelfscope.llm.prefix_free import Parser, leads

CONTEXTS_PER_SORT = 1 << 13


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Split an integer matrix into byte planes and compress it with Zstandard."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_numbers(packed: bytes, columns: int) -> np.ndarray:
    """Decompress an integer matrix serialized by :func:`pack_numbers`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * columns, -1
    )
    return np.ascontiguousarray(planes.T).view("<i8")


def _dedup_codes(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map each row to the first row index with the same hash, or its own index on a collision."""
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    codes = first_idx[inverse]
    duplicates = np.flatnonzero(codes != np.arange(len(rows)))
    collisions = duplicates[(rows[duplicates] != rows[codes[duplicates]]).any(axis=1)]
    codes[collisions] = collisions
    return codes


def _run_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of each run, repeated for every element in that run."""
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


@dataclass(frozen=True)
class Entries:
    """A batch of contexts, each with a document id and ``counts`` occurrences in ``places``.

    An occurrence is a ``(variant, offset)`` row, where the variant distinguishes texts that share
    an id. Removals are reported as *spans*: rows of ``(doc_id, variant, start, end)``.
    """

    contexts: np.ndarray
    doc_ids: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.contexts)

    @classmethod
    def joined(cls, parts: Iterable["Entries"]) -> "Entries":
        """Concatenate several batches of entries."""
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def take(self, indices: np.ndarray) -> "Entries":
        """Return the entries at the given indices."""
        counts = self.counts[indices]
        places = self.places[
            expand_ranges(lengths_to_offsets(self.counts)[indices], counts)
        ]
        return Entries(self.contexts[indices], self.doc_ids[indices], counts, places)

    def split(self, parser: Parser, cell: int) -> "Entries":
        """Split entries so that each context's leads fall in one bucket of width ``cell``."""
        sources, contexts = parser.split(self.contexts, cell)
        return replace(self.take(sources), contexts=contexts)

    def packs(
        self, parser: Parser, starts: np.ndarray
    ) -> Iterator[tuple[bytes, bytes, bytes]]:
        """Serialize the entries into compressed blocks split at ``starts``, dropping padding."""
        bounds = lengths_to_offsets(self.counts)
        for start, stop in zip(starts, [*starts[1:], len(self)]):
            contexts = self.contexts[start:stop]
            id_deltas, (far, near) = np.diff(
                self.doc_ids[start:stop], prepend=0
            ), leads(contexts)
            yield (
                zstandard.compress(contexts[parser.covered(far, near)].tobytes()),
                pack_numbers(
                    np.column_stack([id_deltas, self.counts[start:stop], far, near])
                ),
                pack_numbers(self.places[bounds[start] : bounds[stop]]),
            )

    @classmethod
    def unpacked(
        cls, parser: Parser, contexts: bytes, metadata: bytes, places: bytes
    ) -> "Entries":
        """Deserialize one block produced by :meth:`packs`."""
        id_deltas, counts, far, near = unpack_numbers(metadata, 4).T
        rows = np.zeros((len(counts), parser.width), np.uint8)
        rows[parser.covered(far, near)] = np.frombuffer(
            zstandard.decompress(contexts), np.uint8
        )
        rows[:, -2], rows[:, -1] = far, near
        return cls(rows, id_deltas.cumsum(), counts.copy(), unpack_numbers(places, 2))

    def _spans(self, far: np.ndarray, near: np.ndarray, length: int) -> np.ndarray:
        """Merge the overlapping strings from lead ``far`` to ``near`` into a span per occurrence."""
        doc_ids, far, near = (
            np.repeat(col, self.counts) for col in (self.doc_ids, far, near)
        )
        variants, offsets = self.places.T
        return np.column_stack(
            [doc_ids, variants, offsets - far, offsets - near + length]
        )

    def combined(self, parser: Parser) -> tuple["Entries", np.ndarray]:
        """Deduplicate contexts, keeping the lowest doc id. Return the entries and removed spans."""
        codes = _dedup_codes(self.contexts, parser.hashes(self.contexts))
        order = np.argsort(codes, kind="stable")
        doc_ids = self.doc_ids[order]
        is_first = doc_ids == _run_minima(doc_ids, run_starts(codes[order]))
        first_idx = order[is_first]
        duplicates = self.take(np.sort(order[~is_first]))

        starts = run_starts(codes[first_idx])
        counts = self.counts[first_idx]
        places = self.places[
            expand_ranges(lengths_to_offsets(self.counts)[first_idx], counts)
        ]
        unique_idx = first_idx[starts]
        totals = np.add.reduceat(counts, starts)
        distinct = Entries(
            self.contexts[unique_idx], self.doc_ids[unique_idx], totals, places
        )
        return distinct, duplicates._spans(*leads(duplicates.contexts), parser.length)

    def repeats(self, parser: Parser) -> Iterator[np.ndarray]:
        """Yield the spans of all strings that also start in an entry with a lower document id.

        Equal strings have equal keys, so suffixes are sorted for one batch of keys at a time.
        Keys that occur in only one document are skipped.
        """
        cell = parser.reach // 2 + 1
        chunks = iter_batch_slices(np.ones(len(self), np.int64), 8 * CONTEXTS_PER_SORT)
        splits = (
            (chunk.start, *parser.split(self.contexts[chunk], cell)) for chunk in chunks
        )
        keyed = [
            (start + sources, parser.keys(parts, cell))
            for start, sources, parts in splits
        ]
        sources, keys = map(np.concatenate, zip(*keyed))
        order = np.argsort(keys)
        sources, keys = sources[order], keys[order]
        starts = run_starts(keys)
        doc_ids = self.doc_ids[sources]
        is_multi_doc = np.maximum.reduceat(doc_ids, starts) > np.minimum.reduceat(
            doc_ids, starts
        )
        starts, sizes = (
            starts[is_multi_doc],
            np.diff(starts, append=len(keys))[is_multi_doc],
        )
        for batch in iter_batch_slices(sizes, CONTEXTS_PER_SORT):
            indices = np.unique(sources[expand_ranges(starts[batch], sizes[batch])])
            parts = self.take(indices).split(parser, cell)
            in_batch = np.isin(parser.keys(parts.contexts, cell), keys[starts[batch]])
            yield parts.take(np.flatnonzero(in_batch))._sorted_repeats(parser)

    def _sorted_repeats(self, parser: Parser) -> np.ndarray:
        context_idx, lead, starts = parser.corpus_order(self.contexts)
        is_duplicate = self.doc_ids[context_idx] > _run_minima(
            self.doc_ids[context_idx], starts
        )
        far = np.full(len(self), -1)
        near = np.full(len(self), parser.reach)
        np.maximum.at(far, context_idx[is_duplicate], lead[is_duplicate])
        np.minimum.at(near, context_idx[is_duplicate], lead[is_duplicate])
        matched_idx = np.flatnonzero(far >= 0)
        return self.take(matched_idx)._spans(
            far[matched_idx], near[matched_idx], parser.length
        )
