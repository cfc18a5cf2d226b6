"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Construction starts from a single state with a self-loop for each base symbol. Each merge
``u v -> w`` is then applied in priority order:

1. every state with a ``u`` transition gains a ``w`` transition to the state reached by ``u v``;
2. the ``u`` transitions are redirected to a copy of their target that has no ``v`` transition. If
   ``u`` equals ``v``, the copy also omits ``w``, because the leftmost merge takes precedence.

A dense transition table would have billions of entries. Two properties allow a compact one. First,
all transitions with the same label share a target state. Second, a state with no ``v`` transition
never gains transitions for later tokens that begin with ``v``, and labels can be indexed so that
those tokens form a contiguous range. The table therefore stores only one target per label and the
excluded label ranges of each state.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

Merge = tuple[int, int, int]
_NONE = -1


def _label_ranges(symbols: Sequence[int], merges: Sequence[Merge]) -> tuple[dict, list]:
    """Assign an index to each token and compute the index range that each merge excludes.

    Each token is followed by the merged tokens that extend it on the right, latest merge first.
    """
    subtree_sizes = defaultdict(lambda: 1)
    range_sizes = []
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        range_sizes.append(subtree_sizes[right])
    indices, ends, offset = {}, {}, 0
    for symbol in symbols:
        indices[symbol], offset = offset, offset + subtree_sizes[symbol]
        ends[symbol] = offset
    for left, _, merged in merges:
        ends[merged] = ends[left]
        indices[merged] = ends[left] = ends[left] - subtree_sizes[merged]
    starts = [indices[right] for _, right, _ in merges]
    return indices, [
        (start, start + size) for start, size in zip(starts, reversed(range_sizes))
    ]


def _union_range(bounds: array, start: int, stop: int) -> array:
    """Return the sorted bounds of disjoint ranges after merging in ``[start, stop)``."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, stop)
    new_bounds = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]


class TokenAutomaton:
    """A DFA built from ``merges``, given as ``(left, right, merged)`` ids in priority order.

    ``symbols`` maps base token ids to their text. Raises ValueError unless each merge combines
    known tokens into a new one, which holds for all trained merge lists.
    """

    def __init__(self, symbols: Mapping[int, str], merges: Sequence[Merge]):
        token_texts = dict(symbols)
        for left, right, merged in merges:
            if (
                left not in token_texts
                or right not in token_texts
                or merged in token_texts
            ):
                raise ValueError(
                    f"the merge into token {merged} is repeated or out of order"
                )
            token_texts[merged] = token_texts[left] + token_texts[right]
        indices, excluded_ranges = _label_ranges(list(symbols), merges)

        # A state is represented by the bounds of the label ranges it has no transitions for.
        self._start = array("i")
        targets = dict.fromkeys(symbols, self._start)
        for (left, right, merged), excluded_range in zip(merges, excluded_ranges):
            if left in targets and right in targets:
                if bisect_right(targets[left], indices[right]) % 2 == 0:
                    targets[merged] = targets[right]
                    targets[left] = _union_range(targets[left], *excluded_range)

        self._longest = {}
        fallbacks = {}
        for label in sorted(targets, key=lambda label: len(token_texts[label])):
            text, prefix_label = token_texts[label], _NONE
            for length in range(1, len(text)):
                prefix_label = self._longest.setdefault(text[:length], prefix_label)
            fallbacks[label], self._longest[text] = prefix_label, label
        self._arcs = {
            label: (indices[label], target, len(token_texts[label]), fallbacks[label])
            for label, target in targets.items()
        }

    def accepts(self, labels: Sequence[int]) -> bool:
        """Return whether ``labels`` is the BPE tokenization of the string it decodes to."""
        state = self._start
        for label in labels:
            if label not in self._arcs or bisect_right(state, self._arcs[label][0]) % 2:
                return False
            state = self._arcs[label][1]
        return True

    def _longest_label(self, word: str, start: int) -> int:
        label, longest_by_prefix = _NONE, self._longest
        for stop in range(start + 1, len(word) + 1):
            if (prefix_label := longest_by_prefix.get(word[start:stop])) is None:
                break
            label = prefix_label
        return label

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique accepting path for ``word``, in linear time.

        Tries the longest token first and backtracks on failure. Only one path reaches any position
        in the word, so a dead-end position is never revisited.
        """
        transitions = self._arcs
        path = []
        dead_ends = set()
        state = self._start
        pos = 0
        label = self._longest_label(word, 0)
        while pos < len(word):
            if label != _NONE:
                label_index, target, length, fallback = transitions[label]
                if bisect_right(state, label_index) % 2 or pos + length in dead_ends:
                    label = fallback
                else:
                    path.append(label)
                    state, pos = target, pos + length
                    label = self._longest_label(word, pos)
            elif path:
                dead_ends.add(pos)
                _, _, length, label = transitions[path.pop()]
                state = transitions[path[-1]][1] if path else self._start
                pos = pos - length
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path
