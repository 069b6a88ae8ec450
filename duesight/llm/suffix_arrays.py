"""A word-level suffix array over one shard of documents, with vectorized search for query suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from duesight.llm.tokens import Tokens, lengths_to_offsets, run_start_mask

ABSENT = -1


class SuffixRanges(NamedTuple):
    """The suffix array range ``low:high`` that matches the first ``depth`` words of each query suffix."""

    depth: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix
    sorting", 2007). The first pass compares as many symbols as fit in 63 bits.
    """
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | np.roll(symbols, -offset)
    order = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    active_indices = suffixes = np.arange(n)
    while len(active_indices):
        sort_indices = np.argsort(keys)
        order[active_indices] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(active_indices * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        active_indices = active_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """A suffix array over concatenated documents. Each ends in a unique sentinel, so no match spans documents."""

    def __init__(self, documents: Tokens):
        n_documents = len(documents.offsets) - 1
        self.vocabulary = documents.vocabulary
        self.symbols = np.insert(
            documents.ids,
            documents.offsets[1:],
            len(self.vocabulary) + np.arange(n_documents),
        )
        self.document_starts = documents.offsets[:-1] + np.arange(n_documents)
        self.order = sort_suffixes(self.symbols)

    def encode(self, queries: Tokens) -> np.ndarray:
        """Encode queries with this shard's vocabulary. ``ABSENT`` replaces unknown words and terminates each query."""
        id_mapping = (
            pc.index_in(queries.vocabulary, self.vocabulary)
            .fill_null(ABSENT)
            .to_numpy()
        )
        return np.insert(id_mapping[queries.ids], queries.offsets[1:], ABSENT)

    def search(self, queries: np.ndarray) -> Iterator[SuffixRanges]:
        """Yield each query suffix's range, narrowed one word at a time by binary search until no matches remain."""
        suffixes = np.arange(len(queries))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = queries[suffixes + depth]
            low = self._first_slot(low, high, depth, targets)
            high = self._first_slot(low, high, depth, targets + 1)
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield SuffixRanges(depth, suffixes, low, high)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start offsets of the suffixes in each range, concatenated in range order."""
        offsets = lengths_to_offsets(high - low)
        return self.order[
            np.repeat(low - offsets[:-1], high - low) + np.arange(offsets[-1])
        ]

    def _first_slot(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first index whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low
