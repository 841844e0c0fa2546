"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an index of pair occurrences."""

import heapq
from dataclasses import dataclass

import numpy as np

_NONE = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. `merges[rank]` holds token ids (left, right, merged); `pairs` and `ranks` map pairs to ranks."""

    merges: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table. Each merge must follow those that produce its input tokens, as in a trained vocabulary."""
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(token, _NONE) >= rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        ):
            raise ValueError("a merge uses a token that a later merge makes")
        table = np.array(merges, np.int64).reshape(-1, 3)
        pair_keys = table[:, 0] << 32 | table[:, 1]
        ranks = np.argsort(pair_keys)
        return cls(
            table,
            np.append(pair_keys[ranks], np.iinfo(np.int64).max),
            np.append(ranks, _NONE),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], _NONE)


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to the non-empty words `symbols[offsets[i]:offsets[i + 1]]` and return (tokens, offsets)."""
    index = _PairIndex(symbols, offsets, table)
    while index.active:
        index.merge(heapq.heappop(index.active))
    token_positions = np.flatnonzero(index.symbols != _NONE)
    return index.symbols[token_positions], token_positions.searchsorted(offsets)


class _PairIndex:
    """Index from merge rank to pair start positions, over words stored as doubly linked lists of symbols.

    Each merge indexes the pairs it creates. Stale entries are removed lazily when their rank is processed, as are
    duplicate entries for a pair whose two tokens were produced by the same merge.
    Position -1 is an empty sentinel node before and after every word.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        self.table = table
        self.symbols = np.append(symbols, _NONE).astype(np.int32)
        self.next = np.arange(1, len(self.symbols) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.next[offsets[1:] - 1] = self.previous[offsets[:-1]] = _NONE
        self.positions: dict[int, list[bytes]] = {}
        self.active: list[int] = []
        self._list(np.arange(len(symbols), dtype=np.int32))

    def merge(self, rank: int) -> None:
        left, right, merged = self.table.merges[rank].tolist()
        starts = np.frombuffer(b"".join(self.positions.pop(rank)), np.int32)
        starts = starts[
            (self.symbols[starts] == left) & (self.symbols[self.next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self.next[starts]
        self.symbols[starts], self.symbols[right_positions] = merged, _NONE
        self.next[starts] = successors = self.next[right_positions]
        self.previous[successors] = starts
        self._list(np.concatenate([self.previous[starts], starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self.next[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list(self, starts: np.ndarray) -> None:
        starts = starts[starts != _NONE]
        ranks = self.table.rank(self.symbols[starts], self.symbols[self.next[starts]])
        order = ranks.argsort()
        ranks = ranks[order]
        packed = starts[order].tobytes()
        group_starts = np.flatnonzero(ranks != np.concatenate([[_NONE], ranks[:-1]]))
        byte_offsets = (group_starts * starts.itemsize).tolist()
        for rank, begin, end in zip(
            ranks[group_starts].tolist(), byte_offsets, [*byte_offsets[1:], len(packed)]
        ):
            if rank in self.positions:
                self.positions[rank].append(packed[begin:end])
            else:
                self.positions[rank] = [packed[begin:end]]
                heapq.heappush(self.active, rank)
