"""Locally consistent parsing by recompression (Jeż, 2015).

Rounds alternate between run compression, which replaces a run of one symbol with a new symbol, and
pair compression, which does the same for a left symbol followed by a right symbol. A symbol's name
is a hash of what it replaces and its side (left or right) is a hash of its name, so all tasks
assign the same names without a shared dictionary.

Identical passages get identical interior symbols; only their boundaries parse differently depending
on context. To distinguish the two, each symbol tracks its *support*: the range of words that
determined it. Wherever those words occur, the same symbol is produced at the same relative offset.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import combine_hashes

# A pair round merges about a quarter of adjacent pairs, so symbol length grows by this factor.
_GROWTH_FACTOR = 4 / 3
_INDEX_BITS = 40


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each spanning words ``start:end`` with support ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def find_window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol names and, for the window starting at each word, its anchor's index into them.

    The anchor is the longest symbol whose support lies within the window's ``width`` words. It
    depends only on those words, so identical windows are guaranteed the same anchor name.
    """
    candidates = Symbols(*map(np.concatenate, zip(*_interior_symbols(words, width))))
    # Break length ties by latest round, then by rightmost position.
    rank = (candidates.end - candidates.start).astype(np.int64) << _INDEX_BITS
    rank += len(words) + np.arange(len(rank))
    max_rank = _max_over_covering_ranges(
        np.maximum(candidates.high - width, 0), candidates.low + 1, rank, len(words)
    )
    # Fall back to the first word when no merged symbol's support fits in the window.
    anchors = np.where(
        max_rank > 0, max_rank & ((1 << _INDEX_BITS) - 1), np.arange(len(words))
    )
    return np.concatenate([words, candidates.name]), anchors


def _interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose support spans at most ``width`` words."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for round_num in range(2 * math.ceil(math.log(width + 1, _GROWTH_FACTOR))):
        symbols, new_idx = (
            _compress_pairs(symbols, round_num)
            if round_num % 2
            else _compress_runs(symbols, words)
        )
        merged = symbols.take(new_idx)
        yield merged.take((merged.high - merged.low <= width) & (merged.low >= 0))


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge runs of identical symbols, returning the sequence and the new symbols' indices."""
    first_idx, last_idx = _group_bounds(symbols.name[1:] == symbols.name[:-1])
    name = symbols.name[first_idx]
    start = symbols.start[first_idx]
    end = symbols.end[last_idx]
    new_idx = np.flatnonzero(last_idx > first_idx)
    name[new_idx] = combine_hashes(
        name[new_idx], last_idx[new_idx] - first_idx[new_idx]
    )

    # A run ends where the neighboring symbol differs. The neighbor's nearest word is usually enough
    # to establish that; otherwise the run's support must include the neighbor's full support.
    prev_low, next_high = _neighbour_supports(symbols)
    differs_before = words[start - 1] != words[end - 1]
    differs_after = words.take(end, mode="clip") != words[start]
    low = np.where(
        differs_before,
        np.minimum(symbols.low[first_idx], start - 1),
        prev_low[first_idx],
    )
    high = np.where(
        differs_after, np.maximum(symbols.high[last_idx], end + 1), next_high[last_idx]
    )
    return Symbols(name, start, end, low, high), new_idx


def _compress_pairs(symbols: Symbols, round_num: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent (left, right) symbol pairs. Sides are reassigned by hash in each round."""
    is_left = combine_hashes(symbols.name, -round_num).view(np.int64) < 0
    first_idx, last_idx = _group_bounds(is_left[:-1] & ~is_left[1:])
    name = symbols.name[first_idx]
    new_idx = np.flatnonzero(last_idx > first_idx)
    name[new_idx] = combine_hashes(name[new_idx], symbols.name[last_idx[new_idx]])

    # Whether a symbol merges depends on the one neighbor it could pair with, so extend its support
    # in that direction.
    prev_low, next_high = _neighbour_supports(symbols)
    low = np.where(is_left, symbols.low, prev_low)[first_idx]
    high = np.where(is_left, next_high, symbols.high)[last_idx]
    return (
        Symbols(name, symbols.start[first_idx], symbols.end[last_idx], low, high),
        new_idx,
    )


def _group_bounds(merge_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of adjacent elements to merge."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _neighbour_supports(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's previous ``low`` and next ``high``, out of bounds at the two ends."""
    prev_low = np.roll(symbols.low, 1)
    next_high = np.roll(symbols.high, -1)
    prev_low[0], next_high[-1] = -1, symbols.end[-1] + 1
    return prev_low, next_high


def _max_over_covering_ranges(
    start: np.ndarray, end: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value of the ``start:end`` ranges covering each position, or 0 if none.

    Works like a sparse table in reverse: each range is written as two power-of-two blocks, and
    maxima are pushed down by halving the blocks at each level.
    """
    range_levels = np.frexp(end - start)[1].astype(np.int64) - 1
    maxima = np.zeros(size, np.int64)
    for level in range(range_levels.max(initial=0), -1, -1):
        block_size = 1 << level
        mask = range_levels == level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, start[mask], values[mask])
        np.maximum.at(maxima, end[mask] - block_size, values[mask])
    return maxima
