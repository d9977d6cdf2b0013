"""Executor-side NumPy and Arrow helpers for batch splitting, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_BATCH_BYTES = 2 << 20

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Flattened variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``text``, plus one whole text."""
    for batch in batches:
        byte_offsets = offsets_from_sizes(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(
            np.diff(byte_offsets // max_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - offsets_from_sizes(sizes)[list_indices],
    )


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each pair of values into an order-sensitive 64-bit hash."""
    mixed = left * _GOLDEN_GAMMA + np.asarray(right).astype(np.uint64, copy=False)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words.

    If given, ``normalize`` is applied to the distinct words first. Empty results are skipped.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = normalize(encoded.dictionary) if normalize else encoded.dictionary
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_ids = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    offsets = offsets_from_sizes(pc.list_value_length(word_lists).to_numpy())
    return RaggedArray(
        hashes[word_ids[is_nonempty]], offsets_from_sizes(is_nonempty)[offsets]
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive values, indexed by start position."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
