"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016). Each
partition splits a document into blocks the size of its upper bound. This converts the containment
threshold into a lower bound on the probability of a MinHash collision between the item and some
block, regardless of document length or how the item is spread across it. That bound determines the
partition's signature length. Each candidate is then verified against all of the document's shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    RaggedArray,
    enumerate_ranges,
    combine_hashes,
    hash_windows,
    hash_words,
    offsets_from_sizes,
    split_batches,
)
from tallyhouse.llm.frames import (
    document_key,
    read_corpus_table,
    text_or_empty,
    exclude_documents,
)
from tallyhouse.sources.scratch import materialize

_FILTER_BITS = 22
# Estimated index memory per item signature, excluding the item's shingles.
_SIGNATURE_BYTES = 1024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and resource limits for the leak search."""

    shingle_words: int = 5
    #: Minimum fraction of an item's distinct shingles that a document must contain.
    min_containment: float = 0.8
    #: Maximum MinHash false negative probability for a pair exactly at that threshold.
    miss_chance: float = 1e-9
    #: Approximate size limit of each task's index. Larger benchmarks require multiple passes.
    index_bytes: int = 64 << 20

    def __post_init__(self):
        ratios_valid = 0 < self.min_containment <= 1 and 0 < self.miss_chance < 1
        if self.shingle_words < 1 or not ratios_valid:
            raise ValueError(f"{self} is out of range")

    def signature_length(self, sizes: np.ndarray, block: int) -> int:
        """Return the number of MinHashes needed for item ``sizes`` and blocks of ``block`` shingles.

        A shared shingle is the minimum of both the item and its block with probability at least
        1 / (size + block - 1). These events are disjoint, since an item has only one minimum.
        """
        min_shared = np.maximum(self.min_containment * sizes, 1)
        hit_prob = (min_shared / (sizes + block - 1)).min()
        return (
            1
            if hit_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-hit_prob))
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) it contains.

    Output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``, the exact ratio of the two counts. Matching ignores case and punctuation. An
    item shorter than one shingle must appear in full. Documents are never shuffled.

    On either side, null texts and texts with no words never match. Long texts are not truncated.
    IDs are passed through unchanged, including nulls, and duplicate rows produce duplicate matches.
    Other columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(docs, items, config).select(
        "key.doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose own text contains an item according to ``find_leaks``, keeping all columns."""
    return exclude_documents(docs, _find_matches(docs, items, config))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def _find_matches(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    docs = docs.select(document_key().alias("key"), text_or_empty())
    items = items.select("item_id", text_or_empty())
    count_fields = StructType.fromDDL("item_shingles long, shared_shingles long")
    schema = StructType([docs.schema["key"], items.schema["item_id"], *count_fields])
    # Materialize each pass before building the next index, so only one is in memory at a time.
    indexes = (
        _Index(shard.toArrow(), config)
        for shard in _shard_items(items, config.index_bytes)
    )
    match_dfs = (
        materialize(docs.mapInArrow(partial(_scan_batches, index), schema))
        for index in indexes
    )
    return reduce(DataFrame.union, match_dfs)


def _shard_items(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Split items into shards of at most ``max_bytes``. Single-item shards may exceed the limit."""
    item_hash = F.xxhash64("item_id", "text")
    size_bytes = F.sum(F.octet_length("text") + _SIGNATURE_BYTES)
    num_shards = (items.agg(size_bytes).first()[0] or 0) // max_bytes + 1
    while num_shards > 1:
        too_large = (
            (size_bytes > max_bytes) & (F.min(item_hash) < F.max(item_hash))
        ).alias("too_large")
        if (
            items.groupBy(F.pmod(item_hash, num_shards))
            .agg(too_large)
            .filter("too_large")
            .isEmpty()
        ):
            break
        num_shards += num_shards // 2
    return (
        items.filter(F.pmod(item_hash, num_shards) == shard)
        for shard in range(num_shards)
    )


def _scan_batches(
    index: "_Index", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matches = np.array(list(index.matches(batch["text"])), np.int64).reshape(-1, 4)
        rows, item_indices, item_sizes, shared_counts = matches.T
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "item_id": index.ids.take(item_indices),
                "item_shingles": item_sizes,
                "shared_shingles": shared_counts,
            }
        )


class _Index:
    """Index over one shard of benchmark items, partitioned by shingle width and shingle count."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self.ids = items["item_id"].combine_chunks()
        self.min_containment = config.min_containment
        words = hash_words(items["text"].combine_chunks(), _normalize_words)
        widths = np.minimum(words.sizes, config.shingle_words).tolist()
        self.shingles = [
            np.unique(hash_windows(words.row(item), width))
            for item, width in enumerate(widths)
        ]
        items_by_width = {}
        for item, width in enumerate(widths):
            if width:
                block = 1 << (len(self.shingles[item]) - 1).bit_length()
                items_by_width.setdefault(width, {}).setdefault(block, []).append(item)
        self.partitions = {
            width: [
                _MinHashPartition(group, self.shingles, block, config)
                for block, group in groups.items()
            ]
            for width, groups in items_by_width.items()
        }

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item shingle count, shared count) per verified match."""
        words = hash_words(texts, _normalize_words)
        for width, partitions in self.partitions.items():
            counts = np.maximum(words.sizes - width + 1, 0)
            rows, starts = enumerate_ranges(counts)
            hashes = hash_windows(words.values, width)[words.offsets[rows] + starts]
            shingles = RaggedArray(hashes, offsets_from_sizes(counts))
            for partition in partitions:
                for row, items in partition.candidates(shingles):
                    yield from self._verified(
                        row, set(shingles.row(row).tolist()), items
                    )

    def _verified(
        self, row: int, doc_shingles: set[int], items: np.ndarray
    ) -> Iterator[tuple]:
        for item in items:
            item_shingles = self.shingles[item]
            shared_count = len(doc_shingles.intersection(item_shingles.tolist()))
            if shared_count / len(item_shingles) >= self.min_containment:
                yield row, item, len(item_shingles), shared_count


class _MinHashPartition:
    """MinHash inverted index for items with more than ``block / 2`` and at most ``block`` shingles."""

    def __init__(
        self,
        items: list[int],
        shingles: list[np.ndarray],
        block: int,
        config: LeakSearchConfig,
    ):
        sizes = np.array([len(shingles[item]) for item in items])
        num_hashes = config.signature_length(sizes, block)
        self.block = block
        # Multiplying by an odd number permutes the 64-bit hashes.
        self.permutations = combine_hashes(
            np.arange(1, num_hashes + 1, dtype=np.uint64), block
        ) | np.uint64(1)

        values = np.concatenate([shingles[item] for item in items])
        signatures = np.concatenate(
            list(self._minhashes(values, offsets_from_sizes(sizes)[:-1]))
        )
        order = np.argsort(signatures)
        self.keys, counts = np.unique(signatures, return_counts=True)
        self.postings = RaggedArray(
            np.tile(np.int32(items), num_hashes)[order], offsets_from_sizes(counts)
        )
        # This prefilter rejects most document MinHashes faster than a binary search of the keys.
        self.filter = np.zeros(
            min(1 << _FILTER_BITS, 64 << len(self.keys).bit_length()), bool
        )
        self.filter[self._filter_slots(self.keys)] = True

    def candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) for texts where a block shares a MinHash with an item."""
        rows, blocks = enumerate_ranges(-(-shingles.sizes // self.block))
        starts = shingles.offsets[rows] + blocks * self.block
        hits = []
        for minhashes in self._minhashes(shingles.values, starts):
            passed = np.flatnonzero(self.filter[self._filter_slots(minhashes)])
            slots = np.searchsorted(self.keys, minhashes[passed])
            is_match = self.keys.take(slots, mode="clip") == minhashes[passed]
            hits.append(rows[passed[is_match]] * len(self.keys) + slots[is_match])
        rows, slots = np.divmod(np.unique(np.concatenate(hits)), len(self.keys))
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)]
        ):
            postings = [self.postings.row(slot) for slot in slots[start:end]]
            yield rows[start], np.unique(np.concatenate(postings))

    def _minhashes(
        self, values: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each permutation, yield the minimum hash of every segment beginning at ``starts``."""
        return (
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in self.permutations
        )

    def _filter_slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self.filter) - 1)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
