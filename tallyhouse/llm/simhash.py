"""Near-duplicate detection using SimHash fingerprints and multi-index hashing."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import document_key, read_corpus_table, text_or_empty
from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 64

_SEED = 42
_FINGERPRINT_BITS = 64
_SHINGLE_CHUNK_SIZE = 1 << 16
_BUCKET_KEYS = ["open_at", "fixed"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. A group is a
    connected component, identified by its smallest id. Fingerprints are deduplicated first, so
    exact duplicates are never paired.

    A null or blank text has fingerprint zero and is linked like any other. Long texts are not
    truncated. Duplicate rows are preserved. A null id identifies a group only if the group has no
    other id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row.
    """
    representatives = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    # Match the materialized key type exactly so the deduplication and the join share one shuffle.
    key = document_key().cast(representatives.schema["key"].dataType)
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = first_row_per_key(
        keyed_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return deduplicated.join(representatives.distinct(), "key", "left_semi").select(
        "row.*"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. A text with fewer words than a shingle is a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            (_simhash(value.as_py(), shingle_words) for value in encoded), pa.int64()
        )

    return simhash(text)


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a``, ``b`` of the distinct ``fingerprint`` values within ``max_distance``.

    Uses multi-index hashing (Norouzi et al., 2012). Each fingerprint is indexed by both of its
    halves. Close fingerprints nearly match in one half, so each probes a small Hamming ball around
    its own halves, and candidates are verified on all bits. A bucket with more than ``bucket_size``
    entries is recursively re-indexed on its remaining bits. This caps the candidates per probe at
    ``bucket_size`` without missing any pair. A pair may be returned more than once.
    """
    if max_distance < 0 or bucket_size < 2:
        raise ValueError(
            "the distance cannot be negative, and a bucket must hold two entries"
        )
    # The ``width`` bits starting at ``open_at`` are not yet part of the bucket key.
    entries = fingerprints.selectExpr("fingerprint AS b", "0 AS open_at")
    probes = fingerprints.selectExpr(
        "fingerprint AS a", "fingerprint AS sought", "0 AS open_at"
    )
    width, pair_dfs = _FINGERPRINT_BITS, []
    while True:
        entries = _split_index_entries(entries, width)
        probes = _expand_probes(probes, width, max_distance)
        if width == _FINGERPRINT_BITS:
            # Matches are symmetric, so probing in one direction is enough.
            probes = probes.filter("sought >= a")
        bucket_counts = entries.groupBy(*_BUCKET_KEYS).count()
        hot_buckets = materialize(
            bucket_counts.filter(F.col("count") > bucket_size).select(*_BUCKET_KEYS)
        )
        is_last_level = hot_buckets.isEmpty()
        joinable_entries = (
            entries
            if is_last_level
            else skew_aware_join(entries, hot_buckets, _BUCKET_KEYS, "left_anti")
        )
        joinable_probes = (
            probes
            if is_last_level
            else skew_aware_join(probes, hot_buckets, _BUCKET_KEYS, "left_anti")
        )
        pair_dfs.append(
            joinable_probes.join(joinable_entries, _BUCKET_KEYS)
            .filter(f"bit_count(a ^ b) <= {max_distance} AND (a < b OR sought != a)")
            .select("a", "b")
        )
        if is_last_level:
            return reduce(DataFrame.union, pair_dfs)
        entries = materialize(
            skew_aware_join(entries, hot_buckets, _BUCKET_KEYS, "left_semi")
        )
        probes = materialize(
            skew_aware_join(probes, hot_buckets, _BUCKET_KEYS, "left_semi")
        )
        width //= 2


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the smallest key in its group."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = find_close_pairs(distinct_fingerprints, max_distance).selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    components = connected_components(edges).selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("key").alias("leader"))
    )
    assignments = skew_aware_join(
        members.drop("key"), representatives, ["component"]
    ).drop("component")
    return skew_aware_join(doc_fingerprints, assignments, ["fingerprint"])


def _split_index_entries(entries: DataFrame, width: int) -> DataFrame:
    """Emit each entry twice, adding one half of its unindexed bits to the bucket key each time."""
    half_width = width // 2
    half_offset = F.explode(
        F.array(F.col("open_at"), F.col("open_at") + half_width)
    ).alias("open_at")
    return entries.select("b", half_offset).withColumn(
        "fixed", _fixed_bits("b", half_width)
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Emit each probe once per value in the Hamming balls around the halves of its unindexed bits.

    By the pigeonhole principle, if ``spare`` more bits may differ, then either the lower half
    differs in at most ``spare // 2`` bits or the upper half in at most ``(spare - 1) // 2``.
    """
    half_width = width // 2
    flip_structs_sql = ", ".join(
        f"struct({np.uint64(flip_mask << side * half_width).view(np.int64)}L AS flips,"
        f" {half_width - side * half_width} AS shift, {2 * flip_mask.bit_count() + side} AS spare)"
        for side in (0, 1)
        for flip_mask in _hamming_ball(half_width, (max_distance - side) // 2)
    )
    return (
        probes.selectExpr(
            "a", "sought", "open_at", f"inline(array({flip_structs_sql}))"
        )
        .filter(f"spare <= {max_distance} - bit_count(a ^ sought)")
        .selectExpr(
            "a",
            "sought ^ shiftleft(flips, open_at) AS sought",
            "open_at + shift AS open_at",
        )
        .withColumn("fixed", _fixed_bits("sought", half_width))
    )


def _fixed_bits(column: str, unindexed_width: int) -> Column:
    return F.expr(f"{column} & ~shiftleft({(1 << unindexed_width) - 1}L, open_at)")


def _hamming_ball(n_bits: int, radius: int) -> Iterator[int]:
    for distance in range(radius + 1):
        for flipped_bits in combinations(range(n_bits), distance):
            yield sum(1 << bit for bit in flipped_bits)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_CHUNK_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0), signed=True)
