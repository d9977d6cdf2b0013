import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import simhash
from tests.llm.support import documents, prose, split_words
from tests.support import make_df, collect_sorted_rows, run_sql


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    groups = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            target_id, source_id = sorted((groups[a], groups[b]))
            groups = {
                doc_id: target_id if group_id == source_id else group_id
                for doc_id, group_id in groups.items()
            }
    return groups


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 64), (2, 1000), (2, 4), (3, 64)]
)
def test_finds_all_close_pairs_even_in_oversized_buckets(spark, distance, bucket_size):
    rng, fingerprints = random.Random(1), set()
    for flippable_bits in (range(64), range(8), (0, 15, 16, 31, 32, 47, 48, 63)):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, k % 4))
            for k in range(150)
        }
    signed_df = make_df(
        spark, "fingerprint long", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )

    close_pairs = simhash.find_close_pairs(signed_df, distance, bucket_size).collect()
    all_pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= distance}
    assert {
        tuple(sorted(fp % 2**64 for fp in pair)) for pair in close_pairs
    } == expected


def test_groups_near_duplicates_transitively(spark):
    words = prose(1, 3000).split()
    overlapping_texts = [
        " ".join(words[start : start + 2000]) for start in range(0, 240, 6)
    ]
    texts = [
        *overlapping_texts,
        None,
        "",
        "\t",
        "One",
        "oNE",
        "É",
        "é",
        "a  b",
        "A\nb",
        prose(2, 70_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = compute_expected_groups(fingerprints)
    assert (
        max(
            (fingerprints[n] ^ fingerprints[groups[n]]).bit_count()
            for n in fingerprints
        )
        > 2
    )

    results = simhash.find_near_duplicate_groups(
        documents(spark, enumerate(texts))
    ).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in results
    } == {n: (fingerprints[n], groups[n]) for n in fingerprints}


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (4, "A"),
        (4, "A"),
        (4, "b"),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, (7, None), (8, "")])
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, [(4, "A"), (4, "b"), (None, "c"), (7, None)])
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    docs = collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", group_id)
        for n, group_id in compute_expected_groups(fingerprints).items()
    ]
    assert collect_sorted_rows(
        simhash.simhash_groups(spark, data_dir)
    ) == collect_sorted_rows(expected)
