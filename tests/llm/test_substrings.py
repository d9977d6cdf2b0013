import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import combine_hashes
from tallyhouse.llm.recompression import find_window_anchors
from tallyhouse.llm.substrings import remove_repeated_passages, repeated_passage_removal
from tests.llm.support import documents, prose, split_words
from tests.support import get_executed_plan, collect_sorted_rows, run_sql


def compute_expected_retained_words(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    """Return each text's words that fall outside any repeated window, computed by brute force."""
    tokenized = [split_words(text) for text in texts]
    windows_per_doc = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in tokenized
    ]
    counts = Counter(window for windows in windows_per_doc for window in windows)
    retained_words = []
    for words, windows in zip(tokenized, windows_per_doc):
        removed_indices = {
            i + n
            for i, window in enumerate(windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained_words


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=4, max_size=4),
    st.integers(1, 40),
)
def test_equal_windows_have_equal_anchors_in_any_context(parts, width):
    passage, prefix, separator, suffix = parts
    words = [*prefix, *passage, *separator, *passage, *suffix, 0]
    symbol_hashes, anchors = find_window_anchors(
        combine_hashes(np.uint64(words), 1), width
    )
    hashes_by_window = defaultdict(set)
    for i in range(len(words) - width + 1):
        hashes_by_window[tuple(words[i : i + width])].add(symbol_hashes[anchors[i]])
    assert all(len(hashes) == 1 for hashes in hashes_by_window.values())


def test_anchors_are_sparse_and_mostly_unique_in_random_text():
    word_hashes = combine_hashes(
        np.random.default_rng(1).integers(0, 1000, 50_000, np.uint64), 1
    )
    symbol_hashes, anchors = find_window_anchors(word_hashes, 35)
    distinct_anchors = np.unique(anchors)
    assert len(distinct_anchors) < len(word_hashes) / 7 and len(
        np.unique(symbol_hashes[distinct_anchors])
    ) > 0.99 * len(distinct_anchors)


@pytest.mark.parametrize("window", [4, 35, 70])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(2)
    passage = prose(1, 150).split()
    texts = [None, "", " \n", "la " * 200, "tick tock " * 60, *[prose(2, window)] * 2]
    texts += [prose(3, window - 1)] * 2 + [f"{prose(4, 80)}\t\x0b{prose(4, 80)} é"]
    for seed in range(10, 50):
        start = rng.randrange(100)
        shared_text = " ".join(passage[start : start + rng.choice([34, 35, 36, 80])])
        texts.append(
            f"{prose(seed, 50)}\n{shared_text} {' '.join(rng.choices('ab', k=40))}"
        )

    results = remove_repeated_passages(
        documents(spark, enumerate(texts)), window
    ).collect()
    for row, text, expected_words in zip(
        sorted(results),
        texts,
        compute_expected_retained_words(texts, window),
        strict=True,
    ):
        assert (split_words(row.text), row.n_words) == (
            expected_words,
            len(split_words(text)),
        )
        assert (
            row.n_removed
            == row.n_words - len(expected_words)
            == sum(b - a for a, b in row.removed)
        )


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rows = [(None, "a b c\nx"), (None, "y  z a b c"), (1, "p q r"), (1, "s t u")]
    rows += [(2, "k l m")] * 2
    result_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    expected = [
        (None, "x"),
        (None, "y  z "),
        (1, "p q r"),
        (1, "s t u"),
        (2, ""),
        (2, ""),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_finds_repeated_passage_at_end_of_long_text(spark):
    rows = [(1, f"{prose(1, 500_000)} {prose(2, 35)}"), (2, prose(2, 35))]
    results = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert dict(results) == {1: [(500_000, 500_035)], 2: [(0, 35)]}


def test_query_shuffles_texts_once_on_sample_data(spark, sample_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    data_dir = str(sample_data / "sf0.01")
    doc_ids, texts = zip(
        *collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    )
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in compute_expected_retained_words(texts, 35)
    ]
    result_df = repeated_passage_removal(spark, data_dir).select(
        "doc_id", "kept_sha256"
    )
    assert dict(result_df.collect()) == dict(zip(doc_ids, digests))
    assert (
        get_executed_plan(result_df).count(
            "- Exchange hashpartitioning(coalesce(doc_id"
        )
        == 1
    )
