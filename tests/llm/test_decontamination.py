import random
import re

import numpy as np
import pytest

from tallyhouse.llm.decontamination import (
    LeakSearchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import documents, prose, split_words
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

BENCHMARK_ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text: str | None) -> list[str]:
    return list(
        filter(None, (re.sub(r"[\W_]", "", word.lower()) for word in split_words(text)))
    )


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(zip(*(words[skip:] for skip in range(width))))


def find_expected_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compare every document with every item."""
    wanted = [(item_id, normalize_words(text)) for item_id, text in items]
    wanted = [
        (item_id, min(len(w), 5), shingles(w, min(len(w), 5)))
        for item_id, w in wanted
        if w
    ]
    found = []
    for doc_id, text in docs:
        present = {
            width: shingles(normalize_words(text), width)
            for width in {w[1] for w in wanted}
        }
        for item_id, width, own in wanted:
            shared = len(own & present[width])
            if 5 * shared >= 4 * len(own):
                found.append((doc_id, item_id, len(own), shared, shared / len(own)))
    return found


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=8000)]
)
def test_the_search_equals_comparing_all_pairs(spark, search):
    draw, docs = random.Random(1), []
    items = [
        (n, prose(n, size))
        for n, size in enumerate([2, 5, 6, 9, 14, 24, 37, 54, 130, 400])
    ]
    for doc_id in range(300):
        words = draw.choice(items)[1].split()
        for _ in range(doc_id % 4):
            words.insert(
                draw.randrange(len(words)), prose(draw.random(), draw.choice([1, 300]))
            )
        docs.append(
            (doc_id, f"{prose(100 + doc_id, draw.randrange(400))} {' '.join(words)}")
        )

    expected = find_expected_contamination(docs, items)
    assert min(leak[-1] for leak in expected) == 0.8 and len(expected) < 250
    found = find_leaks(
        documents(spark, docs), make_df(spark, BENCHMARK_ITEMS_SCHEMA, items), search
    )
    assert_same_rows(found, expected)


def test_a_short_item_is_found_in_a_very_long_text_despite_case_and_punctuation(spark):
    items = make_df(
        spark,
        BENCHMARK_ITEMS_SCHEMA,
        [(1, "Which café is closest to the old harbour?")],
    )
    text = f"{prose(1, 500_000)} WHICH CAFÉ is closest - to the old\nharbour"
    docs = documents(spark, [(7, text)])
    assert collect_sorted_rows(find_leaks(docs, items)) == [(7, 1, 4, 4, 1.0)]


def test_signatures_grow_as_the_chance_of_a_collision_falls():
    def length(size: int, **settings) -> int:
        return LeakSearchConfig(**settings).signature_length(np.array([size]), block=64)

    assert length(64) < length(33) < length(33, min_containment=0.5)


def test_nulls_repeats_and_empty_tables(spark):
    leak = prose(1, 20)
    clean = [(1, prose(2, 20)), (None, None), (2, ""), (2, "")]
    items = make_df(
        spark,
        BENCHMARK_ITEMS_SCHEMA,
        [(None, leak), (5, None), (6, "?!"), (7, leak), (7, leak)],
    )
    docs = documents(spark, [*clean, (1, leak), (1, leak), (None, leak)])

    pairs = [(doc_id, item_id) for doc_id in (1, 1, None) for item_id in (None, 7, 7)]
    assert_same_rows(find_leaks(docs, items).select("doc_id", "item_id"), pairs)
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        documents(spark, clean)
    )
    assert (
        find_leaks(docs, items.limit(0)).isEmpty()
        and find_leaks(docs.limit(0), items).isEmpty()
    )


def test_the_query_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    expected = find_expected_contamination(
        docs, collect_sorted_rows(run_sql(data_dir, "FROM benchmark"))
    )
    assert expected
    assert_same_rows(benchmark_leaks(spark, data_dir), expected)
