import math
import os
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.segmentation import (
    ALPHA,
    MODEL_FILE,
    decode,
    sample_segmentations,
    sampled_segmentations,
)
from tests.llm.support import documents, prose
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder"
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def enumerate_segmentations(model_path: str, text: str) -> dict[tuple, float]:
    """Return every segmentation of the text, mapped to its probability."""
    vocabulary = Vocabulary(model_path)
    pieces = vocabulary.spellings.to_pylist()
    piece_ids = {
        pieces[n]: n for n in set(range(len(pieces))) - set(vocabulary.byte_ids)
    }

    def segment(suffix: bytes) -> list[tuple]:
        split_points = [n for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids]
        return (
            [
                (piece_ids[suffix[:n]], *tail)
                for n in split_points
                for tail in segment(suffix[n:])
            ]
            if suffix
            else [()]
        )

    paths = segment(f" {text}".encode())
    weights = [
        math.exp(ALPHA * vocabulary.log_probs[list(path)].sum()) for path in paths
    ]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, model_path
):
    expected = enumerate_segmentations(model_path, "the cat")
    results = sample_segmentations(
        documents(spark, [(1, "the cat")]), samples=100
    ).collect()
    assert len(results) == len(expected) and {row.log_inclusion for row in results} == {
        0.0
    }
    assert {tuple(row.ids): math.exp(row.log_prob) for row in results} == pytest.approx(
        expected
    )


def test_samples_without_replacement_with_unbiased_weights(spark, model_path):
    probabilities = enumerate_segmentations(model_path, "in a")
    n_rows = 20_000
    expected = Counter()
    for ordered_sample in permutations(probabilities, 3):
        p1, p2, p3 = map(probabilities.get, ordered_sample)
        for ranked_path in enumerate(ordered_sample):
            expected[ranked_path] += p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)

    docs_df = spark.range(n_rows).selectExpr("id AS doc_id", "'in a' AS text")
    frequencies = Counter()
    estimates = dict.fromkeys(probabilities, 0.0)
    for row in sample_segmentations(docs_df, samples=3).collect():
        frequencies[row.sample, tuple(row.ids)] += 1 / n_rows
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / n_rows
    assert all(
        frequencies[ranked_path] == pytest.approx(expected[ranked_path], abs=0.012)
        for ranked_path in expected
    )
    assert estimates == pytest.approx(probabilities, rel=0.05, abs=1e-4)


def test_text_round_trips_through_decode_and_sentencepiece(spark, model_path):
    texts = [
        "  two  spaces ",
        "a\tb\r\n",
        "naïve 梦 🏧 \x00",
        "▁ <s> <0x41>",
        " ",
        "=" * 3000,
    ]
    texts.append(prose(1, 250_000))
    result_df = sample_segmentations(documents(spark, enumerate(texts)))
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    samples_by_text = defaultdict(list)
    for row in result_df.withColumn("text", decode(F.col("ids"))).toArrow().to_pylist():
        assert row["round_trips"] and row["text"] == processor.decode(row["ids"])
        samples_by_text[row["text"]].append(tuple(row["ids"]))
    assert samples_by_text.keys() == set(texts)
    assert all(
        len(set(samples)) == len(samples) > 1 for samples in samples_by_text.values()
    )


def test_samples_depend_only_on_row_and_seed(spark):
    docs_df = documents(
        spark, [(n, "interchangeable subwords " * (5 + n % 3)) for n in range(40)]
    )
    single_partition_df = sample_segmentations(docs_df.coalesce(1))
    assert collect_sorted_rows(
        single_partition_df.filter("doc_id = 7")
    ) == collect_sorted_rows(sample_segmentations(docs_df.filter("doc_id = 7")))
    assert (
        single_partition_df.union(sample_segmentations(docs_df, seed=1))
        .select("ids")
        .distinct()
        .count()
        > 200
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    result_df = sample_segmentations(
        documents(spark, [(1, None), (2, ""), *[(None, "some text")] * 2])
    )
    assert collect_sorted_rows(result_df.filter("doc_id > 0")) == [
        (n, 0, [], 0.0, 0.0, True) for n in (1, 2)
    ]
    assert (result_df.count(), result_df.distinct().count()) == (10, 6)
    assert sample_segmentations(documents(spark, [])).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 2], [None], [10**6], [258]]
    decoded_df = make_df(spark, "ids array<int>", zip(id_lists)).select(
        decode(F.col("ids"))
    )
    assert [text for (text,) in decoded_df.collect()] == [None, "", "", "⁇ ", "⁇ ", "�"]


def test_query_returns_distinct_lossless_segmentations_on_sample_data(
    spark, sample_data
):
    result_df = sampled_segmentations(spark, str(sample_data / "sf0.001"))
    summary_df = result_df.selectExpr(
        "count(DISTINCT doc_id, ids)", "bool_and(round_trips)"
    )
    assert tuple(summary_df.first()) == (4 * 200, True)
