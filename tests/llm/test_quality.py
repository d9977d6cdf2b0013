import random
import statistics
from collections import Counter

import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.frames import BROADCAST_THRESHOLD_KEY
from tallyhouse.llm.quality import (
    QualityRule,
    adaptive_quality_verdicts,
    evaluate_quality,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_quality_input(spark, rows):
    schema = "doc_id long, text string, lang string, source string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def run_quality_check(spark, rows, **kwargs):
    return evaluate_quality(make_quality_input(spark, rows), **kwargs)


def make_formula_text(seed: int) -> str:
    return prose(seed, 100).replace(" ", " $", 50)


def test_computes_base_metrics(spark):
    numbers = " ".join(map(str, range(10, 46)))
    expected_by_text = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "a é 🏧#\x0b<|>\nx\nx\nx \n\n": (6, 11, 4, 1, 0, True),
        "la " * 6 + prose(1, 4): (10, 31, 0, 0, 6, True),
        f"a b c d e x x x x a b c d e {numbers}": (50, 86, 0, 0, 10, False),
    }
    results = sorted(
        run_quality_check(
            spark, [(n, text, "en", "s") for n, text in enumerate(expected_by_text)]
        ).collect()
    )
    assert [row[1:7] for row in results] == list(expected_by_text.values())
    assert not any(row.kept for row in results if row.base_failed)


@pytest.mark.parametrize("lookup_bytes", [0, 10**6])
def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, configure, lookup_bytes
):
    configure(
        {
            BROADCAST_THRESHOLD_KEY: lookup_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    repeated_words_text = " ".join(f"{word} {word}" for word in prose(1, 20).split())
    rows = [(n, prose(n, 100), "en", "news") for n in range(60)]
    rows += [(n, make_formula_text(n), "en", "maths") for n in range(100, 120)]
    rows += [(n, make_formula_text(n), None, None) for n in range(200, 220)]
    rows += [(n, make_formula_text(n), "en", "news") for n in range(-15, 0)]
    rows += [
        (-100, make_formula_text(1), "en", "tiny"),
        (300, make_formula_text(1), None, "tiny"),
    ]
    rows += [
        (-200, make_formula_text(1), "xx", "tiny"),
        (-300, repeated_words_text, "en", "news"),
    ]

    rejected_df = (
        run_quality_check(spark, rows, min_group=20)
        .filter("NOT kept")
        .select("doc_id", "broken")
    )
    symbol_violations = dict.fromkeys([*range(-15, 0), -100, -200], ["symbols"])
    assert dict(rejected_df.collect()) == symbol_violations | {-300: ["stutter"]}


def test_uniform_source_gets_tight_thresholds_that_tolerate_sampling_noise(spark):
    valid_texts = [prose(n, 180 + n) for n in range(60)]
    valid_texts += [
        f"{prose(1, 200)} & {prose(2, 10)}",
        prose(3, 20_000).replace(" ", " $", 100),
    ]
    outlier_by_rule = {
        "symbols": prose(1, 200).replace(" ", " $", 20),
        "word_length": prose(1, 200).replace("w", "www"),
        "duplicate_lines": prose(1, 200) + "".join(f"\nagain\nw{n}" for n in range(11)),
        "stutter": prose(1, 160) + "".join(f" w{n} w{n}" for n in range(100, 120)),
        "length": prose(1, 20),
    }
    rows = [
        (n, text, "en", "news")
        for n, text in enumerate([*outlier_by_rule.values(), *valid_texts])
    ]
    rows += [(n, prose(n, 12), "en", "captions") for n in range(100, 160)]
    rows += [(160, f"{prose(1, 11)} $5", "en", "captions")]

    rejected_df = (
        run_quality_check(spark, rows).filter("NOT kept").select("doc_id", "broken")
    )
    assert dict(rejected_df.collect()) == {
        n: [rule] for n, rule in enumerate(outlier_by_rule)
    }


def test_merged_sketches_approximate_overall_median(spark):
    rng = random.Random(1)
    rule = QualityRule("size", "size", 0.0)
    values = [rng.lognormvariate(0, 2) for _ in range(2001)]
    split_dfs = [
        make_df(spark, "size double", zip(split))
        for split in (values[:300], values[300:])
    ]
    grouped_dfs = [
        df.selectExpr("size", "struct('en' AS lang) AS group") for df in split_dfs
    ]
    first_df, second_df = (
        quality.build_quantile_sketches(df, [rule]) for df in grouped_dfs
    )
    [baseline] = quality.compute_group_baselines(first_df.union(second_df)).collect()
    assert baseline.usual["size"].median == pytest.approx(
        statistics.median(values), rel=0.005
    )


def test_handles_null_ids_duplicates_long_texts_and_empty_input(spark):
    rows = [*[(None, prose(1, 50), "en", "s")] * 3, (1, prose(2, 300_000), "en", "s")]
    result_df = run_quality_check(spark, rows).select("doc_id", "n_words", "kept")
    assert collect_sorted_rows(result_df) == [
        (1, 300_000, True),
        *[(None, 50, True)] * 3,
    ]
    assert run_quality_check(spark, []).isEmpty()


def test_filters_each_row_by_its_own_text_and_preserves_columns(spark):
    valid_rows = [(n % 3 or None, prose(n, 50), "en", None) for n in range(6)]
    docs_df = make_quality_input(
        spark,
        [*valid_rows, (1, make_formula_text(1), "en", None), (None, None, "en", None)],
    )
    assert collect_sorted_rows(
        quality.drop_low_quality(docs_df)
    ) == collect_sorted_rows(make_quality_input(spark, valid_rows))


def test_query_agrees_with_quality_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts_df = adaptive_quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(
            verdicts_df.filter("NOT base_failed").select("quality", "kept")
        )
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 50 * confusion_matrix[0, True]
