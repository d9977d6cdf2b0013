"""Tests for chat windowing. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import (
    build_chat_windows,
    compute_conversation_digests,
    parse_turns,
)
from tests.llm.support import with_conflicting_columns
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)


def conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digest of each conversation directly from its input turns."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = [
        (str(c), n is None, n or 0, role or "", text or "", c)
        for c, n, role, text in rows
    ]
    digests = []
    for conv_id, conv_rows in groupby(sorted(normalized), lambda row: row[-1]):
        turns = [row[3:5] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    return collect_sorted_rows(digests)


def collect_digests(windows_df) -> list[tuple]:
    return collect_sorted_rows(
        compute_conversation_digests(windows_df).drop("formatted_chars", "n_windows")
    )


def test_later_window_repeats_system_turn_and_history_outside_loss_mask(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = conversations(
        spark, [(1, n, role, str(n)) for n, role in enumerate(roles)]
    )
    # Every turn has five tokens: three markers, its role and its text.
    windows_df = build_chat_windows(
        turns_df, 25, 10, count_tokens=lambda text: F.lit(1)
    )
    first, second = sorted(
        windows_df.withColumn("said", parse_turns(F.col("text")).text).collect()
    )

    assert first.text.startswith(
        "<turn>system<says>0</turn>\n<turn>user<says>1</turn>\n"
    )
    assert (first.said, first.first_turn, first.n_repeated) == (list("01234"), 0, 0)
    assert (second.said, second.first_turn, second.n_repeated) == (list("03456"), 5, 3)
    loss_texts = [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ]
    assert loss_texts == [["2", "4"], ["6"]]


@pytest.mark.parametrize(("budget", "history"), [(1, 0), (60, 0), (60, 25), (150, 500)])
def test_windows_respect_token_budget_and_round_trip(spark, budget, history):
    rng, rows = random.Random(1), []
    fragments = [
        "<turn>",
        "</turn>\n",
        "<says>",
        "<\\",
        "\\",
        "<",
        "/turn>",
        "turn>",
        "é 🏧",
        "\n",
    ]
    for conv_id in range(40):
        for turn in range(1000, 1000 + 7 * conv_id, 7):
            roles = (
                ["system"]
                if turn == 1000 and conv_id % 2
                else ["user", "assistant", "<says>"]
            )
            text = "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 6, 30])))
            rows.append((conv_id, turn, rng.choice(roles), text))

    windows_df = build_chat_windows(conversations(spark, rows), budget, history)
    assert collect_digests(windows_df) == compute_expected_digests(rows)
    for window in windows_df.collect():
        has_system = window.conv_id % 2
        assert (
            window.text.count("<turn>")
            == window.text.count("</turn>")
            == window.n_turns
        )
        assert window.text.startswith("<turn>system") == has_system
        assert window.over_budget == (window.n_tokens > budget)
        assert not window.over_budget or window.n_turns <= 1 + has_system


def test_handles_nulls_ties_duplicates_long_texts_and_empty_input(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "tie"),
        *[(1, 2, "assistant", "tie")] * 2,
        (1, -5, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "user", ""),
        (None, 1, "assistant", "long " * 300_000),
    ]
    assert collect_digests(
        build_chat_windows(conversations(spark, rows))
    ) == compute_expected_digests(rows)
    assert build_chat_windows(conversations(spark, [])).isEmpty()


def test_skewed_conversation_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    turns_df = spark.range(40_000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "'hello' text"
    )
    windows_df = build_chat_windows(turns_df).withColumn("task", F.spark_partition_id())
    turn_counts = collect_sorted_rows(
        windows_df.groupBy("task").agg(F.expr("sum(n_turns - n_repeated)")).drop("task")
    )
    assert sum(count for (count,) in turn_counts) == 40_000 and max(turn_counts) < (
        10_000,
    )


def test_short_conversations_are_shuffled_once(spark):
    columns = ["id % 50 conv_id", "id div 50 turn", "'user' role", "string(id) text"]
    turns_df = spark.range(5000).selectExpr(*columns)
    assert count_shuffled_rows(build_chat_windows(turns_df, window_tokens=6)) < 5500


def test_formats_sample_data_without_python_udfs(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    windows_df = build_chat_windows(
        spark.read.parquet(str(data_dir / "conversations.parquet")), 400, 100
    )
    assert collect_digests(windows_df) == compute_expected_digests(
        collect_sorted_rows(run_sql(data_dir, "FROM conversations"))
    )
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(windows_df))
