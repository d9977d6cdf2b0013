import random
import re

from tallyhouse.llm.lines import (
    drop_repeated_lines,
    find_repeated_lines,
    repeated_line_removal,
)
from tests.llm.support import documents
from tests.support import get_executed_plan, collect_sorted_rows, run_sql


def compute_expected_deduplicated_texts(texts: dict[int, str]) -> dict[int, str]:
    """Scan documents in ID order, removing any window of three non-blank lines seen earlier."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[2] + 1))
            seen.add(window)
        deduplicated[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return deduplicated


def test_removes_later_duplicate_windows_and_merges_line_ranges(spark):
    rows = [
        (2, "x\na\n\n b\r\nc\nd\ny\na\nb\nz\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, None),
        (4, ""),
    ]
    assert sorted(find_repeated_lines(documents(spark, rows)).collect()) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\na\nb\nz", 13, 8, [(1, 6), (10, 13)]),
        (3, None, 0, 0, []),
        (4, "", 1, 0, []),
    ]


def test_deduplication_matches_sequential_reference(spark):
    rng = random.Random(1)
    texts = {
        n: "\n".join(rng.choices([*"abcdef", "", " a"], k=n % 20)) for n in range(200)
    }
    result_df = find_repeated_lines(documents(spark, texts.items())).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == compute_expected_deduplicated_texts(texts)


def test_drops_only_emptied_rows_and_preserves_other_columns(spark):
    unchanged_rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (3, None), (4, " ")]
    rows = [*unchanged_rows, (2, "a\nb\nc\n"), (None, "a\nb\nc\nd"), (None, "e")]
    expected_df = documents(spark, [*unchanged_rows, (None, "d"), (None, "e")])
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows))
    ) == collect_sorted_rows(expected_df)
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_long_text_is_processed_without_truncation(spark):
    lines = "\n".join(map(str, range(100_000)))
    docs_df = documents(spark, [(1, f"{lines}\n{lines}")])
    assert drop_repeated_lines(docs_df).first().text == lines
    assert find_repeated_lines(docs_df).first().removed == [(100_000, 200_000)]


def test_query_deduplicates_sample_data_without_python_udfs(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    result_df = repeated_line_removal(spark, data_dir).select("doc_id", "text")
    texts = dict(
        collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    )
    assert dict(result_df.collect()) == compute_expected_deduplicated_texts(texts)
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(result_df))
