"""Test the generic operators against plain Python reference results on skewed data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.bloom import BloomFilter, bloom_might_contain
from tallyhouse.operators.dedup import max_row_per_key, find_new_rows
from tallyhouse.operators.graph import connected_components, find_nearest_source
from tallyhouse.operators.joins import skew_aware_join, lookup_dimension
from tallyhouse.operators.quantiles import with_median_and_mad
from tallyhouse.operators.trailing import with_rolling_sums
from tallyhouse.schemas import INT, TEXT, schema
from tallyhouse.sources.tables import Table
from tests.support import assert_same_rows, make_df, collect_sorted_rows

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)


def make_skewed_rows() -> list[tuple]:
    """Return (key, position, weight) rows sorted by key and position, with nulls in both."""
    rng = random.Random(3)
    group_sizes = {None: 70, "a": 1, "b": 5, "hot": 600}
    return [
        (key, position, rng.randrange(10))
        for key, size in group_sizes.items()
        for position in [None, *sorted(rng.sample(range(-5000, 5000), size))]
    ]


def test_max_row_per_key_ranks_null_lowest_nan_highest_and_strings_by_code_point(spark):
    rows = [
        ("nan", 1, math.nan, "a"),
        ("nan", 1, math.inf, "b"),
        ("order", None, 9.0, "a"),
        ("order", 1, None, "b"),
        (None, 1, 1.0, "～"),
        (None, 1, 1.0, "🏧"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = make_df(
            spark, "key string, batch int, amount double, text string", input_rows * 2
        )
        assert_same_rows(
            max_row_per_key(df, ["key"], ["batch"]), [rows[0], rows[3], rows[5]]
        )


def test_find_new_rows_deduplicates_and_is_null_safe(spark):
    incoming_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("a", 2), (None, None), (None, 1)]
    )
    existing_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), (None, None), ("b", 1)]
    )
    assert_same_rows(find_new_rows(incoming_df, existing_df), [("a", 2), (None, 1)])


def test_lookup_dimension_preserves_row_count_and_picks_min_value(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), ("c",), (None,)])
    dim_df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("a", None), ("a", 2), ("a", 1), ("b", None), (None, 5)],
    )
    assert_same_rows(
        lookup_dimension(df, dim_df, ["key"], ["value"]),
        [("a", 1), ("a", 1), ("b", None), ("c", None), (None, None)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = make_df(
        spark, "key string, position int, weight int", make_skewed_rows() * 2
    )
    right_df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        skew_aware_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_upsert_follows_sql_merge_semantics(spark, folder, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table = Table(folder, KEY_VALUE_SCHEMA)
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("twice", 1), ("kept", 2), (None, 3)]), "key"
    )
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("twice", 4)]))

    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("twice", None), ("kept ", 5), (None, 6)]),
        "key",
    )
    non_null_key_rows = [("twice", None), ("twice", None), ("kept", 2), ("kept ", 5)]
    assert_same_rows(table.read(), [*non_null_key_rows, (None, 3), (None, 6)])

    table.compact()
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(None, 7)]), "struct(key)")
    assert_same_rows(table.read(), [*non_null_key_rows, (None, 7), (None, 7)])


@pytest.mark.parametrize("slice_rows", [16, 100, 10**6])
def test_with_previous_across_slice_boundaries(spark, configure, slice_rows):
    configure({ordered.SLICE_ROWS_SETTING: slice_rows})
    rows = make_skewed_rows()
    df = make_df(spark, "key string, position int, weight int", rows)
    result_df = ordered.with_previous(
        df, ["key"], ["position", "weight"], unique=["position"]
    )
    expected = [
        (*row, prev_row[2] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *rows], rows)
    ]
    assert_same_rows(
        result_df.select(*df.columns, F.col("previous.weight").alias("w")), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("max_cuts", [4, ordered.MAX_CUTS])
@pytest.mark.usefixtures("as_if_large")
def test_running_totals_across_slice_boundaries(spark, monkeypatch, keys, max_cuts):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rows, expected = make_skewed_rows(), []
    for _, members in groupby(rows, lambda row: row[: len(keys)]):
        group = list(members)
        weights = [row[2] for row in group]
        expected += [
            (*row, sum(weights[: i + 1]), sum(weights)) for i, row in enumerate(group)
        ]
    df = make_df(spark, "key string, position int, weight int", rows)
    order_cols = ["key", "position"][len(keys) :]
    assert_same_rows(
        ordered.with_running_total(df, keys, order_cols, "weight"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_median_and_mad_of_small_and_large_groups(spark):
    rng = random.Random(4)
    sizes = {"one": 1, "few": 6, "odd": 201, "even": 300}
    groups = {
        key: [rng.randrange(150) / 4 for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    medians = {key: statistics.median(values) for key, values in groups.items()}
    mads = {
        key: statistics.median(abs(v - medians[key]) for v in groups[key])
        for key in groups
    }

    df = make_df(spark, "key string, n int, value double", rows)
    assert_same_rows(
        with_median_and_mad(df, ["key"], "value"),
        [
            (key, n, value, sizes[key], medians[key], mads[key])
            for key, n, value in rows
        ],
    )


def test_rolling_sums_exclude_window_start_and_cross_block_boundaries(spark):
    start = datetime(1969, 12, 30)
    offsets = random.Random(5).sample(range(400), 250)
    rows = [
        (key, start + timedelta(minutes=15 * n), n) for key in "ab" for n in offsets
    ]
    windows = {"short": timedelta(hours=1), "long": timedelta(hours=3)}

    def sum_window(key: str, end: datetime, duration: timedelta) -> int:
        return sum(
            n
            for row_key, time, n in rows
            if row_key == key and end - duration < time <= end
        )

    df = make_df(spark, "key string, time timestamp_ntz, n int", rows)
    assert_same_rows(
        with_rolling_sums(df, ["key"], "time", ["n"], windows),
        [
            (*row, *(sum_window(*row[:2], duration) for duration in windows.values()))
            for row in rows
        ],
    )


@pytest.mark.parametrize("minutes", [[60], [45, 60, 90], [30, 30, 60, 240]])
def test_rolling_sums_support_arbitrary_window_durations(spark, minutes):
    start = datetime(1969, 12, 31)
    offsets = random.Random(6).sample(range(200), 120)
    rows = [("a", start + timedelta(minutes=15 * n), n) for n in offsets]
    windows = {
        f"span{index}": timedelta(minutes=length)
        for index, length in enumerate(minutes)
    }

    def sum_window(end: datetime, duration: timedelta) -> int:
        return sum(n for _, time, n in rows if end - duration < time <= end)

    df = make_df(spark, "key string, time timestamp_ntz, n int", rows)
    assert_same_rows(
        with_rolling_sums(df, ["key"], "time", ["n"], windows),
        [
            (*row, *(sum_window(row[1], duration) for duration in windows.values()))
            for row in rows
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).selectExpr(
        "concat('T', id) AS value", "id < 50000 AS is_member"
    )
    bloom = BloomFilter.of(values_df.filter("is_member"), "value", capacity=50_000)
    positives_df = (
        bloom.probe(values_df, "value", "maybe")
        .filter("maybe")
        .groupBy("is_member")
        .count()
    )
    positive_counts = dict(collect_sorted_rows(positives_df))
    assert positive_counts[True] == 50_000 and positive_counts[False] < 150


@pytest.mark.parametrize(("most_words", "most_strangers"), [(2**21, 500), (8, 50_000)])
def test_bloom_might_contain_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_strangers
):
    monkeypatch.setattr("tallyhouse.operators.bloom.MAX_SHARED_WORDS", most_words)
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain(spark.range(50_000), "id")
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives <= most_strangers


def make_graph_edges() -> list[tuple[str, str]]:
    """Return edges for ordered and shuffled chains, a hub, a cycle, a self-loop and a duplicate."""
    shuffled_nodes = random.Random(6).sample([f"s{n}" for n in range(40)], 40)
    return [
        *((f"c{n:03d}", f"c{n + 1:03d}") for n in range(45)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *(("hub", f"h{n}") for n in range(100)),
        *((f"r{n}", f"r{(n + 1) % 6}") for n in range(6)),
        *[("loop", "loop"), ("", "é"), ("é", "")],
    ]


def compute_shortest_distances(
    source: str, edges: list[tuple[str, str]]
) -> dict[str, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {n for node in frontier for n in neighbours[node]} - set(
            distances
        ), depth + 1
    return distances


@pytest.mark.parametrize("large", [False, True])
def test_connected_components(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    edges = make_graph_edges()
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        nodes_by_component[component].append(node)
    expected = {tuple(sorted(compute_shortest_distances(a, edges))) for a, _ in edges}
    assert Counter(
        tuple(sorted(nodes)) for nodes in nodes_by_component.values()
    ) == Counter(expected)


@pytest.mark.parametrize("large", [False, True])
def test_find_nearest_source_breaks_ties_by_smallest_source_id(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    edges = make_graph_edges()
    sources = ["c000", "c010", "h7", "h10", "r0", "r2", "alone"]
    candidates = [
        (n, d, source)
        for source in sources
        for n, d in compute_shortest_distances(source, edges).items()
    ]
    expected = [
        min(group) for _, group in groupby(sorted(candidates), lambda row: row[0])
    ]
    result_df = find_nearest_source(
        make_df(spark, "a string, b string", edges),
        make_df(spark, "node string", zip(sources)),
    )
    assert_same_rows(result_df.select("node", "distance", "source"), expected)
