"""Test that each approximate result is within its documented error bounds of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.functions.sql import CALENDAR
from tallyhouse.sketches import customers, distributions
from tallyhouse.sketches.known_ids import approx_known_id_screen
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward_data", "empty_data"])
def data_dir(request, sample_data) -> str:
    is_sample = request.param.startswith("sf")
    return (
        str(sample_data / request.param)
        if is_sample
        else request.getfixturevalue(request.param)
    )


def test_active_customers(spark, data_dir):
    exact_sql = f"""
        SELECT kind, date_trunc(kind, date)::DATE, count(*), count(DISTINCT customer_key)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS kind
              FROM fact_published JOIN {CALENDAR} USING (date_key))
        WHERE customer_key IS NOT NULL GROUP BY ALL"""
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    }
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            customers.approx_active_customers(spark, data_dir)
        )
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[period] - n) <= max(2, 0.05 * n) for period, n in expected.items()
    )


def test_daily_sketches_are_compact_and_mergeable(spark, tmp_path):
    fact_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS customer_key",
        "int(20270101 + id div 300000) AS date_key",
    )
    sketches_path = str(tmp_path / "sketches")
    customers.build_daily_sketches(fact_df).write.parquet(
        sketches_path, None, "date", customers.CODEC
    )
    sketches_df = spark.read.parquet(sketches_path)
    assert max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000
    month_row = (
        customers.active_customers(sketches_df).filter("period_kind = 'month'").first()
    )
    assert month_row.customers_estimate == pytest.approx(400_000, rel=0.03)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    finite_amounts_sql = """SELECT channel, transaction_type, transaction_amount FROM silver_history
                WHERE isfinite(transaction_amount)"""
    for channel, transaction_type, amount in collect_sorted_rows(
        run_sql(data_dir, finite_amounts_sql)
    ):
        amounts[channel, transaction_type].append(amount)

    actual = collect_sorted_rows(distributions.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(amounts)
    for channel, transaction_type, percentile, size, estimate in actual:
        group = sorted(amounts[channel, transaction_type])
        min_rank = bisect_left(group, estimate) + 1
        max_rank = bisect_right(group, estimate)
        tolerance = 0.002 * size + 1
        assert size == len(group) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * size / 100 <= max_rank + tolerance


def test_quantiles_stay_accurate_and_ordered_when_group_exceeds_sketch_size(spark):
    size = 3_000_000
    silver_df = spark.range(0, size, numPartitions=300).selectExpr(
        "'ATM' AS channel",
        "'Debit' AS transaction_type",
        "double(id) AS transaction_amount",
    )
    actual = sorted(
        row[2:] for row in distributions.estimate_amount_quantiles(silver_df).collect()
    )
    assert [row[:2] for row in actual] == [
        (percentile, size) for percentile in distributions.PERCENTILE_LEVELS
    ]
    assert all(
        abs(amount - percentile * size / 100) <= 0.002 * size
        for percentile, _, amount in actual
    )


def test_hot_keys(spark, data_dir):
    actual = collect_sorted_rows(distributions.approx_hot_keys(spark, data_dir))
    bronze = run_sql(data_dir, "FROM bronze_transactions")
    for column in distributions.KEY_COLUMNS:
        counts = Counter(bronze[column].drop_null().to_pylist())
        non_null_count = counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        assert {
            key for key, n in counts.items() if n >= 0.01 * non_null_count
        } <= reported.keys()
        for key, (estimate, total) in reported.items():
            assert total == non_null_count and counts[key] >= 0.005 * non_null_count
            assert abs(estimate - counts[key]) <= 0.002 * non_null_count + 1


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(0, 1_000_000, numPartitions=300).selectExpr(f"{key_expr} AS key")
    [(_, value, estimate, _)] = collect_sorted_rows(
        distributions.find_hot_keys(df, ["key"])
    )
    assert value == "hot" and abs(estimate - 10_000) <= 1000


def test_known_id_screen(spark, data_dir):
    def get_transaction_ids(table: str) -> list[str]:
        return (
            run_sql(data_dir, f"FROM {table}")["transaction_id"].drop_null().to_pylist()
        )

    actual = collect_sorted_rows(approx_known_id_screen(spark, data_dir))
    published_ids = set(get_transaction_ids("fact_published"))
    assert [row[:2] for row in actual] == collect_sorted_rows(
        Counter(get_transaction_ids("bronze_transactions")).items()
    )
    assert all(maybe_known for key, _, maybe_known in actual if key in published_ids)
    false_positive_flags = [
        maybe_known for key, _, maybe_known in actual if key not in published_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
