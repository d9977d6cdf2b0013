"""Small tests with hand-computed results for each report, risk query and data quality check."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.catalog import find_queries
from tallyhouse.functions.batches import FIRST_DAY
from tallyhouse.quality.members import calendar_coverage
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_fact_row,
    md5,
    make_silver_row,
    write_data_folder,
)

QUERIES = find_queries()
A1 = md5("A1")
A2 = md5("A2")
BATCH = "BANK-BATCH-0001"

DIMENSIONS = {
    "dim_customer": [
        {
            "customer_key": A1,
            "account_id": "A1",
            "customer_age": age,
            "customer_occupation": job,
        }
        for age, job in ((47, "Teacher"), (52, "Baker"))
    ],
    "dim_location": [
        {"location_key": md5(n), "location": n} for n in ("Northtown", "Southtown")
    ],
    "dim_transaction_type": [
        {"transaction_type_key": md5("Debit"), "transaction_type": "Debit"}
    ],
    "dim_junk": [
        {"junk_key": md5(f"ATM|{m}"), "channel": "ATM", "merchant_id": m}
        for m in ("M1", "M2")
    ],
}


def at(hour: int, minute: int = 0, day: int = 6) -> datetime:
    return datetime(2026, 5, day, hour, minute)


def make_payment_fact_row(date_key: int | None, amount: float, **overrides) -> dict:
    return make_fact_row("T", date_key=date_key, transaction_amount=amount, **overrides)


def make_silver_transaction(
    transaction_id: str, timestamp: datetime, amount: float = 10.0, **overrides
) -> dict:
    return make_silver_row(
        transaction_id,
        transaction_date=timestamp,
        transaction_amount=amount,
        **overrides,
    )


def make_device_usage_rows(*pairs: str, **overrides) -> list[dict]:
    """Build one bronze row per account-device pair, e.g. "a1" for account "a" on device "1"."""
    return [
        make_bronze_row(p, account_id=p[0], device_id=p[1:], ip_address=p, **overrides)
        for p in pairs
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and the default dimensions."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_data_folder(tmp_path, **DIMENSIONS | tables)
    )


def test_dedup_stats(run):
    rows = [
        make_bronze_row("T"),
        make_bronze_row("T"),
        make_bronze_row("T", channel="Web"),
        make_bronze_row(None),
    ]
    assert_same_rows(
        run("dedup_stats", bronze_transactions=rows), [(BATCH, 4, 2, 2, 1)]
    )


def test_conflicting_duplicates(run):
    rows = [
        make_bronze_row("T"),
        make_bronze_row("T", 2, channel=None, transaction_amount=1.0),
    ] * 2
    rows += [make_bronze_row("U"), make_bronze_row("U", 2, device_id="D2")]
    result = run("conflicting_duplicates", bronze_transactions=rows)
    assert_same_rows(result, [("T", 4, 2, 2, "transaction_amount,channel")])


def test_bronze_column_profile(run):
    values = [("", 0.0), ("né", -0.0), (None, math.nan), ("NÉ", 2.5)]
    rows = [
        make_bronze_row("T", channel=channel, account_balance=balance)
        for channel, balance in values
    ]
    result = run("bronze_column_profile", bronze_transactions=rows)
    assert_same_rows(
        result.filter("column_name IN ('channel', 'account_balance')"),
        [
            ("channel", 1, 0, 1, 3, None, None, 2),
            ("account_balance", 0, 1, 0, 2, 0.0, 2.5, None),
        ],
    )


def test_batch_quality_report(run):
    rows = [
        make_bronze_row(
            None, transaction_amount=math.nan, customer_age=None, transaction_date=None
        ),
        make_bronze_row(
            "T", account_id=None, channel=None, transaction_date="2/30/2026 10:00"
        ),
        make_bronze_row("T", location="", transaction_date="1/1/2031 00:00"),
    ]
    result = run("batch_quality_report", bronze_transactions=rows)
    assert_same_rows(result, [(BATCH, 3, 1, 1, 2, 1, 1, 1, 1)])


def test_late_arrival_report(run):
    rows = [
        make_bronze_row("T", transaction_date=f"5/{day}/2026 23:59")
        for day in (1, 1, 5, 6, 8, 32)
    ]
    result = run("late_arrival_report", bronze_transactions=rows)
    assert_same_rows(result, [(date(2026, 5, 7), 5, 3, 1, 6, 2)])


def test_fact_orphan_keys(run):
    rows = [
        make_fact_row("T"),
        *[make_payment_fact_row(20260230, 1.0, customer_key=None)] * 2,
    ]
    result = run("fact_orphan_keys", fact_published=rows)
    assert_same_rows(result, [("dim_customer", None, 2), ("dim_date", "20260230", 2)])


def test_junk_key_collisions(run):
    key = md5("a|b|c")
    result = run(
        "junk_key_collisions",
        bronze_transactions=[
            make_bronze_row("T"),
            make_bronze_row("T", channel="a|b", merchant_id="c"),
        ],
        dim_junk=[{"junk_key": key, "channel": "a", "merchant_id": "b|c"}],
    )
    assert_same_rows(
        result, [("a|b", "c", key, 2, 1, False), ("a", "b|c", key, 2, 0, True)]
    )


def test_dimension_spelling_variants(run):
    rows = [
        make_bronze_row("T", channel=channel)
        for channel in ("atm", "atm", " ATM", "Web")
    ]
    assert_same_rows(
        run("dimension_spelling_variants", bronze_transactions=rows),
        [("channel", "atm", "atm", 2, "atm"), ("channel", " ATM", "atm", 1, "atm")],
    )


def test_dimension_key_audit(run):
    locations = [{"location_key": key, "location": "Northtown"} for key in ("k", None)]
    assert_same_rows(
        run("dimension_key_audit", dim_location=locations),
        [
            ("dim_customer", A1, "repeated_key", 2),
            ("dim_location", "k", "wrong_key", 1),
            ("dim_location", None, "null_key", 1),
        ],
    )


def test_merge_change_feed(run):
    result = run(
        "merge_change_feed",
        fact_staged=[make_fact_row("T"), make_fact_row("U"), make_fact_row(None)],
        fact_published=[
            make_fact_row("T"),
            make_payment_fact_row(None, 1.0),
            make_fact_row("U"),
            make_fact_row(None),
        ],
    )
    expected_update = ("T", "update", 2, "date_key,transaction_amount")
    assert_same_rows(
        result, [expected_update, ("U", "unchanged", 1, ""), (None, "insert", 0, "")]
    )


def test_silver_fact_reconciliation(run):
    silver_rows = [
        make_silver_row(txn_id) for txn_id in ("lost", "twice", "altered", "fine")
    ]
    fact_rows = [make_fact_row(txn_id) for txn_id in ("new", "twice", "twice", "fine")]
    result = run(
        "silver_fact_reconciliation",
        silver_history=[*silver_rows, make_silver_row("fine", login_attempts=2)],
        fact_published=[*fact_rows, make_fact_row("altered", login_attempts=2)],
    )
    assert_same_rows(
        result,
        [
            ("lost", "missing_in_fact", 1, 0),
            ("new", "missing_in_silver", 0, 1),
            ("twice", "repeated_in_fact", 1, 2),
            ("altered", "measures_differ", 1, 1),
        ],
    )


def test_calendar_coverage(run):
    volumes = dict.fromkeys(range(6, 31), 50) | {10: 3, 15: 20, 20: 4}
    runs = [
        {
            "logical_date": at(6, day=day + 1),
            "run_state": "failed" if day == 10 else "success",
        }
        for day in volumes
    ]
    rows = [
        make_payment_fact_row(20260500 + day, 1.0)
        for day, volume in volumes.items()
        for _ in range(volume)
    ]
    gaps_df = run("calendar_coverage", fact_published=rows, batch_runs=runs).filter(
        "is_gap"
    )
    assert_same_rows(
        gaps_df.select("date_key", "fact_rows", "gap_reason"),
        [(20260510, 3, "no_successful_run"), (20260520, 4, "low_volume")],
    )


def test_calendar_coverage_flags_exactly_the_missed_batches_in_sample_data(
    spark, sample_data
):
    gaps = (
        calendar_coverage(spark, str(sample_data / "sf0.1")).filter("is_gap").collect()
    )
    missed_batches = [88, 89, 120, 121, 122, 203, 340, 341, 342, 365, 477, 508, 533]
    assert sorted(gap.date for gap in gaps) == [
        FIRST_DAY + timedelta(n - 2) for n in missed_batches
    ]


def test_star_flat_extract(run):
    result = run(
        "star_flat_extract",
        fact_published=[make_payment_fact_row(20260509, 1.0, location_key="k")],
    )
    dimension_values = (A1, 47, "Teacher", "Debit", None, "ATM", "M1")
    date_values = (date(2026, 5, 9), "Saturday", True)
    assert_same_rows(
        result, [("T", *date_values, *dimension_values, 1.0, 30, 100.0, 1)]
    )


def test_daily_totals_calendar(run):
    rows = [
        make_payment_fact_row(20261231, 6.0),
        make_payment_fact_row(20261231, math.inf),
        make_payment_fact_row(20270102, 3.0),
        make_payment_fact_row(None, 9.0),
    ]
    assert_same_rows(
        run("daily_totals_calendar", fact_published=rows),
        [
            (date(2026, 12, 31), 2, 6.0, 1, 6.0, 6.0),
            (date(2027, 1, 1), 0, 0.0, 0, 3.0, 0.0),
            (date(2027, 1, 2), 1, 3.0, 1, 3.0, 3.0),
        ],
    )


def test_monthly_type_trend(run):
    rows = [
        make_payment_fact_row(20260105, 2.0),
        make_payment_fact_row(20261205, 4.0),
        make_payment_fact_row(20270105, 10.0),
    ]
    assert_same_rows(
        run("monthly_type_trend", fact_published=rows),
        [
            (2026, 1, "Debit", 1, 2.0, None, None),
            (2026, 12, "Debit", 1, 4.0, None, None),
            (2027, 1, "Debit", 1, 10.0, 2.5, 5.0),
        ],
    )


def test_year_channel_type_cube(run):
    result = run(
        "year_channel_type_cube",
        fact_published=[
            make_payment_fact_row(20260105, 2.0),
            make_payment_fact_row(None, 3.0),
        ],
    )
    groups = list(
        enumerate([("ATM", "Debit"), ("ATM", None), (None, "Debit"), (None, None)])
    )
    assert_same_rows(
        result,
        [(level, 2026, *group, 1, 2.0, 1) for level, group in groups]
        + [(level, None, *group, 1, 3.0, 1) for level, group in groups]
        + [(level + 4, None, *group, 2, 5.0, 1) for level, group in groups],
    )


def test_quarterly_location_ranking(run):
    rows = [
        *[make_payment_fact_row(20260401, 1.0)] * 3,
        make_payment_fact_row(20260630, 3.0, location_key=md5("Southtown")),
    ]
    assert_same_rows(
        run(
            "quarterly_location_ranking",
            fact_published=[*rows, make_fact_row("T", location_key="k")],
        ),
        [
            (2026, 2, "Northtown", 3, 3.0, 1, 0.75),
            (2026, 2, "Southtown", 1, 3.0, 1, 0.25),
        ],
    )


def test_top_merchants_per_channel(run):
    rows = [
        make_payment_fact_row(None, 1.0),
        make_payment_fact_row(1, 2.0, customer_key=A2),
        make_payment_fact_row(1, 5.0, junk_key=md5("ATM|M2")),
    ]
    result = run("top_merchants_per_channel", fact_published=rows)
    assert_same_rows(result, [("ATM", 1, "M2", 1, 1, 5.0), ("ATM", 2, "M1", 2, 2, 3.0)])


def test_age_occupation_totals(run):
    rows = [
        make_payment_fact_row(None, 1.0),
        make_payment_fact_row(1, 2.0),
        make_payment_fact_row(1, 5.0, customer_key=A2),
    ]
    result = run("age_occupation_totals", fact_published=rows)
    assert_same_rows(
        result, [(40, "Teacher", 2, 1, 3.0, 1.5), (None, None, 1, 1, 5.0, 5.0)]
    )


def test_weekday_hour_activity(run):
    rows = [make_silver_transaction("T", at(9, minute)) for minute in (0, 0, 1, 59)] + [
        make_silver_transaction("U", at(0, day=10))
    ]
    result = run("weekday_hour_activity", silver_history=rows)
    assert_same_rows(
        result, [("ATM", 4, 9, 3, 30.0, 0.75), ("ATM", 1, 0, 1, 10.0, 0.25)]
    )


def test_channel_service_levels(run):
    rows = [
        make_fact_row("T", transaction_duration=10 * n, login_attempts=n)
        for n in range(5)
    ]
    result = run("channel_service_levels", fact_published=rows)
    assert_same_rows(result, [(2026, 5, "ATM", 5, 0.6, 4, 20, 40, 40)])


def test_customer_value_scores(run):
    rows = [
        make_payment_fact_row(20260501, 2.0),
        make_payment_fact_row(20260502, 2.0),
        make_payment_fact_row(20260509, 4.0, customer_key=A2),
    ]
    result = run("customer_value_scores", fact_published=rows)
    assert_same_rows(result, [(A1, 7, 2, 4.0, 1, 3, 1), (A2, 0, 1, 4.0, 3, 1, 1)])


def test_cohort_retention(run):
    rows = [
        make_payment_fact_row(20260531, 1.0),
        make_payment_fact_row(20260701, 1.0),
        make_payment_fact_row(20260501, 1.0, customer_key=A2),
    ]
    may = date(2026, 5, 1)
    result = run("cohort_retention", fact_published=rows)
    assert_same_rows(
        result, [(may, 0, 2, 2, 1.0), (may, 1, 2, 0, 0.0), (may, 2, 2, 1, 0.5)]
    )


def test_month_end_balances(run):
    june = datetime(2026, 6, 5)
    july = datetime(2026, 7, 1)
    balances = [
        ("T1", at(9), 9.0),
        ("T2", at(9), 5.0),
        ("T3", june, 0.0),
        ("T4", july, 7.0),
    ]
    rows = [
        make_silver_transaction(txn_id, ts, account_balance=balance)
        for txn_id, ts, balance in balances
    ]
    assert_same_rows(
        run("month_end_balances", silver_history=rows),
        [
            ("A1", date(2026, 5, 31), 5.0, at(9), False),
            ("A1", date(2026, 6, 30), 5.0, at(9), True),
            ("A1", date(2026, 7, 31), 7.0, july, False),
        ],
    )


def test_balance_continuity_breaks(run):
    transactions = [("Debit", 100.0), ("Debit", 90.0), ("Fee", 70.0), ("Credit", 85.0)]
    rows = [
        make_silver_transaction(
            f"T{n}", at(n), transaction_type=txn_type, account_balance=balance
        )
        for n, (txn_type, balance) in enumerate(transactions)
    ]
    result = run("balance_continuity_breaks", silver_history=rows * 2)
    assert_same_rows(result, [("A1", "T3", at(3), "Credit", 10.0, 85.0, 70.0, 80.0)])


def test_account_velocity(run):
    rows = [
        make_silver_transaction("T", at(9, 30), 1.0),
        make_silver_transaction("U", at(10), 2.0),
        make_silver_transaction("V", at(10, 30), 4.0),
    ]
    assert_same_rows(
        run("account_velocity", silver_history=rows * 2),
        [
            ("A1", at(9, 30), 1, 1.0, 1, 1.0),
            ("A1", at(10), 2, 3.0, 2, 3.0),
            ("A1", at(10, 30), 2, 6.0, 3, 7.0),
        ],
    )


@pytest.mark.parametrize("odd_micros", [0, 1])
def test_account_velocity_handles_nulls_nans_and_duplicates_over_multiple_weeks(
    run, odd_micros
):
    start = datetime(1969, 12, 20)
    timestamps = [
        start + timedelta(minutes=30 * n, microseconds=odd_micros * n)
        for n in range(1200)
    ]
    amounts = {ts: float(n % 7) for n, ts in enumerate(timestamps) if n % 5}
    rows = [
        make_silver_transaction(None, ts, amount or float("nan"))
        for ts, amount in amounts.items()
    ]
    invalid_rows = [
        make_silver_transaction("T", None, 1.0),
        make_silver_transaction("T", start, 1.0) | {"account_id": None},
    ]

    def compute_window_totals(window_end: datetime, hours: int) -> tuple[int, float]:
        window_start = window_end - timedelta(hours=hours)
        window_amounts = [
            amount for ts, amount in amounts.items() if window_start < ts <= window_end
        ]
        return len(window_amounts), sum(window_amounts)

    assert_same_rows(
        run("account_velocity", silver_history=rows * 2 + invalid_rows),
        [
            ("A1", ts, *compute_window_totals(ts, 1), *compute_window_totals(ts, 24))
            for ts in amounts
        ],
    )


@pytest.mark.parametrize("earlier", [1e15, 1e30])
def test_account_velocity_precision_is_unaffected_by_large_amount_outside_window(
    run, earlier
):
    rows = [
        make_silver_transaction("T", at(9), earlier),
        make_silver_transaction("U", at(9, day=7), 2_000_000_000.01),
    ]
    latest_row = max(run("account_velocity", silver_history=rows).collect())
    assert (latest_row.amount_1h, latest_row.amount_24h) == (
        2_000_000_000.01,
        2_000_000_000.01,
    )


def test_account_amount_outliers(run):
    rows = [
        make_silver_transaction(f"T{amount}", at(9), float(amount))
        for amount in (*range(1, 10), 105.5)
    ]
    result = run("account_amount_outliers", silver_history=rows)
    assert_same_rows(
        result, [("T105.5", "A1", "Debit", 105.5, 5.5, 0.6745 * 100 / 2.5)]
    )


def test_repeated_charges(run):
    charges = [("T", at(9)), ("T", at(9, 5)), ("U", at(9, 10)), ("V", at(9, 21))]
    result = run(
        "repeated_charges",
        silver_history=[make_silver_transaction(*charge) for charge in charges],
    )
    assert_same_rows(result, [("A1", "M1", 10.0, "U", at(9, 10), "T", 600)])


def test_shared_devices_and_addresses(run):
    rows = [
        *make_device_usage_rows("a1", "b1", "b1", "c2"),
        make_bronze_row("T", account_id="b", device_id="1"),
    ]
    result = run("shared_devices_and_addresses", bronze_transactions=rows)
    assert_same_rows(result, [("device", "1", 2, 3, "b")])


def test_linked_account_groups(run):
    result = run(
        "linked_account_groups",
        bronze_transactions=make_device_usage_rows("c1", "b1", "b2", "a2", "d", "e"),
    )
    linked_accounts = [(account, "a", 3) for account in "abc"]
    assert_same_rows(result, [*linked_accounts, ("d", "d", 1), ("e", "e", 1)])


def test_risk_link_distance(run):
    rows = make_device_usage_rows(
        "y1", "x2", "z", login_attempts=5
    ) + make_device_usage_rows("a1", "a2", "a3", "b3", "c1", "d4")
    flagged_accounts = [(account, 0, account) for account in "xyz"]
    result = run("risk_link_distance", bronze_transactions=rows)
    assert_same_rows(
        result, [*flagged_accounts, ("a", 1, "x"), ("b", 2, "x"), ("c", 1, "y")]
    )
