"""Tests for warehouse state after load jobs, including failures and reruns."""

import logging
import math
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.batches import FIRST_DAY
from tallyhouse.plans import summary
from tallyhouse.plans.archive import archive_successful_batches
from tallyhouse.plans.backfill import backfill_fact, backfill_star
from tallyhouse.plans.catch_up import catch_up
from tallyhouse.plans.daily import run_day, run_days
from tallyhouse.plans.dimensions import add_new_members
from tallyhouse.plans.extract import extract_batch_files
from tallyhouse.plans.schedule import pending_batches
from tallyhouse.plans.silver import append_to_silver, clean, compact
from tallyhouse.plans.star import CUSTOMER, JUNK, calendar
from tallyhouse.plans.transform import transform
from tallyhouse.quality.landing import landing_quarantine
from tallyhouse.quality.members import fact_orphan_keys
from tallyhouse.schemas import BATCH_RUNS, BRONZE, FACT, COLUMN_TO_FEED_NAME, SILVER
from tallyhouse.sources import landing
from tallyhouse.sources.bronze import Deliveries
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_fact_row,
    list_files,
    make_df,
    write_landing_batch,
    md5,
    collect_sorted_rows,
    make_silver_row,
)

SECOND_DAY = FIRST_DAY + timedelta(1)


def land_two_days(warehouse: Warehouse) -> Warehouse:
    """Land two daily batches. The second updates T1 and A1's age, and adds an account and a location."""
    write_landing_batch(
        warehouse,
        1,
        make_bronze_row("T1"),
        make_bronze_row("T1"),
        make_bronze_row("T2"),
        make_bronze_row(None),
    )
    write_landing_batch(
        warehouse,
        2,
        make_bronze_row("T1", 2, transaction_amount=None, customer_age=41),
        make_bronze_row("T3", 2, account_id="A2", location="Southtown"),
        make_bronze_row(None, 2),
    )
    return warehouse


def extract_two_days(warehouse: Warehouse) -> None:
    extract_batch_files(
        warehouse.bronze,
        landing.list_deliveries(land_two_days(warehouse).landing).values(),
    )


def make_batch_runs_df(spark, *states: str):
    first_run_time = datetime(2026, 5, 7, 6)
    runs = [
        (n, first_run_time + timedelta(n), "scheduled", state)
        for n, state in enumerate(states)
    ]
    return make_df(spark, BATCH_RUNS, runs)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse after two successful daily loads."""
    warehouse = land_two_days(
        Warehouse(Location(spark, tmp_path_factory.mktemp("loaded")))
    )
    assert [run_day(warehouse, day) for day in (FIRST_DAY, SECOND_DAY)] == [
        "loaded",
        "loaded",
    ]
    return warehouse


def test_run_day_raises_on_missing_batch_file(loaded):
    with pytest.raises(FileNotFoundError, match="bank_batch_1000.json"):
        run_day(loaded, FIRST_DAY + timedelta(999))


def test_checks_read_warehouse_landing_zone_and_ledger(spark, warehouse):
    run_day(land_two_days(warehouse), FIRST_DAY)
    extract_two_days(warehouse)
    root = str(warehouse.root)
    assert collect_sorted_rows(pending_batches(spark, root)) == [
        ("BANK-BATCH-0002", 3, 0, 0)
    ]
    assert collect_sorted_rows(
        landing_quarantine(spark, root).select("file_name", "reason")
    ) == [
        ("bank_batch_0001.json", "missing_id"),
        ("bank_batch_0002.json", "missing_id"),
    ]


def test_silver_deduplication_keeps_entire_latest_record_and_logs_counts(
    spark, warehouse, caplog
):
    rows = [
        make_bronze_row("T1", 1, location="Zeetown"),
        make_bronze_row(
            "T1", 2, location=None, transaction_amount=math.nan, customer_age=None
        ),
        make_bronze_row(
            "t1", 1, account_id=None, channel="", transaction_date="5/6/2026 9:30"
        ),
    ]
    with caplog.at_level(logging.INFO, "tallyhouse"):
        append_to_silver(
            warehouse.silver, Deliveries.named("f", make_df(spark, BRONZE, rows))
        )
    assert "3 rows before duplicate removal, 2 after" in caplog.text
    assert_same_rows(
        warehouse.silver.read(),
        [
            make_silver_row(
                "T1", location="Unknown", transaction_amount=0.0, customer_age=0
            ),
            make_silver_row("t1", account_id=None, channel="", transaction_date=None),
        ],
    )


def test_dimension_members_are_inserted_once_and_never_updated(spark, warehouse):
    def load_dimension(dimension, *rows) -> int:
        cleaned_df = clean(make_df(spark, BRONZE, rows))
        return add_new_members(warehouse.gold, dimension, cleaned_df).row_count

    initial_rows = [
        make_bronze_row("T2", 1, customer_age=30),
        make_bronze_row("T1", 2),
        make_bronze_row(None, 1),
    ]
    assert (
        load_dimension(CUSTOMER, *initial_rows, make_bronze_row("T3", account_id=None))
        == 1
    )
    colliding_keys = [("a|b", "c"), ("a", "b|c")]
    assert (
        load_dimension(
            JUNK,
            *(
                make_bronze_row("T", channel=c, merchant_id=m)
                for c, m in colliding_keys
            ),
        )
        == 1
    )

    files_before = list_files(warehouse.root)
    assert (
        load_dimension(
            CUSTOMER,
            make_bronze_row("T0", customer_age=99),
            make_bronze_row("T3", account_id=None),
        )
        == 0
    )
    assert list_files(warehouse.root) == files_before
    assert collect_sorted_rows(warehouse.gold["dim_customer"].read()) == [
        (md5("A1"), "A1", 30, "Teacher")
    ]
    assert collect_sorted_rows(warehouse.gold["dim_junk"].read()) == [
        (md5("a|b|c"), "a", "b|c")
    ]


def test_date_dimension_spans_twelve_years(spark):
    days = {row[0]: row for row in collect_sorted_rows(calendar(spark))}
    assert (len(days), min(days), max(days)) == (4383, 20190101, 20301231)
    assert days[20210103] == (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        3,
        "Sunday",
        1,
        53,
        1,
        True,
    )


def test_archive_moves_successful_batches_once(spark, warehouse):
    extract_two_days(warehouse)
    rows_before = collect_sorted_rows(warehouse.bronze.live().rows)
    runs_df = make_batch_runs_df(spark, "success", "failed")
    assert archive_successful_batches(warehouse.bronze, runs_df) == [
        "bank_batch_0001.json"
    ]
    assert archive_successful_batches(warehouse.bronze, runs_df) == []
    assert collect_sorted_rows(warehouse.bronze.archived().rows) == rows_before[:4]
    assert collect_sorted_rows(warehouse.bronze.live().rows) == rows_before[4:]


def test_archive_raises_when_move_fails(spark, warehouse):
    extract_two_days(warehouse)
    (
        warehouse.root / "bronze" / "archive" / "file_name=bank_batch_0001.json"
    ).write_text("")
    with pytest.raises(FileExistsError):
        archive_successful_batches(
            warehouse.bronze, make_batch_runs_df(spark, "success")
        )
    assert warehouse.bronze.live().rows.count() == 7


def test_backfill_inserts_only_missing_rows(spark, warehouse):
    fact_table = warehouse.published.fact
    existing_rows = [make_fact_row("T1", login_attempts=3), make_fact_row(None)]
    fact_table.replace(make_df(spark, FACT, existing_rows))
    silver_df = make_df(
        spark,
        SILVER,
        [make_silver_row("T1"), make_silver_row("T2"), make_silver_row(None)],
    )
    assert [backfill_fact(fact_table, silver_df).count() for _ in range(2)] == [1, 0]
    assert_same_rows(fact_table.read(), [*existing_rows, make_fact_row("T2")])


def test_backfill_inserts_referenced_dimension_members(spark, warehouse):
    run_days(land_two_days(warehouse), through=FIRST_DAY)
    missing_rows = [
        make_silver_row(
            "T8",
            account_id="A9",
            customer_age=21,
            transaction_date=datetime(2026, 5, 2),
        ),
        make_silver_row(
            "T9",
            account_id="A9",
            customer_age=20,
            transaction_date=datetime(2026, 5, 1),
        ),
    ]
    warehouse.silver.append(make_df(spark, SILVER, missing_rows))
    backfill_star(warehouse)
    assert fact_orphan_keys(spark, str(warehouse.root)).isEmpty()

    assert run_days(warehouse) == {FIRST_DAY: "already finished", SECOND_DAY: "loaded"}
    assert (md5("A9"), "A9", 20, "Teacher") in collect_sorted_rows(
        warehouse.published["dim_customer"].read()
    )


def test_compaction_partitions_silver_by_month_and_preserves_commit_markers(
    spark, warehouse
):
    june_row = make_silver_row("T1", transaction_date=datetime(2026, 6, 30, 23, 59))
    rows = [
        make_silver_row("T1"),
        june_row,
        make_silver_row("T2", transaction_date=None),
    ]
    silver_table = warehouse.silver
    silver_table.append(make_df(spark, SILVER, rows * 2), {"file": True})
    pre_compaction_df = silver_table.read()

    compact(silver_table)
    assert pre_compaction_df.count() == 6 and silver_table.version().marks == {
        "file": True
    }
    assert_same_rows(silver_table.read_partitions(["2026-06-01"]), [june_row])
    assert compact(silver_table).filter("rows_before != rows_after").isEmpty()
    assert_same_rows(silver_table.read(), rows)


def test_summary_refresh_updates_only_affected_days(spark, folder):
    fact_df = make_df(
        spark, FACT, [make_fact_row(f"T{day}", date_key=day) for day in (1, 2, None)]
    )
    summary_table = Table(folder, summary.SUMMARY_SCHEMA)
    summary_table.replace(
        summary.summarise_by_day(fact_df).withColumn(
            "transactions", F.lit(-1).cast("long")
        )
    )
    summary.refresh_summary(
        summary_table,
        fact_df,
        make_df(spark, FACT, [make_fact_row("T2", date_key=None)]),
    )
    assert_same_rows(
        summary_table.read(), [(1, -1, 10.0), (2, 0, 0.0), (None, 2, 20.0)]
    )
