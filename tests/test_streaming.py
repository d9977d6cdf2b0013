"""Tests for the streaming jobs under failures, replays and out-of-order arrival."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.schedule import pending_batches
from tallyhouse.quality.duplicates import dedup_stats
from tallyhouse.quality.members import fact_orphan_keys
from tallyhouse.schemas import BRONZE, SILVER
from tallyhouse.sources.landing import write_deliveries
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import accounts, load, totals
from tallyhouse.streaming.base import run_until_caught_up, create_small_state_session
from tallyhouse.streaming.ingest import LandingStream
from tallyhouse.streaming.warehouse import load_new_files
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_fact_row,
    make_df,
    write_landing_batch,
    md5,
    collect_sorted_rows,
    make_silver_row,
)


def delete_last_commit(checkpoint) -> None:
    """Simulate a crash after the sink write but before the checkpoint commit."""
    commits_dir = Path(str(checkpoint), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def checkpoint(folder):
    return folder / "checkpoint"


@pytest.fixture
def feed(spark, folder, checkpoint):
    """Return a function that runs a streaming job on each batch, then replays the last one."""

    def run_with_replay(job, schema, *batches: list[dict]) -> None:
        def read_stream():
            return spark.readStream.schema(schema).parquet(str(folder / "inbox"))

        for rows in batches:
            make_df(spark, schema, rows).write.mode("append").parquet(
                str(folder / "inbox")
            )
            run_until_caught_up(job(read_stream()))
        delete_last_commit(checkpoint)
        run_until_caught_up(job(read_stream()))

    return run_with_replay


def at(hour: int, minute: int) -> datetime:
    return datetime(2026, 5, 6, hour, minute)


def test_ingest_processes_one_file_per_batch_exactly_once_and_archives(
    warehouse, checkpoint
):
    stream = LandingStream(warehouse.landing, warehouse.root)
    for batch in (1, 2):
        write_landing_batch(
            warehouse, batch, make_bronze_row("T", batch), make_bronze_row("T", batch)
        )
    (stream.zone / "bank_batch_0001.json").move_to(
        stream.intake / "bank_batch_0001.json"
    )
    run_until_caught_up(stream.writer())
    delete_last_commit(checkpoint)
    write_landing_batch(warehouse, 3, make_bronze_row("T", 3))
    stream.ingest_arrived()

    expected = {
        "bank_batch_0001.json": 2,
        "bank_batch_0002.json": 2,
        "bank_batch_0003.json": 1,
    }
    assert (
        dict(collect_sorted_rows(stream.read().groupBy("file_name").count()))
        == expected
    )
    assert (checkpoint / "commits").names() == ["0", "1", "2"]
    assert stream.archive.names() == list(expected) and stream.zone.names() == []


def test_multipart_delivery_is_ingested_as_one_micro_batch(
    spark, warehouse, checkpoint
):
    lines_df = spark.range(96, numPartitions=4).selectExpr(
        "hex(id % 8) file_name", "'{}' line_text"
    )
    for predicate in ("file_name < '4'", "file_name >= '4'"):
        write_deliveries(lines_df.filter(predicate), warehouse.landing)
        stream = LandingStream(warehouse.landing, warehouse.root)
        stream.ingest_arrived()
    assert len((stream.archive / "file_name=0").names()) == 4
    assert len((checkpoint / "commits").names()) == 8
    assert collect_sorted_rows(stream.read().groupBy("file_name").count()) == [
        (str(n), 12) for n in range(8)
    ]


def test_reused_file_name_raises_and_preserves_file(warehouse):
    stream = LandingStream(warehouse.landing, warehouse.root)
    write_landing_batch(warehouse, 1, make_bronze_row("T1"))
    stream.ingest_arrived()
    conflicting_file = write_landing_batch(warehouse, 1, make_bronze_row("T2"))
    with pytest.raises(FileExistsError):
        stream.ingest_arrived()
    assert conflicting_file.exists() and stream.read().count() == 1


def test_silver_appends_corrections_and_drops_duplicates(feed, warehouse, checkpoint):
    feed(
        lambda bronze_df: load.append_new_rows(bronze_df, warehouse.silver, checkpoint),
        BRONZE,
        [make_bronze_row("T1"), make_bronze_row(None, transaction_date="")],
        [make_bronze_row("T1", 2), make_bronze_row(None, 2, transaction_date=None)],
        [make_bronze_row("T1", 3, customer_age=41)],
    )
    versions = [make_silver_row("T1"), make_silver_row("T1", customer_age=41)]
    assert_same_rows(
        warehouse.silver.read(),
        [*versions, make_silver_row(None, transaction_date=None)],
    )


def test_batch_reads_only_matching_silver_month_partition(feed, warehouse, checkpoint):
    job = partial(load.append_new_rows, silver=warehouse.silver, checkpoint=checkpoint)
    feed(
        job,
        BRONZE,
        [
            make_bronze_row("T1"),
            make_bronze_row("T2", transaction_date="6/1/2026 00:00"),
        ],
    )
    # Deliberately corrupt the June partition so that any read of it fails.
    [june_file] = Path(str(warehouse.root)).glob("silver/*/month=2026-06-01/*.parquet")
    june_file.write_text("not parquet")

    feed(job, BRONZE, [make_bronze_row("T1", 2), make_bronze_row("T3", 2)])
    may_df = warehouse.silver.read_partitions(["2026-05-01"])
    assert_same_rows(may_df, [make_silver_row("T1"), make_silver_row("T3")])


def test_older_version_does_not_overwrite_newer_version(feed, warehouse, folder):
    job = load.FactStream(warehouse.published.fact, folder)
    feed(
        job.writer,
        BRONZE,
        [make_bronze_row("T1", 5, transaction_amount=5.0), make_bronze_row("T2", 1)],
        [
            make_bronze_row("T1", 4),
            make_bronze_row("T2", 2, transaction_amount=2.0),
            make_bronze_row(None),
        ],
    )
    assert_same_rows(
        job.fact.read(),
        [
            make_fact_row("T1", transaction_amount=5.0),
            make_fact_row("T2", transaction_amount=2.0),
        ],
    )
    assert_same_rows(job.quarantine.read(), [make_bronze_row(None)])
    job.compact()
    assert job.versions.read().count() == 2


@pytest.mark.parametrize("batch_id", ["BANK-BATCH-0001", None])
def test_versions_with_same_batch_id_are_compared_across_micro_batches(
    feed, warehouse, folder, batch_id
):
    job = load.FactStream(warehouse.published.fact, folder)
    versions = [
        make_bronze_row("T", batch_id=batch_id, transaction_amount=x)
        for x in (9.0, 1.0)
    ]
    feed(job.writer, BRONZE, *([version] for version in versions))
    assert_same_rows(job.fact.read(), [make_fact_row("T", transaction_amount=9.0)])


def test_dimension_members_are_inserted_once_and_never_updated(
    feed, warehouse, checkpoint
):
    feed(
        lambda bronze_df: load.insert_members(bronze_df, warehouse.gold, checkpoint),
        BRONZE,
        [make_bronze_row("T1")],
        [
            make_bronze_row("T0", customer_age=20),
            make_bronze_row("T2", account_id="A2"),
        ],
    )
    assert_same_rows(
        warehouse.gold["dim_customer"].read(),
        [(md5(a), a, 40, "Teacher") for a in ("A1", "A2")],
    )


def test_late_row_merges_two_sessions(feed, folder, checkpoint):
    def make_rows(*timestamps):
        return [make_silver_row("T", transaction_date=ts) for ts in timestamps]

    sessions = Table(folder / "sessions", accounts.SESSIONS_SCHEMA)
    feed(
        lambda silver_df: accounts.track_sessions(silver_df, sessions, checkpoint),
        SILVER,
        make_rows(at(9, 0), at(10, 0), at(10, 31)),
        make_rows(at(9, 30)),
    )
    assert_same_rows(
        sessions.read(),
        [
            ("A1", at(9, 0), at(10, 0), 3, 30.0, 1),
            ("A1", at(10, 31), at(10, 31), 1, 10.0, 1),
        ],
    )


def test_batch_rewrites_only_affected_session_partitions(feed, folder, checkpoint):
    def run_and_get_paths(*timestamps: datetime) -> set[str]:
        job = partial(accounts.track_sessions, sessions=sessions, checkpoint=checkpoint)
        feed(
            job,
            SILVER,
            [make_silver_row("T", transaction_date=ts) for ts in timestamps],
        )
        return set(sessions.version().paths)

    sessions = Table(folder / "sessions", accounts.SESSIONS_SCHEMA)
    june_start = datetime(2026, 6, 1)
    april = datetime(2026, 4, 10)
    may_end = datetime(2026, 5, 31, 23, 40)
    [unchanged_path] = (
        run_and_get_paths(april, may_end)
        & run_and_get_paths(june_start)
        & run_and_get_paths(at(9, 0))
    )
    assert unchanged_path.endswith("2026-04-01")
    assert_same_rows(
        sessions.read().select("first_time", "last_time"),
        [(april, april), (at(9, 0), at(9, 0)), (may_end, june_start)],
    )


def test_late_row_does_not_overwrite_latest_balance(feed, folder, checkpoint):
    balances = Table(folder / "balances", accounts.BALANCES_SCHEMA)
    feed(
        lambda bronze_df: accounts.track_balances(bronze_df, balances, checkpoint),
        BRONZE,
        [make_bronze_row("T1")],
        [
            make_bronze_row("T2", transaction_date="5/6/2026 09:29"),
            make_bronze_row("T3", account_id="A2"),
        ],
    )
    assert_same_rows(
        balances.read(),
        [("A1", 100.0, "T1", at(9, 30)), ("A2", 100.0, "T3", at(9, 30))],
    )


def test_replayed_micro_batch_is_counted_once_in_sliding_windows(
    feed, folder, checkpoint
):
    quarter_hour_totals = Table(folder / "quarters", totals.QUARTER_HOUR_TOTALS_SCHEMA)
    feed(
        lambda silver_df: totals.total_quarter_hours(
            silver_df, quarter_hour_totals, checkpoint
        ),
        SILVER,
        [make_silver_row("T1", transaction_date=at(10, 0))],
        [make_silver_row("T2", transaction_date=at(9, 15))],
    )
    windows_df = totals.aggregate_sliding_windows(quarter_hour_totals.read()).select(
        "window_start", "transactions"
    )
    counts = dict(collect_sorted_rows(windows_df))
    assert (len(counts), sum(counts.values()), counts[at(9, 15)]) == (7, 8, 2)


def test_late_and_unparseable_rows_are_written_to_side_outputs_once(
    spark, feed, folder, checkpoint
):
    feed(
        lambda bronze_df: totals.set_aside(bronze_df, folder / "aside", checkpoint),
        BRONZE,
        [make_bronze_row("on time"), make_bronze_row("no date", transaction_date="")],
        [make_bronze_row("late", transaction_date="5/5/2026 23:59")],
    )
    side_output_df = spark.read.parquet(str(folder / "aside")).select(
        "transaction_id", "arrival"
    )
    assert collect_sorted_rows(side_output_df) == [
        ("late", "late"),
        ("no date", "unreadable"),
    ]


def test_streaming_session_inherits_config_without_modifying_parent(spark, configure):
    settings = {
        "spark.sql.shuffle.partitions": "5000",
        "spark.tallyhouse.sliceRows": "7",
    }
    configure(settings)
    assert list(map(create_small_state_session(spark).conf.get, settings)) == [
        "16",
        "7",
    ]
    assert list(map(spark.conf.get, settings)) == ["5000", "7"]


def test_stream_failure_propagates_to_caller(feed, folder, checkpoint):
    job = partial(
        totals.total_days, totals=Table(folder / "wrong", SILVER), checkpoint=checkpoint
    )
    with pytest.raises(StreamingQueryException, match="columns missing"):
        feed(job, BRONZE, [make_bronze_row("T")])


def test_streams_load_warehouse_end_to_end(spark, warehouse):
    write_landing_batch(warehouse, 1, make_bronze_row("T1"), make_bronze_row("T2"))
    load_new_files(warehouse)
    write_landing_batch(
        warehouse,
        2,
        make_bronze_row("T1", 2, account_id="A2"),
        make_bronze_row("T2", 2),
    )
    load_new_files(warehouse)

    expected = [make_fact_row("T1", customer_key=md5("A2")), make_fact_row("T2")]
    assert_same_rows(warehouse.published.fact.read(), expected)
    assert warehouse.silver.read().count() == 3
    assert fact_orphan_keys(spark, str(warehouse.root)).isEmpty()
    assert dedup_stats(spark, str(warehouse.root)).count() == 2
    assert pending_batches(spark, str(warehouse.root)).isEmpty()
