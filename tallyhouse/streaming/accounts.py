"""Streaming jobs that maintain each account's current balance and activity sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import (
    epoch_micros,
    month_label,
    month_start,
    is_time_in_calendar,
    parse_transaction_time,
)
from tallyhouse.functions.numbers import is_finite, total_amount
from tallyhouse.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ, schema
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import staged, create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import (
    MicroBatch,
    build_foreach_batch_writer,
    build_upsert_writer,
    create_large_state_session,
    replay_as_stream,
)

BALANCES_SCHEMA = schema(
    account_id=TEXT,
    account_balance=DOUBLE,
    transaction_id=TEXT,
    balance_time=TIMESTAMP_NTZ,
)
SESSIONS_SCHEMA = schema(
    account_id=TEXT,
    first_time=TIMESTAMP_NTZ,
    last_time=TIMESTAMP_NTZ,
    transactions=LONG,
    total_amount=DOUBLE,
    max_login_attempts=INT,
)

SESSION_GAP = timedelta(minutes=30)

_MONTH_RANGE_SEPARATOR = "_to_"
_BALANCE_INPUT_COLUMNS = [
    "account_id",
    "account_balance",
    "transaction_id",
    "transaction_date",
    "batch_id",
]
_SESSION_INPUT_COLUMNS = [
    "account_id",
    "transaction_date",
    "transaction_amount",
    "login_attempts",
]


def track_balances(
    bronze: DataFrame, balances: Table, checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that upserts each account's latest balance, regardless of arrival order.

    The state has one row per account, so read ``bronze`` in a session from
    ``create_large_state_session``. Dates outside the calendar range are dropped as typos, since a
    far-future date would block balance updates for years.
    """
    valid_df = bronze.withColumn("balance_time", parse_transaction_time()).filter(
        F.isnotnull("account_id")
        & is_finite("account_balance")
        & is_time_in_calendar(F.col("balance_time"))
    )
    latest_record = F.max(
        F.struct("balance_time", "transaction_id", "batch_id", "account_balance")
    )
    latest_df = valid_df.groupBy("account_id").agg(latest_record.alias("newest"))
    balances_df = latest_df.select("account_id", "newest.*").select(
        BALANCES_SCHEMA.names
    )
    return build_upsert_writer(balances_df, balances, ["account_id"], checkpoint)


def track_sessions(
    silver: DataFrame,
    sessions: Table,
    checkpoint: Location,
    gap: timedelta = SESSION_GAP,
) -> DataStreamWriter:
    """Build a writer that sessionizes each account's activity, splitting on gaps over ``gap``.

    A late row may extend or merge sessions of any age, so the table itself serves as the state. It
    is partitioned by session start and end month, and only the affected partitions are rewritten.
    """
    gap_interval = F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    start = F.col("first_time")
    end = F.col("last_time")
    one_month = F.expr("INTERVAL 1 MONTH")
    affected_months = F.sequence(
        month_start(start - gap_interval), month_start(end + gap_interval), one_month
    )
    partition_value = F.concat_ws(
        _MONTH_RANGE_SEPARATOR, month_label(start), month_label(end)
    )

    def update_sessions(batch: MicroBatch) -> None:
        if batch.is_in(sessions):
            return
        with staged(
            sessions.spark, _build_partial_sessions(batch.rows, gap)
        ) as partial_df:
            months_df = partial_df.select(
                F.explode(affected_months.cast("array<string>"))
            ).distinct()
            partitions = _find_overlapping_partitions(
                sessions.partitions(), [month for (month,) in months_df.collect()]
            )
            merged_df = _merge_partial_sessions(
                sessions.read_partitions(partitions).union(partial_df), gap_interval
            )
            output_df = merged_df.withColumn("months", partition_value).hint(
                "rebalance", "months"
            )
            sessions.replace_partitions(partitions, output_df, "months", batch.marks)

    valid_df = silver.select(_SESSION_INPUT_COLUMNS).dropna(
        subset=["account_id", "transaction_date"]
    )
    return build_foreach_batch_writer(valid_df, checkpoint, update_sessions)


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze as a stream and return the table of current balances.

    Each account's balance comes from its latest transaction by event time, not by arrival order.
    """
    spark = create_large_state_session(spark)
    folder = create_work_folder(spark, "stream-balances")
    balances = Table(folder / "balances", BALANCES_SCHEMA)
    job = partial(track_balances, balances=balances, checkpoint=folder / "checkpoint")
    bronze = read_table(spark, data_dir, "bronze_transactions")
    replay_as_stream(bronze.select(_BALANCE_INPUT_COLUMNS), "batch_id", folder, job)
    return balances.read()


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay silver as a stream and return all sessions, including open ones.

    A session ends after more than 30 minutes of inactivity. Arrival order doesn't matter.
    """
    folder = create_work_folder(spark, "stream-sessions")
    sessions = Table(folder / "sessions", SESSIONS_SCHEMA)
    job = partial(track_sessions, sessions=sessions, checkpoint=folder / "checkpoint")
    silver = read_table(spark, data_dir, "silver_history")
    replay_as_stream(
        silver.select(_SESSION_INPUT_COLUMNS), "transaction_amount", folder, job
    )
    return sessions.read()


def _find_overlapping_partitions(partitions: set[str], months: list[str]) -> set[str]:
    """Return the partitions whose month range includes any of ``months``."""
    ranges = {name: name.split(_MONTH_RANGE_SEPARATOR) for name in partitions}
    return {
        name
        for name, (start, end) in ranges.items()
        if any(start <= m <= end for m in months)
    }


def _build_partial_sessions(df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each account's rows into time buckets of length ``gap``.

    Rows in the same bucket always belong to the same session. This limits skew, since even a hot
    account is reduced to one row per bucket.
    """
    micros = epoch_micros(F.col("transaction_date"))
    bucket_start = micros - F.pmod(micros, F.lit(gap // timedelta(microseconds=1)))
    return (
        df.groupBy("account_id", bucket_start.alias("slot"))
        .agg(
            F.min("transaction_date").alias("first_time"),
            F.max("transaction_date").alias("last_time"),
            F.count("*").alias("transactions"),
            total_amount().alias("total_amount"),
            F.max("login_attempts").alias("max_login_attempts"),
        )
        .drop("slot")
    )


def _merge_partial_sessions(partial_df: DataFrame, gap_interval: Column) -> DataFrame:
    account_window = Window.partitionBy("account_id").orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_df.withColumn(
            "after_pause", F.col("first_time") > previous_end + gap_interval
        )
        .withColumn("session", F.count_if("after_pause").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("transactions").alias("transactions"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_login_attempts").alias("max_login_attempts"),
        )
        .drop("session")
    )
