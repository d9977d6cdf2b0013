"""Streaming aggregations per day and per sliding window.

The state has one row per day, or per 15-minute window and channel, so it grows with the time range
rather than the data volume. Read the input in a session from ``create_small_state_session``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.numbers import finite_or_zero, total_amount
from tallyhouse.quality.bronze import ON_TIME_LAG_DAYS, with_delivery_lag
from tallyhouse.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import (
    MicroBatch,
    build_foreach_batch_writer,
    build_upsert_writer,
    replay_as_stream,
    create_small_state_session,
)

DAILY_TOTALS_SCHEMA = schema(
    transaction_day=DATE,
    on_time_rows=LONG,
    on_time_amount=DOUBLE,
    late_rows=LONG,
    late_amount=DOUBLE,
)
QUARTER_HOUR_TOTALS_SCHEMA = schema(
    start=TIMESTAMP_NTZ,
    channel=TEXT,
    transactions=LONG,
    total_amount=DOUBLE,
    login_retries=LONG,
)

_SLIDE_DURATION = "15 minutes"
_TRAFFIC_INPUT_COLUMNS = [
    "transaction_date",
    "channel",
    "transaction_amount",
    "login_attempts",
]


def total_days(
    bronze: DataFrame, totals: Table, checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that maintains separate on-time and late totals per transaction day."""
    amount = finite_or_zero("transaction_amount")
    measures = []
    for status in ("on_time", "late"):
        has_status = F.col("arrival") == status
        measures += [
            F.count_if(has_status).alias(f"{status}_rows"),
            F.sum(F.when(has_status, amount).otherwise(0.0)).alias(f"{status}_amount"),
        ]
    daily_df = _with_arrival(bronze).groupBy("transaction_day").agg(*measures)

    def overwrite_totals(batch: MicroBatch) -> None:
        totals.replace(batch.rows.filter("on_time_rows + late_rows > 0"))

    return build_foreach_batch_writer(
        daily_df, checkpoint, overwrite_totals
    ).outputMode("complete")


def set_aside(
    bronze: DataFrame, folder: Location, checkpoint: Location
) -> DataStreamWriter:
    """Build a side-output writer for the ``arrival=late`` and ``arrival=unreadable`` partitions."""
    return (
        _with_arrival(bronze)
        .filter("arrival != 'on_time'")
        .writeStream.format("parquet")
        .partitionBy("arrival")
        .options(path=str(folder), checkpointLocation=str(checkpoint))
    )


def total_quarter_hours(
    silver: DataFrame, totals: Table, checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that upserts each channel's totals per 15-minute tumbling window.

    Use ``aggregate_sliding_windows`` to roll these up into sliding windows.
    """
    quarter_hour_df = (
        silver.groupBy(F.window("transaction_date", _SLIDE_DURATION), "channel")
        .agg(
            F.count("*").alias("transactions"),
            total_amount().alias("total_amount"),
            F.count_if(F.col("login_attempts") > 1).alias("login_retries"),
        )
        .select("window.start", *QUARTER_HOUR_TOTALS_SCHEMA.names[1:])
    )
    return build_upsert_writer(
        quarter_hour_df, totals, ["start", "channel"], checkpoint
    )


def aggregate_sliding_windows(
    quarter_hour_df: DataFrame, window_duration: str = "1 hour"
) -> DataFrame:
    """Roll up 15-minute totals into windows that slide every 15 minutes.

    This lets the stream aggregate each row once instead of once per overlapping window.
    """
    measures = QUARTER_HOUR_TOTALS_SCHEMA.names[2:]
    return (
        quarter_hour_df.groupBy(
            F.window("start", window_duration, _SLIDE_DURATION), "channel"
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
        .selectExpr(
            "window.start AS window_start",
            "channel",
            "window.end AS window_end",
            *measures,
        )
    )


def stream_daily_totals_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze as a stream and return the on-time and late totals per transaction day.

    Late rows and rows with an unparseable timestamp are also written to side outputs for follow-up.
    """
    spark = create_small_state_session(spark)
    folder = create_work_folder(spark, "stream-days")
    totals = Table(folder / "totals", DAILY_TOTALS_SCHEMA)
    replay_as_stream(
        read_table(spark, data_dir, "bronze_transactions"),
        "batch_id",
        folder,
        partial(total_days, totals=totals, checkpoint=folder / "totals-checkpoint"),
        partial(
            set_aside, folder=folder / "aside", checkpoint=folder / "aside-checkpoint"
        ),
    )
    return totals.read()


def stream_sliding_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay silver as a stream and return each channel's totals per one-hour sliding window.

    Windows slide every 15 minutes, so each transaction falls into four. Late rows still update
    their windows.
    """
    spark = create_small_state_session(spark)
    folder = create_work_folder(spark, "stream-windows")
    totals = Table(folder / "quarter-hours", QUARTER_HOUR_TOTALS_SCHEMA)
    job = partial(total_quarter_hours, totals=totals, checkpoint=folder / "checkpoint")
    silver = read_table(spark, data_dir, "silver_history")
    replay_as_stream(
        silver.select(_TRAFFIC_INPUT_COLUMNS), "transaction_amount", folder, job
    )
    return aggregate_sliding_windows(totals.read())


def _with_arrival(bronze: DataFrame) -> DataFrame:
    is_late = F.col("lag") > ON_TIME_LAG_DAYS
    arrival_status = (
        F.when(~is_late, "on_time").when(is_late, "late").otherwise("unreadable")
    )
    return with_delivery_lag(bronze).withColumn("arrival", arrival_status)
