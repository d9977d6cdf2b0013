"""Channel reports: top merchants, activity by weekday and hour, and service levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_to_cents, total_amount
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.operators.quantiles import nearest_rank_percentile
from tallyhouse.plans.star import join_calendar
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table

DURATION_PERCENTILES = (50, 95, 99)


def get_top_merchants(
    fact: DataFrame, junk_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each channel's top merchants by total amount, breaking ties by lowest merchant ID."""
    totals = (
        skew_aware_join(fact, junk_dim, ["junk_key"], "inner")
        .groupBy("channel", "merchant_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("customer_key").alias("customers"),
            round_to_cents(total_amount()).alias("total_amount"),
        )
    )
    rank_window = Window.partitionBy("channel").orderBy(
        F.desc("total_amount"), "merchant_id"
    )
    rank = F.row_number().over(rank_window).alias("merchant_rank")
    return totals.select("channel", rank, *totals.columns[1:]).filter(
        F.col("merchant_rank") <= top_n
    )


def compute_weekday_hour_activity(silver: DataFrame) -> DataFrame:
    """Aggregate by channel, weekday (1 is Sunday) and hour, after dropping exact duplicates."""
    event_time = F.col("transaction_date")
    hourly_totals = (
        silver.filter(event_time.isNotNull())
        .distinct()
        .groupBy(
            "channel",
            F.dayofweek(event_time).alias("day_of_week"),
            F.hour(event_time).alias("hour"),
        )
        .agg(F.count("*").alias("transactions"), total_amount().alias("total_amount"))
    )
    channel_total = F.sum("transactions").over(Window.partitionBy("channel"))
    return hourly_totals.withColumn(
        "channel_share", F.col("transactions") / channel_total
    )


def compute_service_levels(fact: DataFrame, junk_dim: DataFrame) -> DataFrame:
    """Compute the login retry rate and exact duration percentiles per month and channel.

    A duration of 0 means missing and is excluded from the percentiles. They are computed from a
    histogram to avoid shuffling all of a month's rows into a single partition.
    """
    group_cols = ["year", "month", "channel"]
    histogram = checkpoint(
        skew_aware_join(join_calendar(fact), junk_dim, ["junk_key"])
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(*group_cols, F.col("transaction_duration").alias("duration"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("transaction_duration") > 0).alias("timed"),
            F.count_if(F.col("login_attempts") > 1).alias("retried"),
        )
    )
    return (
        with_running_total(histogram, group_cols, ["duration"], "timed")
        .groupBy(group_cols)
        .agg(
            F.sum("rows").alias("transactions"),
            (F.sum("retried") / F.sum("rows")).alias("retry_share"),
            F.sum("timed").alias("timed_rows"),
            *[
                nearest_rank_percentile("duration", p).alias(f"duration_p{p}")
                for p in DURATION_PERCENTILES
            ],
        )
    )


def top_merchants_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten merchants per channel in the published fact.

    Merchants are ranked by all-time total amount. Each row includes the distinct customer count.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return get_top_merchants(fact, read_table(spark, data_dir, "dim_junk"))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly channel activity from silver, since the fact has no time of day.

    Returns one row per channel, weekday and hour, with its share of the channel's transactions.
    """
    return compute_weekday_hour_activity(read_table(spark, data_dir, "silver_history"))


def channel_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly duration percentiles and login retry rates per channel in the published fact.

    A retry is a transaction that took more than one login attempt. The percentiles are exact.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return compute_service_levels(fact, read_table(spark, data_dir, "dim_junk"))
