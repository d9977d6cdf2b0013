"""Totals by day, month, quarter and year. Non-finite amounts are treated as 0."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_key
from tallyhouse.functions.numbers import round_to_cents, total_amount
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.star import join_calendar
from tallyhouse.sources.snapshot import read_table


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Compute gap-filled daily totals, with a 7-day moving average and year-to-date amount."""
    active_days = (
        join_calendar(fact)
        .groupBy(F.col("date").alias("active_day"))
        .agg(
            F.count("*").alias("transactions"),
            total_amount().alias("total_amount"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )
    # Unpartitioned windows are safe here: the input has at most one row per calendar day.
    next_active_day = F.lead("active_day").over(Window.orderBy("active_day"))
    rolling_7d_window = Window.orderBy("date").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(F.year("date")).orderBy("date")

    is_active = F.col("date") == F.col("active_day")
    measures = active_days.columns[1:]
    return (
        active_days.withColumn(
            "until", F.coalesce(next_active_day - 1, F.col("active_day"))
        )
        .withColumn("date", F.explode(F.sequence("active_day", "until")))
        .select(
            "date",
            *[F.when(is_active, F.col(m)).otherwise(0).alias(m) for m in measures]
        )
        .withColumn("amount_7d_mean", F.avg("total_amount").over(rolling_7d_window))
        .withColumn("amount_ytd", F.sum("total_amount").over(ytd_window))
    )


def compute_monthly_trend(fact: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Compute monthly totals per type, with month-over-month and year-over-year ratios."""
    monthly_totals = (
        skew_aware_join(join_calendar(fact), type_dim, ["transaction_type_key"])
        .groupBy(
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            "transaction_type",
        )
        .agg(
            F.count("*").alias("transactions"),
            round_to_cents(total_amount()).alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("transaction_type").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def ratio_to_prior(lag_months: int):
        prior_amount = F.max("total_amount").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("total_amount", prior_amount)

    return monthly_totals.withColumns(
        {
            "ratio_to_prior_month": ratio_to_prior(1),
            "ratio_to_prior_year": ratio_to_prior(12),
        }
    )


def rank_locations(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Rank known locations by amount within each quarter and add their share of transactions."""
    totals = (
        skew_aware_join(join_calendar(fact), location_dim, ["location_key"], "inner")
        .groupBy(
            F.year("date").alias("year"), F.quarter("date").alias("quarter"), "location"
        )
        .agg(
            F.count("*").alias("transactions"),
            round_to_cents(total_amount()).alias("total_amount"),
        )
    )
    quarter_window = Window.partitionBy("year", "quarter")
    return totals.withColumns(
        {
            "amount_rank": F.rank().over(
                quarter_window.orderBy(F.desc("total_amount"))
            ),
            "transaction_share": F.col("transactions")
            / F.sum("transactions").over(quarter_window),
        }
    )


def compute_subtotals(
    fact: DataFrame, junk_dim: DataFrame, type_dim: DataFrame
) -> DataFrame:
    """Compute a cube of totals and exact distinct customer counts over year, channel and type.

    The fact is pre-aggregated to one row per customer, year, channel and type, so only those rows
    are expanded into the eight grouping sets.
    """
    cube_cols = ["year", "channel", "transaction_type"]
    with_channel = skew_aware_join(fact, junk_dim, ["junk_key"])
    customer_totals = (
        skew_aware_join(
            with_channel, type_dim, ["transaction_type_key"], keys_from=fact
        )
        .withColumn("year", F.year(date_from_key()))
        .groupBy(*cube_cols, "customer_key")
        .agg(F.count("*").alias("rows"), total_amount().alias("amount"))
    )
    return (
        customer_totals.cube(cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("rows").alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("customer_key").alias("customers"),
        )
        .select(
            "grouping_level", *cube_cols, "transactions", "total_amount", "customers"
        )
    )


def daily_totals_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals for the full date range of the published fact.

    Days without rows are zero-filled so that charts and the 7-day moving average don't skip them.
    Rows whose date key is not in the calendar are excluded.
    """
    return compute_daily_totals(read_table(spark, data_dir, "fact_published"))


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly totals and trends per transaction type in the published fact.

    A ratio is null if the comparison month has no rows of that type or a total of 0. Orphan keys
    are grouped under a single null type.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return compute_monthly_trend(
        fact, read_table(spark, data_dir, "dim_transaction_type")
    )


def quarterly_location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarterly ranking of locations in the published fact.

    Ties share a rank. Rows without a matching location or date are excluded from both the ranking
    and the shares.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return rank_locations(fact, read_table(spark, data_dir, "dim_location"))


def year_channel_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals from the published fact by year, channel and type, with all subtotals.

    A null marks a subtotal if the column's bit is set in ``grouping_level``: 4 for year, 2 for
    channel and 1 for type. Otherwise it represents orphan keys.
    """
    return compute_subtotals(
        read_table(spark, data_dir, "fact_published"),
        read_table(spark, data_dir, "dim_junk"),
        read_table(spark, data_dir, "dim_transaction_type"),
    )
