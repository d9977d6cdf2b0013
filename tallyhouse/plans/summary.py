"""Build the daily summary table of the published fact and refresh it after a merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_to_cents, total_amount
from tallyhouse.operators.bloom import bloom_might_contain
from tallyhouse.schemas import DOUBLE, INT, LONG, schema
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table

SUMMARY_SCHEMA = schema(date_key=INT, transactions=LONG, total_amount=DOUBLE)


def summarise_by_day(fact_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per date key. Null keys form their own group."""
    return fact_df.groupBy("date_key").agg(
        F.count("*").alias("transactions"),
        round_to_cents(total_amount()).alias("total_amount"),
    )


def refresh_summary(
    summary_table: Table, pre_merge_df: DataFrame, staged_df: DataFrame
) -> None:
    """Upsert the totals of the days affected by staged rows. A day left with no rows shows zeros.

    The fact table is scanned once and pre-aggregated by day, except for the few rows whose ID may
    be staged according to a Bloom filter. Totals are recomputed rather than adjusted by deltas, so
    errors don't accumulate across merges and the refresh is idempotent.
    """
    join_key = "transaction_id"

    def aggregate_totals(df: DataFrame, id_col: Column, alias: str) -> DataFrame:
        totals = F.struct(
            "date_key", F.count("*").alias("rows"), total_amount().alias("amount")
        )
        return (
            df.groupBy("date_key", id_col.alias(join_key))
            .agg(totals.alias(alias))
            .drop("date_key")
        )

    old_df = aggregate_totals(
        pre_merge_df,
        F.when(bloom_might_contain(staged_df, join_key), F.col(join_key)),
        "old",
    )
    contributions_sql = """CASE
        WHEN new IS NULL THEN array((old.date_key, old.rows, old.amount, false))
        WHEN old IS NULL THEN array((new.date_key, new.rows, new.amount, true))
        ELSE array(
            (old.date_key, 0L AS rows, 0D AS amount, true),
            (new.date_key, old.rows, old.rows * new.amount AS amount, true)
        )
    END"""
    daily_df = (
        old_df.join(
            aggregate_totals(staged_df, F.col(join_key), "new"), join_key, "full"
        )
        .selectExpr(
            f"inline({contributions_sql}) AS (date_key, rows, amount, is_touched)"
        )
        .groupBy("date_key")
        .agg(
            F.sum("rows").alias("transactions"),
            round_to_cents(F.sum("amount")).alias("total_amount"),
            F.bool_or("is_touched").alias("is_touched"),
        )
    )
    summary_table.stage_and_upsert(
        daily_df.filter("is_touched").drop("is_touched"), "struct(date_key)"
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published fact's daily summary, then refresh it with the staged fact.

    Returns one row per date key with the totals before and after the refresh. A correction that
    changes a transaction's date affects two days.
    """
    fact_df = read_table(spark, data_dir, "fact_published")
    summary_table = Table(create_work_folder(spark, "daily-summary"), SUMMARY_SCHEMA)
    summary_table.replace(summarise_by_day(fact_df))
    before_df = summary_table.read().toDF("day", "rows_before", "amount_before")
    refresh_summary(summary_table, fact_df, read_table(spark, data_dir, "fact_staged"))
    after_df = summary_table.read().toDF("date_key", "rows_after", "amount_after")
    return after_df.join(
        before_df, F.col("date_key").eqNullSafe(F.col("day")), "left"
    ).select(
        "date_key",
        F.zeroifnull("rows_before").alias("rows_before"),
        F.zeroifnull("amount_before").alias("amount_before"),
        "rows_after",
        "amount_after",
    )
