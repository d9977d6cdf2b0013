"""Data quality profiles of the bronze layer by column, batch and delivery date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    parse_delivery_time,
    is_time_in_calendar,
    parse_transaction_time,
)
from tallyhouse.functions.numbers import is_finite
from tallyhouse.schemas import CATEGORY_COLUMNS, NUMERIC_COLUMNS, TEXT
from tallyhouse.sources.snapshot import read_table

# Each batch contains the previous day's transactions, so a lag of up to one day is on time.
ON_TIME_LAG_DAYS = 1


def profile_columns(df: DataFrame) -> DataFrame:
    """Return missing and exact distinct counts, range and max length per string or numeric column.

    Columns are unpivoted so that they share one scan and one aggregation by value.
    """
    stack_args = ", ".join(
        (
            f"{position}, `{field.name}`, double(NULL)"
            if field.dataType == TEXT
            else f"{position}, string(NULL), double(`{field.name}`)"
        )
        for position, field in enumerate(df.schema)
    )
    value_counts_df = (
        df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (pos, text, number)")
        .groupBy("pos", "text", "number")
        .agg(F.count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")))

    is_null = F.isnull("text") & F.isnull("number")
    is_nan = F.isnan("number")
    finite_value = F.when(is_finite("number"), F.col("number"))
    counts = {
        "null_rows": count_rows_where(is_null),
        "nan_rows": count_rows_where(is_nan),
        "empty_rows": count_rows_where(F.col("text") == ""),
        "distinct_values": F.count_if(~is_null & ~is_nan),
    }
    profile_df = value_counts_df.groupBy("pos").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )
    columns_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "pos", "column_name"
    )
    return (
        columns_df.join(profile_df, "pos", "left").drop("pos").fillna(0, list(counts))
    )


def summarise_batch_quality(bronze_df: DataFrame) -> DataFrame:
    """Count, per batch, the values that cleaning imputes and the keys and dates it cannot fix."""

    def count_matches(condition: str, columns: list[str]) -> Column:
        return F.sum(
            F.expr(" + ".join(f"int({condition.format(name)})" for name in columns))
        )

    has_date = F.isnotnull("transaction_date")
    return (
        bronze_df.withColumn("time", parse_transaction_time())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("transaction_id")).alias("null_ids"),
            F.count_if(F.isnull("account_id")).alias("null_accounts"),
            count_matches("isnull({0}) OR isnan({0})", NUMERIC_COLUMNS).alias(
                "filled_numbers"
            ),
            count_matches("isnull({0})", CATEGORY_COLUMNS).alias("filled_categories"),
            F.count_if(~has_date).alias("null_dates"),
            F.count_if(has_date & F.isnull("time")).alias("unreadable_dates"),
            F.count_if(~is_time_in_calendar(F.col("time"))).alias(
                "dates_outside_calendar"
            ),
        )
    )


def with_delivery_lag(bronze_df: DataFrame) -> DataFrame:
    """Add ``transaction_day``, ``delivery_date`` and the ``lag`` in days (null if unparseable)."""
    date_columns = {
        "transaction_day": parse_transaction_time().cast("date"),
        "delivery_date": parse_delivery_time().cast("date"),
    }
    lag = F.datediff("delivery_date", "transaction_day")
    return bronze_df.withColumns(date_columns).withColumn("lag", lag)


def summarise_late_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Count, per delivery date, late rows, future-dated rows and earlier days with late data."""
    is_late = F.col("lag") > ON_TIME_LAG_DAYS
    lag_counts_df = (
        with_delivery_lag(bronze_df)
        .groupBy("delivery_date", "lag")
        .agg(F.count("lag").alias("rows"))
        .filter("rows > 0")
    )
    return lag_counts_df.groupBy("delivery_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_late, F.col("rows")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("lag") < 0, F.col("rows")).otherwise(0)).alias(
            "future_rows"
        ),
        F.max("lag").alias("max_lag_days"),
        F.count_if(is_late).alias("reopened_days"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the bronze table.

    Nulls, NaNs and empty strings are counted separately. Ranges cover finite numbers only.
    """
    return profile_columns(read_table(spark, data_dir, "bronze_transactions"))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues that cleaning would mask in each bronze batch.

    In silver, an imputed 0 or 'Unknown' is indistinguishable from a real value, so these counts
    must be computed before cleaning. Returns one row per batch.
    """
    return summarise_batch_quality(read_table(spark, data_dir, "bronze_transactions"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving transactions for each bronze delivery date.

    A row is late if it arrives more than a day after its transaction date, so it changes a day
    that has already been reported. Rows with an unparseable timestamp are excluded.
    """
    return summarise_late_arrivals(read_table(spark, data_dir, "bronze_transactions"))
