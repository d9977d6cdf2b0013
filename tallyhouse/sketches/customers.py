"""Approximate distinct active customers for any period, from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyhouse.plans.star import join_calendar
from tallyhouse.schemas import DATE, LONG, schema
from tallyhouse.session import clone_session
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table

DAILY_SKETCH_SCHEMA = schema(date=DATE, transactions=LONG, customers=BinaryType())

# 2**15 registers give a standard error of 0.6%. With this codec, a daily sketch is under 20 kB.
_HLL_PRECISION = 15
CODEC = "zstd"


def build_daily_sketches(fact: DataFrame) -> DataFrame:
    """Compute a row count and a customer HLL sketch per day, skipping null customer keys."""
    # Hash the key first, because the sketch would ignore an empty string.
    customer_hash = F.xxhash64("customer_key")
    return (
        join_calendar(fact)
        .filter("customer_key IS NOT NULL")
        .groupBy("date")
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(customer_hash, _HLL_PRECISION).alias("customers"),
        )
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up transactions and estimated customers by day, month and year from sketches alone."""
    periods_expr = (
        "stack(3, 'day', date, 'month', trunc(date, 'month'), 'year', trunc(date, 'year'))"
        " AS (period_kind, period_start)"
    )
    return (
        daily_sketches.selectExpr(periods_expr, "transactions", "customers")
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the published fact table and estimate active customers per period.

    Distinct counts are not additive across days, but sketches can be merged. Transaction counts
    are exact.
    """
    spark = clone_session(spark, {"spark.sql.parquet.compression.codec": CODEC})
    sketch_table = Table(create_work_folder(spark, "day-sketches"), DAILY_SKETCH_SCHEMA)
    sketch_table.replace(
        build_daily_sketches(read_table(spark, data_dir, "fact_published"))
    )
    return active_customers(sketch_table.read())
