"""Reconciliation of the published fact against the staged fact and the silver history."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.schemas import FACT, MEASURE_COLUMNS
from tallyhouse.sources.snapshot import read_table


def preview_merge(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Classify each staged row as insert, update or unchanged, and list its changed columns."""
    column_bits = {name: 1 << position for position, name in enumerate(FACT.names[1:])}
    row_diff_mask = reduce(
        add,
        [
            F.expr(f"if({name} <=> new.{name}, 0, {bit})")
            for name, bit in column_bits.items()
        ],
    )
    incoming = staged.select("transaction_id", F.struct(*column_bits).alias("new"))
    matches = (
        skew_aware_join(published, incoming, ["transaction_id"], "inner")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("matched_rows"), F.bit_or(row_diff_mask).alias("changed")
        )
    )
    change_mask = F.col("changed")
    action = (
        F.when(change_mask.isNull(), "insert")
        .when(change_mask > 0, "update")
        .otherwise("unchanged")
    )
    changed_cols = [
        F.when(change_mask.bitwiseAND(bit) > 0, name)
        for name, bit in column_bits.items()
    ]
    return staged.join(matches, "transaction_id", "left").select(
        "transaction_id",
        action.alias("action"),
        F.zeroifnull("matched_rows").alias("matched_rows"),
        F.concat_ws(",", *changed_cols).alias("changed_columns"),
    )


def reconcile(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return transactions that are missing, duplicated or mismatched between silver and the fact.

    Uses a union and an aggregation instead of a join, so duplicate IDs cause no fan-out.
    """
    compare_cols = ["transaction_id", *MEASURE_COLUMNS]
    version_counts = (
        silver.select(*compare_cols, F.lit(False).alias("in_fact"))
        .union(fact.select(*compare_cols, F.lit(True)))
        .filter("transaction_id IS NOT NULL")
        .groupBy(compare_cols)
        .agg(
            F.count_if(~F.col("in_fact")).alias("silver"),
            F.count_if("in_fact").alias("fact"),
        )
    )
    finding = (
        F.when(F.sum("fact") == 0, "missing_in_fact")
        .when(F.sum("silver") == 0, "missing_in_silver")
        .when(F.sum("fact") > 1, "repeated_in_fact")
        .when(~F.bool_or(F.least("silver", "fact") > 0), "measures_differ")
    )
    return (
        version_counts.groupBy("transaction_id")
        .agg(
            finding.alias("finding"),
            F.sum("silver").alias("silver_rows"),
            F.sum("fact").alias("fact_rows"),
        )
        .filter("finding IS NOT NULL")
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row-level changes from merging the staged fact into the published fact.

    The ``action`` is 'insert', 'update' or 'unchanged'. This is a dry run that writes nothing, so
    a large correction can be reviewed first.
    """
    staged = read_table(spark, data_dir, "fact_staged")
    return preview_merge(staged, read_table(spark, data_dir, "fact_published"))


def silver_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the published fact and the silver history.

    Returns one row per affected ID with a ``finding``: 'missing_in_fact', 'missing_in_silver',
    'repeated_in_fact', or 'measures_differ' if none of its silver versions matches the fact.
    """
    silver = read_table(spark, data_dir, "silver_history")
    return reconcile(silver, read_table(spark, data_dir, "fact_published"))
