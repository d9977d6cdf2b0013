"""Deduplication statistics and detection of conflicting duplicates in bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.schemas import SILVER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_table


def count_duplicates_per_batch(bronze_df: DataFrame) -> DataFrame:
    """Count, per batch, the rows before and after deduplication and the exact duplicates."""
    version_counts_df = bronze_df.groupBy(bronze_df.columns).agg(
        F.count("*").alias("copies")
    )
    id_counts_df = version_counts_df.groupBy("batch_id", "transaction_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions")
    )
    return id_counts_df.groupBy("batch_id").agg(
        F.sum("rows").alias("rows_before"),
        F.count("*").alias("rows_after"),
        (F.sum("rows") - F.count("*")).alias("rows_removed"),
        (F.sum("rows") - F.sum("versions")).alias("identical_copies"),
    )


def find_conflicting_duplicates(bronze_df: DataFrame) -> DataFrame:
    """Return the IDs whose duplicates differ in any silver column, and the columns that differ.

    Duplicate IDs are found first by scanning two narrow columns, and only their rows are compared.
    """
    value_columns = SILVER.names[1:]
    duplicate_ids_df = materialize(
        bronze_df.dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .filter("deliveries > 1")
    )
    projected_df = bronze_df.select(SILVER.names)
    versions_df = skew_aware_join(
        projected_df, duplicate_ids_df, ["transaction_id"], "left_semi"
    ).distinct()

    def get_name_if_conflicting(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(name) != F.max(name)), name)

    return (
        versions_df.groupBy("transaction_id")
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(get_name_if_conflicting, value_columns)).alias(
                "differing_columns"
            ),
        )
        .filter("versions > 1")
        .join(duplicate_ids_df, "transaction_id")
        .select(
            "transaction_id", "deliveries", "versions", "batches", "differing_columns"
        )
    )


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows deduplication removes from each bronze batch.

    Each batch is evaluated independently. Removed rows that aren't ``identical_copies`` had
    conflicting values or a null ID.
    """
    return count_duplicates_per_batch(
        read_table(spark, data_dir, "bronze_transactions")
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze transactions that were delivered in more than one version.

    For these, the result depends on which version deduplication keeps. Returns one row per ID,
    listing the columns that differ.
    """
    return find_conflicting_duplicates(
        read_table(spark, data_dir, "bronze_transactions")
    )
