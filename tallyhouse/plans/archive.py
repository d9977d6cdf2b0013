"""Archive job: move processed batches out of live bronze so that they are not reprocessed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.batches import batch_file_for_id
from tallyhouse.plans.schedule import get_successful_batches
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.snapshot import create_warehouse, read_table

log = logging.getLogger(__name__)


def archive_successful_batches(bronze: Bronze, runs: DataFrame) -> list[str]:
    """Archive the live batches that have a successful run and return the moved file names."""
    successful_batches = get_successful_batches(runs).select("file_name").collect()
    archived_files = bronze.archive(row.file_name for row in successful_batches)
    log.info("bronze: %d batches archived", len(archived_files))
    return archived_files


def archive_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive completed batches in a copy of bronze; return live and archived row counts per batch.

    A batch is complete once the scheduler log has a successful run for it. Batches are moved as a
    whole, so one of the two counts is always 0.
    """
    bronze = create_warehouse(spark, "archive").bronze
    transactions = read_table(spark, data_dir, "bronze_transactions")
    bronze.restore(
        transactions.withColumn("file_name", batch_file_for_id(F.col("batch_id")))
    )
    archive_successful_batches(bronze, read_table(spark, data_dir, "batch_runs"))

    live = bronze.live().rows.select("batch_id", F.lit(True).alias("is_live"))
    archived = bronze.archived().rows.select("batch_id", F.lit(False))
    return (
        live.union(archived)
        .groupBy("batch_id")
        .agg(
            F.count_if("is_live").alias("live_rows"),
            F.count_if(~F.col("is_live")).alias("archived_rows"),
        )
    )
