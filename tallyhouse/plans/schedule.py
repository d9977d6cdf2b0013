"""Map runs in the scheduler log to batches and determine which batches are complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import batches
from tallyhouse.sources.snapshot import read_table


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Return each run's batch number, an ``in_range`` flag and, if in range, its landing file."""
    batch_number = batches.batch_number(F.col("logical_date"))
    in_range = batches.is_scheduled(batch_number)
    return runs.select(
        "run_id",
        batch_number.alias("batch_number"),
        in_range.alias("in_range"),
        F.when(in_range, batches.batch_file(batch_number)).alias("batch_file"),
    )


def get_successful_batches(runs: DataFrame) -> DataFrame:
    """Return ``batch_id`` and ``file_name`` per batch with a successful run (at most LAST_BATCH rows)."""
    batch_number = F.col("number")
    return (
        runs.filter(F.col("run_state") == "success")
        .select(batches.batch_number(F.col("logical_date")).alias("number"))
        .filter(batches.is_scheduled(batch_number))
        .distinct()
        .select(
            batches.batch_id(batch_number).alias("batch_id"),
            batches.batch_file(batch_number).alias("file_name"),
        )
    )


def get_pending_rows(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the bronze rows whose batch has no successful run."""
    successful_batches = F.broadcast(get_successful_batches(runs).select("batch_id"))
    return bronze.join(successful_batches, "batch_id", "left_anti").select(
        *bronze.columns
    )


def summarise_backlog(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the rows, failed runs and running runs of each bronze batch with no successful run."""
    batch_number = batches.batch_number(F.col("logical_date"))
    run_state = F.col("run_state")
    run_counts = (
        runs.filter(batches.is_scheduled(batch_number))
        .groupBy(batches.batch_id(batch_number).alias("batch_id"))
        .agg(
            F.count_if(run_state == "failed").alias("failed_runs"),
            F.count_if(run_state == "running").alias("running_runs"),
        )
    )
    row_counts = bronze.groupBy("batch_id").agg(F.count("*").alias("waiting_rows"))
    return (
        get_pending_rows(row_counts, runs)
        .join(F.broadcast(run_counts), "batch_id", "left")
        .fillna(0)
    )


def resolve_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch number and landing file of every logged run.

    A run with no date, or with a date outside the schedule, is not ``in_range`` and has no file.
    """
    return resolve_runs(read_table(spark, data_dir, "batch_runs"))


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches a catch-up would load, with counts of failed and in-progress runs."""
    bronze = read_table(spark, data_dir, "bronze_transactions")
    return summarise_backlog(bronze, read_table(spark, data_dir, "batch_runs"))
