"""Catch-up job: recover from an outage by loading all pending batches in one run."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.batches import batch_file_for_id
from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.plans.dimensions import seed_dimensions
from tallyhouse.plans.publish import publish
from tallyhouse.plans.schedule import get_pending_rows
from tallyhouse.plans.silver import append_to_silver
from tallyhouse.plans.star import fact_rows
from tallyhouse.plans.transform import refresh_gold, drop_superseded_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bronze import Deliveries
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def catch_up(
    warehouse: Warehouse, runs: DataFrame, deliveries: Deliveries | None = None
) -> DataFrame:
    """Load every batch in ``deliveries`` (live bronze by default) that has no successful run.

    The result matches daily runs in batch order, with a null batch first, but the fact table is
    merged only once. Returns per-batch counts of rows read, kept, updated and inserted, and the
    row count that the published fact table would have had after each batch.
    """
    unfinished = (deliveries or warehouse.bronze.live()).without(
        warehouse.ledger.finished()
    )
    unpublished = unfinished.without(warehouse.published.fact.version().marks)
    pending = Deliveries(get_pending_rows(unpublished.rows, runs), unpublished.files)
    fact_before = warehouse.published.fact.read()
    cleaned = append_to_silver(warehouse.silver, pending, per_batch=True)

    publish_job = partial(publish_batches, warehouse, cleaned, pending)
    report_job = partial(_build_catch_up_report, pending.rows, cleaned, fact_before)
    _, report = run_concurrently(warehouse.spark, [publish_job, report_job])
    warehouse.finish(unfinished.files)
    return report


def publish_batches(
    warehouse: Warehouse, cleaned: DataFrame, deliveries: Deliveries
) -> None:
    """Load cleaned batches into gold and publish them; later batches take precedence."""
    if cleaned.inputFiles():
        fact = fact_rows(
            drop_superseded_rows(
                warehouse, _deduplicate_across_batches(cleaned), deliveries.files
            )
        )
        refresh_gold(
            warehouse.gold,
            cleaned,
            fact,
            deliveries.marks,
            F.asc_nulls_first("batch_id"),
        )
        publish(warehouse.gold, warehouse.published)


def catch_up_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze batches without a successful run into the published star schema.

    Returns one row per batch with the number of rows read and kept, the number of ids updated and
    inserted, and the row count of the published fact table after that batch.
    """
    warehouse = create_warehouse(spark, "catch-up")
    seed_dimensions(warehouse.gold, data_dir)
    seed_table(warehouse.published.fact, data_dir, "fact_published")

    bronze = read_table(spark, data_dir, "bronze_transactions")
    file_name = batch_file_for_id(F.col("batch_id")).alias("file_name")
    # Safe to collect: at most one file name per scheduled batch, plus one for all other rows.
    row_counts = dict(
        bronze.groupBy("batch_id").count().groupBy(file_name).sum("count").collect()
    )
    log.info("bronze: %d rows from %d files", sum(row_counts.values()), len(row_counts))
    deliveries = Deliveries(bronze.select("*", file_name), sorted(row_counts))
    return catch_up(warehouse, read_table(spark, data_dir, "batch_runs"), deliveries)


def _deduplicate_across_batches(cleaned: DataFrame) -> DataFrame:
    """Keep each id's row from its latest batch. Null ids never match, so keep one per batch."""
    null_id_batch = F.when(F.col("transaction_id").isNull(), F.col("batch_id"))
    df = cleaned.withColumn("own_batch", null_id_batch)
    return first_row_per_key(df, ["transaction_id", "own_batch"], [F.desc("batch_id")])


def _build_catch_up_report(
    pending: DataFrame, cleaned: DataFrame, fact_before: DataFrame
) -> DataFrame:
    cleaned_ids = cleaned.select("batch_id", "transaction_id")
    has_id = F.col("transaction_id").isNotNull()
    existing_ids = fact_before.select("transaction_id").distinct()
    first_seen = first_row_per_key(
        cleaned_ids.filter(has_id), ["transaction_id"], ["batch_id"]
    )
    inserted_ids = first_seen.join(existing_ids, "transaction_id", "left_anti")

    metric_dfs = {
        "rows_read": pending,
        "rows_kept": cleaned_ids,
        "ids_inserted": inserted_ids.unionByName(cleaned_ids.filter(~has_id)),
    }
    tagged = [
        df.select("batch_id", F.lit(name).alias("kind"))
        for name, df in metric_dfs.items()
    ]
    batch_counts = checkpoint(
        reduce(DataFrame.union, tagged)
        .groupBy("batch_id")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in metric_dfs])
    )
    initial_row_count = fact_before.select(F.count("*")).scalar()
    return with_running_total(batch_counts, [], ["batch_id"], "ids_inserted").select(
        "batch_id",
        "rows_read",
        "rows_kept",
        (F.col("rows_kept") - F.col("ids_inserted")).alias("ids_updated"),
        "ids_inserted",
        (initial_row_count + F.col("running_total")).alias("published_rows"),
    )
