"""Transform pending bronze rows into silver and the gold star schema."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.batches import filter_scheduled_files
from tallyhouse.operators.bloom import bloom_might_contain
from tallyhouse.plans.dimensions import extend_dimensions, seed_dimensions
from tallyhouse.plans.silver import append_to_silver
from tallyhouse.plans.star import CALENDAR, calendar, fact_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bronze import Deliveries
from tallyhouse.sources.snapshot import create_warehouse, read_table
from tallyhouse.sources.tables import TableStore
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def transform(warehouse: Warehouse, deliveries: Deliveries | None = None) -> int:
    """Clean the deliveries (default: all pending) and load them into silver and gold in one run.

    Returns the row count of the new gold fact table. Empty input is a no-op and returns 0.
    """
    deliveries = deliveries or warehouse.waiting()
    cleaned_df = append_to_silver(warehouse.silver, deliveries)
    if not cleaned_df.inputFiles():
        return 0
    fact_df = fact_rows(drop_superseded_rows(warehouse, cleaned_df, deliveries.files))
    return refresh_gold(warehouse.gold, cleaned_df, fact_df, deliveries.marks)


def drop_superseded_rows(
    warehouse: Warehouse, cleaned_df: DataFrame, files: list[str]
) -> DataFrame:
    """Drop the cleaned rows of ``files`` whose ID has already been published by a later batch.

    This makes an out-of-order load produce the same fact table as an in-order load.
    """
    current_files = filter_scheduled_files(files)
    published_files = filter_scheduled_files(
        warehouse.published_files().difference(current_files)
    )
    later_files = [
        name for name in published_files if current_files and name > current_files[0]
    ]
    if not later_files:
        return cleaned_df
    join_key = "transaction_id"
    file_col = F.col("file_name")
    candidates_df = warehouse.all_bronze().filter(
        file_col.isin(current_files + later_files)
        & bloom_might_contain(cleaned_df, join_key)
    )
    superseded_df = (
        candidates_df.groupBy(join_key)
        .agg(F.max(file_col).isin(later_files).alias("is_later"))
        .filter("is_later")
    )
    return cleaned_df.join(superseded_df, join_key, "left_anti")


def refresh_gold(
    gold: TableStore,
    cleaned_df: DataFrame,
    fact_df: DataFrame,
    commit_metadata: dict,
    order_by: Column | None = None,
) -> int:
    """Populate the date dimension if empty, insert new dimension members and replace the fact."""
    write_result, *_ = run_concurrently(
        gold.spark,
        [
            partial(gold.fact.write, fact_df),
            partial(extend_dimensions, gold, cleaned_df, order_by),
            partial(gold[CALENDAR].write_once, partial(calendar, gold.spark)),
        ],
    )
    # Commit the fact table last so that gold never exposes an orphaned foreign key.
    gold.fact.switch_to(write_result, commit_metadata)
    log.info("gold fact: %d rows", write_result.row_count)
    return write_result.row_count


def transform_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all of bronze in one run, starting from the existing dimensions.

    Appends the cleaned rows to silver and inserts new dimension members, so every hashed key in
    the fact table resolves. Returns the fact table, with one row per transaction ID.
    """
    warehouse = create_warehouse(spark, "transform")
    seed_dimensions(warehouse.gold, data_dir)
    bronze_df = read_table(spark, data_dir, "bronze_transactions")
    transform(warehouse, Deliveries.named("bronze_transactions", bronze_df))
    return warehouse.gold.fact.read()
