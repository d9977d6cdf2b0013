"""Backfill the star schema from silver, which retains the rows that failed loads missed."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import max_row_per_key, find_new_rows
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.dimensions import extend_dimensions, seed_dimensions
from tallyhouse.plans.star import fact_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import TableStore, Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_star(warehouse: Warehouse) -> None:
    """Backfill the dimensions before the fact table, so that no foreign key is orphaned."""
    silver = warehouse.silver.read()
    # The next publish overwrites the published dimensions with gold's, so backfill those too.
    if warehouse.gold.fact.exists():
        backfill_dimensions(warehouse.gold, silver)
    backfill_dimensions(warehouse.published, silver)
    backfill_fact(warehouse.published.fact, silver)


def backfill_dimensions(store: TableStore, silver: DataFrame) -> DataFrame:
    """Append the members found in silver but missing from the dimensions, and return them.

    Customer attributes are taken from the account's earliest transaction.
    """
    write_results = extend_dimensions(
        store, silver, F.asc_nulls_last("transaction_date")
    )
    new_members = [
        store[dimension.name].scan(write_result.paths).select(dimension.listing())
        for dimension, write_result in write_results.items()
    ]
    return reduce(DataFrame.union, new_members)


def backfill_fact(fact: Table, silver: DataFrame) -> DataFrame:
    """Append the transactions found in silver but missing from the fact table, and return them.

    The latest silver version of each id, by transaction date, is used. Missing ids are identified
    first, so only the id column is shuffled for all other rows. No existing file is rewritten.
    """
    key = "transaction_id"
    missing_ids = materialize(
        find_new_rows(silver.select(key), fact.read().select(key))
    )
    versions = skew_aware_join(silver, missing_ids, [key], "left_semi").select(
        silver.columns
    )
    write_result = fact.append(
        fact_rows(max_row_per_key(versions, [key], ["transaction_date"]))
    )
    log.info("fact: %d transactions added from silver", write_result.row_count)
    return fact.scan(write_result.paths)


def fact_backfill_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published fact table from the silver history and return the added rows.

    Transactions that failed to publish are restored; those already published are left unchanged.
    """
    fact = seed_table(
        create_warehouse(spark, "backfill").published.fact, data_dir, "fact_published"
    )
    return backfill_fact(fact, read_table(spark, data_dir, "silver_history"))


def dimension_backfill_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored dimensions from the silver history and return the added members."""
    store = seed_dimensions(create_warehouse(spark, "backfill").published, data_dir)
    return backfill_dimensions(store, read_table(spark, data_dir, "silver_history"))
