"""Insert-only dimension loads and dimension key lookups."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.plans.silver import clean, fill_missing, get_latest_versions
from tallyhouse.plans.star import (
    CUSTOMER,
    DIMENSIONS,
    JUNK,
    LOCATION,
    TRANSACTION_TYPE,
    Dimension,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import TableStore, WriteResult

log = logging.getLogger(__name__)


def add_new_members(
    store: TableStore,
    dimension: Dimension,
    cleaned: DataFrame,
    first_sight: Column | None = None,
) -> WriteResult:
    """Append the members of ``cleaned`` whose key is not yet in the stored dimension.

    The load is insert-only and idempotent. A new member takes its attributes from its first row,
    ordered by ``first_sight`` (by default batch id ascending, nulls last), with ties broken by the
    lowest transaction id.
    """
    table = store[dimension.name]
    sort_order = F.asc_nulls_last("batch_id") if first_sight is None else first_sight
    members = dimension.members(
        cleaned, [sort_order, F.asc_nulls_last("transaction_id")]
    )
    stored_keys = table.read().select(dimension.key)
    if dimension.attributes:
        # An imported dimension may contain duplicate keys, one per set of attributes.
        stored_keys = stored_keys.distinct()
    write_result = table.append(members.join(stored_keys, dimension.key, "left_anti"))
    log.info("%s: %d new members", dimension.name, write_result.row_count)
    return write_result


def extend_dimensions(
    store: TableStore, cleaned: DataFrame, first_sight: Column | None = None
) -> dict[Dimension, WriteResult]:
    """Run ``add_new_members`` for all four dimensions concurrently."""
    load_tasks = [
        partial(add_new_members, store, dim, cleaned, first_sight) for dim in DIMENSIONS
    ]
    return dict(zip(DIMENSIONS, run_concurrently(store.spark, load_tasks)))


def resolve_dimension_keys(
    bronze: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the dimension keys of each bronze row. A key is null if its member is missing."""
    df = fill_missing(bronze)
    for dimension in DIMENSIONS:
        df = lookup_dimension(
            df, dimension_dfs[dimension.name], dimension.natural_key, [dimension.key]
        )
    keys = [dimension.key for dimension in DIMENSIONS]
    is_resolved = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return df.select("transaction_id", "batch_id", *keys, is_resolved.alias("resolved"))


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four dimension tables from ``data_dir``, keyed by name."""
    return {
        dimension.name: read_table(spark, data_dir, dimension.name)
        for dimension in DIMENSIONS
    }


def seed_dimensions(
    store: TableStore, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> TableStore:
    """Seed a new store with the dimension tables in ``data_dir``."""
    for dimension in dimensions:
        seed_table(store[dimension.name], data_dir, dimension.name)
    return store


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new bronze accounts into the customer dimension and return it with an ``is_new`` flag.

    A new customer takes its age and occupation from the account's first batch. Existing rows are
    not updated, even if their attributes have changed.
    """
    return _load_dimension_with_new_flag(
        spark, data_dir, CUSTOMER, _read_cleaned_bronze(spark, data_dir)
    )


def dim_junk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new channel and merchant pairs and return the junk dimension with an ``is_new`` flag.

    If a '|' inside a value causes a key collision, the pair that sorts first is kept.
    """
    return _load_dimension_with_new_flag(
        spark, data_dir, JUNK, _read_cleaned_bronze(spark, data_dir)
    )


def dim_location_and_type_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations and transaction types and return both dimensions with an ``is_new`` flag.

    Each distinct spelling is a separate member, and missing values map to the 'Unknown' member.
    """
    pairs = (
        _read_cleaned_bronze(spark, data_dir)
        .select("location", "transaction_type")
        .distinct()
    )
    candidates = checkpoint(pairs)

    def load_dimension(dimension: Dimension) -> DataFrame:
        flagged = _load_dimension_with_new_flag(spark, data_dir, dimension, candidates)
        return flagged.select(*dimension.listing(), "is_new")

    load_tasks = [
        partial(load_dimension, dimension) for dimension in (LOCATION, TRANSACTION_TYPE)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, load_tasks))


def fact_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every bronze row in the stored dimensions to detect early-arriving facts.

    A row is ``resolved`` if it has a match in all four dimensions. The dimensions are not modified.
    """
    bronze = read_table(spark, data_dir, "bronze_transactions")
    return resolve_dimension_keys(bronze, read_dimensions(spark, data_dir))


def _read_cleaned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(
        get_latest_versions(read_table(spark, data_dir, "bronze_transactions"))
    )


def _load_dimension_with_new_flag(
    spark: SparkSession, data_dir: str, dimension: Dimension, cleaned: DataFrame
) -> DataFrame:
    gold = seed_dimensions(
        create_warehouse(spark, dimension.name).gold, data_dir, [dimension]
    )
    table = gold[dimension.name]
    existing = table.read()
    inserted = table.scan(add_new_members(gold, dimension, cleaned).paths)
    return existing.withColumn("is_new", F.lit(False)).union(
        inserted.withColumn("is_new", F.lit(True))
    )
