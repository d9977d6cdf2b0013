"""Incremental loads of silver, the dimensions and the published fact from a bronze stream.

These jobs need their full history. That is too large for a state store and is already in the
target tables, so each micro-batch is compared against those tables.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.bloom import bloom_might_contain
from tallyhouse.operators.dedup import max_row_per_key, find_new_rows
from tallyhouse.plans.dimensions import extend_dimensions, seed_dimensions
from tallyhouse.plans.silver import clean, fill_missing, get_latest_versions
from tallyhouse.plans.star import DIMENSIONS, Dimension, fact_rows
from tallyhouse.schemas import BRONZE, SILVER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import TableStore, Table
from tallyhouse.streaming.base import (
    MicroBatch,
    build_foreach_batch_writer,
    replay_as_stream,
)

_KEY = "transaction_id"
_MEMBER_COLUMNS = [
    "batch_id",
    "transaction_id",
    *(name for dim in DIMENSIONS for name in (*dim.natural_key, *dim.attributes)),
]


def append_new_rows(
    bronze: DataFrame, silver: Table, checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that cleans rows and appends those not already in silver.

    Duplicates share a date, so silver is partitioned by month and only a batch's months are read.
    """
    month = month_label(F.col("transaction_date"))
    # The Bloom filter is only a prefilter; rows that pass it are compared on all columns.
    bloom_key = "struct(transaction_id, transaction_date, transaction_amount)"

    def append_batch(batch: MicroBatch) -> None:
        with staged(silver.spark, batch.rows) as batch_df:
            months = {label for (label,) in batch_df.select(month).distinct().collect()}
            existing_df = silver.read_partitions(months).filter(
                bloom_might_contain(batch_df, bloom_key)
            )
            new_df = find_new_rows(batch_df, existing_df).withColumn("month", month)
            silver.append(new_df.hint("rebalance", "month"), partition_by="month")

    return build_foreach_batch_writer(
        clean(bronze).select(SILVER.names), checkpoint, append_batch
    )


def insert_members(
    bronze: DataFrame, store: TableStore, checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that inserts new members from any row version into the four dimensions."""

    def insert_batch(batch: MicroBatch) -> None:
        with staged(store.spark, batch.rows) as batch_df:
            extend_dimensions(store, batch_df)

    return build_foreach_batch_writer(
        fill_missing(bronze.select(_MEMBER_COLUMNS)), checkpoint, insert_batch
    )


class FactStream:
    """Upserts the latest version of each transaction into a fact table, in any arrival order.

    The fact table has no version column, so the latest versions are also stored in ``versions``.
    Rows with a null id cannot be merged and are written to ``quarantine``.
    """

    def __init__(self, fact: Table, folder: Location):
        self.fact = fact
        self.versions = Table(folder / "versions", BRONZE)
        self.quarantine = Table(folder / "quarantine", BRONZE)
        self._checkpoint = folder / "checkpoint"

    def writer(self, bronze: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            bronze.select(BRONZE.names), self._checkpoint, self._handle
        )

    def compact(self) -> None:
        """Drop superseded versions and range-partition the rest by batch and transaction id."""
        if self.versions.exists():
            latest_df = get_latest_versions(self.versions.read())
            self.versions.replace(latest_df.repartitionByRange("batch_id", _KEY))

    def _handle(self, batch: MicroBatch) -> None:
        tasks = [partial(self._set_aside, batch), partial(self._merge, batch)]
        run_concurrently(self.fact.spark, tasks)

    def _set_aside(self, batch: MicroBatch) -> None:
        if not batch.is_in(self.quarantine):
            self.quarantine.append(
                batch.rows.filter("transaction_id IS NULL"), batch.marks
            )

    def _merge(self, batch: MicroBatch) -> None:
        """Upsert the batch's latest versions into the fact table.

        Safe to retry: an incoming row takes precedence over its stored copy and is merged again.
        """
        with staged(self.fact.spark, batch.rows.dropna(subset=[_KEY])) as batch_df:
            existing_df = self._earlier_versions(batch_df).withColumn(
                "is_new", F.lit(False)
            )
            candidates_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
                existing_df
            )
            updates_df = max_row_per_key(candidates_df, [_KEY], ["batch_id"]).filter(
                "is_new"
            )
            write_result = self.versions.append(updates_df.drop("is_new"))
        if write_result.row_count:
            self.fact.upsert(
                fact_rows(clean(self.versions.scan(write_result.paths))), _KEY
            )

    def _earlier_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored versions that may supersede an incoming row.

        Versions are ranked by ``batch_id``, and the other columns only break ties. Those columns
        are therefore read only for the incoming ``batch_id`` range, which lets Parquet statistics
        skip the rest of the history.
        """
        batch_id = F.col("batch_id")
        min_batch_id, max_batch_id, has_null = batch_df.agg(
            F.min(batch_id), F.max(batch_id), F.bool_or(batch_id.isNull())
        ).first()
        may_tie = batch_id.between(min_batch_id, max_batch_id) | (
            batch_id.isNull() & bool(has_null)
        )
        stored_df = self.versions.read().filter(bloom_might_contain(batch_df, _KEY))
        version_keys_df = stored_df.select(_KEY, batch_id)
        return stored_df.filter(may_tie).unionByName(
            version_keys_df, allowMissingColumns=True
        )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze as a stream into an empty silver table and return that table.

    Cleaned rows are deduplicated no matter how late a duplicate arrives. Corrections differ in at
    least one column and are therefore kept.
    """
    warehouse = create_warehouse(spark, "stream-silver")
    silver = warehouse.silver
    job = partial(
        append_new_rows, silver=silver, checkpoint=warehouse.root / "checkpoint"
    )
    replay_as_stream(
        read_table(spark, data_dir, "bronze_transactions"),
        "batch_id",
        warehouse.root,
        job,
    )
    return silver.read()


def stream_dimension_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze as a stream into the stored dimensions and return the inserted members.

    Unlike the daily load, this also inserts members from versions that are later superseded.
    """
    warehouse = create_warehouse(spark, "stream-dimensions")
    gold = seed_dimensions(warehouse.gold, data_dir)
    initial_versions = {
        dimension: gold[dimension.name].version() for dimension in DIMENSIONS
    }
    job = partial(insert_members, store=gold, checkpoint=warehouse.root / "checkpoint")
    bronze = read_table(spark, data_dir, "bronze_transactions")
    replay_as_stream(bronze.select(_MEMBER_COLUMNS), "batch_id", warehouse.root, job)

    def read_new_members(dimension: Dimension) -> DataFrame:
        return (
            gold[dimension.name]
            .read_added_since(initial_versions[dimension])
            .select(dimension.listing())
        )

    return reduce(DataFrame.union, map(read_new_members, DIMENSIONS))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze as a stream into the published fact table and return the updated table.

    Each id ends up with its latest version even though batches arrive out of order.
    """
    warehouse = create_warehouse(spark, "stream-fact")
    fact = seed_table(warehouse.published.fact, data_dir, "fact_published")
    job = FactStream(fact, warehouse.root / "fact-stream").writer
    replay_as_stream(
        read_table(spark, data_dir, "bronze_transactions"),
        "batch_id",
        warehouse.root,
        job,
    )
    return fact.read()
