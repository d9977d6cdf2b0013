"""Daily job: load a day's landing file through bronze, silver and gold, then publish it."""

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import batches
from tallyhouse.plans.dimensions import seed_dimensions
from tallyhouse.plans.extract import extract, extract_batch_files
from tallyhouse.plans.publish import publish
from tallyhouse.plans.remote import publish_remote
from tallyhouse.plans.silver import append_to_silver
from tallyhouse.plans.transform import transform
from tallyhouse.schemas import LONG, TEXT, schema
from tallyhouse.sources import landing
from tallyhouse.sources.files import Location
from tallyhouse.sources.jdbc import SqlWarehouse
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import empty_dataframe
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LAYER_COUNTS_SCHEMA = schema(
    file_name=TEXT, bronze_rows=LONG, silver_rows=LONG, published_rows=LONG
)


def run_day(
    warehouse: Warehouse, run_date: date, remote: SqlWarehouse | None = None
) -> str:
    """Load the batch of ``run_date``. Returns 'loaded', 'empty', 'already finished' or 'no batch'.

    Every step notes in its own table that it is done, so a stopped run is simply started again.
    Bronze is archived after publishing: whatever hasn't reached the readers is still live. Earlier
    days that stopped halfway are finished first, and a day that comes late never undoes a later
    correction. With ``remote``, the star is published there instead of to the warehouse's own
    store.
    """
    file_name = batches.batch_file_for_day(run_date)
    if file_name is None:
        status = "no batch"
    elif file_name in warehouse.ledger.finished():
        status = "already finished"
    else:
        extract(warehouse.bronze, landing.find_delivery(warehouse.landing, file_name))
        status = "loaded" if file_name in warehouse.bronze else "empty"
        if status == "loaded":
            live_files = batches.filter_scheduled_files(warehouse.bronze.live_files())
            for pending_file in [
                *(name for name in live_files if name < file_name),
                file_name,
            ]:
                _load_batch_file(warehouse, pending_file, remote)
    log.info("%s: %s", run_date, status)
    return status


def run_days(warehouse: Warehouse, through: date = date.max) -> dict[date, str]:
    """Run each day up to ``through`` whose file has arrived, in order, and return their statuses.

    Extraction doesn't depend on earlier days, so all files are extracted at once.
    """
    files = list_arrived_files(warehouse, through)
    extract_batch_files(warehouse.bronze, files.values())
    return {day: run_day(warehouse, day) for day in files}


def list_arrived_files(
    warehouse: Warehouse, through: date = date.max
) -> dict[date, Location]:
    """Return the landing files of the scheduled days up to ``through``, keyed and sorted by day."""
    arrived = landing.list_deliveries(warehouse.landing)
    days = (
        batches.FIRST_DAY + timedelta(offset) for offset in range(batches.LAST_BATCH)
    )
    file_names = {
        day: batches.batch_file_for_day(day) for day in days if day <= through
    }
    return {day: arrived[name] for day, name in file_names.items() if name in arrived}


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every captured landing file and return the published fact table.

    Days run in order on top of the stored dimensions and the published fact table, so a later
    file's version of a transaction replaces an earlier one. Unscheduled files are ignored.
    """
    warehouse = _create_warehouse_with_landing_files(spark, data_dir)
    seed_dimensions(warehouse.gold, data_dir)
    seed_table(warehouse.published.fact, data_dir, "fact_published")
    run_days(warehouse)
    return warehouse.published.fact.read()


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured landing files into an empty warehouse, simulating a failure and a rerun.

    The first non-empty day is interrupted after silver and restarted, and the last day runs twice.
    Returns each file's bronze and silver row counts and the row count of the published fact table
    after it. These must match the counts of an uninterrupted load.
    """
    warehouse = _create_warehouse_with_landing_files(spark, data_dir)
    files = list_arrived_files(warehouse)
    failure_injected = False
    counts = [empty_dataframe(spark, _LAYER_COUNTS_SCHEMA)]
    for day, path in files.items():
        file_name = batches.batch_file_for_day(day)
        previous_version = warehouse.silver.version()
        if not failure_injected and extract(warehouse.bronze, path):
            append_to_silver(warehouse.silver, warehouse.waiting([file_name]))
            warehouse = Warehouse(warehouse.root)
            failure_injected = True
        run_day(warehouse, day)
        if day == max(files):
            run_day(warehouse, day)
        counts.append(
            _count(
                warehouse.silver.read_added_since(previous_version),
                file_name,
                "silver_rows",
            )
        )
        counts.append(
            _count(warehouse.published.fact.read(), file_name, "published_rows")
        )

    bronze = warehouse.bronze.all_rows()
    counts.append(bronze.groupBy("file_name").agg(F.count("*").alias("bronze_rows")))
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            counts,
        )
        .groupBy("file_name")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in _LAYER_COUNTS_SCHEMA.names[1:]
            ]
        )
    )


def _load_batch_file(
    warehouse: Warehouse, file_name: str, remote: SqlWarehouse | None
) -> None:
    pending = warehouse.waiting([file_name])
    transform(warehouse, pending)
    if pending.files and file_name in warehouse.gold.fact.version().marks:
        if remote:
            publish_remote(warehouse.gold, remote)
        else:
            publish(warehouse.gold, warehouse.published)
    warehouse.finish([file_name])


def _create_warehouse_with_landing_files(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = create_warehouse(spark, "daily")
    landing.write_deliveries(
        read_table(spark, data_dir, "landing_lines"), warehouse.landing
    )
    return warehouse


def _count(df: DataFrame, file_name: str, count_col: str) -> DataFrame:
    return df.agg(F.lit(file_name).alias("file_name"), F.count("*").alias(count_col))
