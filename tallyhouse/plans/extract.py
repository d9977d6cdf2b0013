"""Extraction job that ingests a landing file into bronze."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources import landing
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.files import Location
from tallyhouse.sources.snapshot import create_warehouse, read_table

log = logging.getLogger(__name__)


def extract(bronze: Bronze, batch_file: Location, strict_ints: bool = True) -> int:
    """Append a JSON Lines file to bronze and return the number of records added.

    Raises ``FileNotFoundError`` if the file is missing. Empty or already ingested files add no rows.
    """
    if not str(batch_file) or not batch_file.exists():
        raise FileNotFoundError(f"no batch file at '{batch_file}'")
    delivery_name = landing.get_delivery_name(str(batch_file))
    if delivery_name in bronze:
        log.info("%s: already in bronze", delivery_name)
        return 0
    parsed = landing.parse_to_bronze(
        landing.read_lines(batch_file), strict_ints=strict_ints
    )
    record_count = bronze.append(delivery_name, parsed)
    log.info("%s: %d records extracted", delivery_name, record_count)
    return record_count


def extract_batch_files(bronze: Bronze, batch_files: Iterable[Location]) -> list[int]:
    """Extract multiple files concurrently, each into its own partition."""
    return run_concurrently(
        bronze.spark, [partial(extract, bronze, file) for file in batch_files]
    )


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every captured landing file into an empty bronze table and return that table.

    Each non-blank line becomes a row with its ``file_name``. No records are rejected here: values
    that don't match the schema become null, and ``landing_quarantine`` reports the data lost.
    """
    warehouse = create_warehouse(spark, "extract")
    landing.write_deliveries(
        read_table(spark, data_dir, "landing_lines"), warehouse.landing
    )
    extract_batch_files(
        warehouse.bronze, landing.list_deliveries(warehouse.landing).values()
    )
    return warehouse.bronze.live().rows
