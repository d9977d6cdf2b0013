"""Read query input tables from a data folder.

A data folder is either a snapshot, with one ``<table>.parquet`` file or folder per table, or the
root of a warehouse. It is read-only. Queries that write use a new, isolated warehouse that
initially references the data folder's files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources import landing
from tallyhouse.sources.bronze import read_bronze
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.tables import Table, TableVersion
from tallyhouse.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data folder with its declared schema."""
    root = Location(spark, data_dir)
    parquet_path = root / f"{name}.parquet"
    if parquet_path.exists():
        if name == "bronze_transactions":
            return read_bronze(parquet_path, TABLE_SCHEMAS[name])
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(parquet_path))
    warehouse = Warehouse(root)
    if name == "landing_lines" and warehouse.landing.exists():
        return landing.read_numbered_lines(warehouse.landing)
    if name == "bronze_transactions" and warehouse.has_bronze():
        return warehouse.all_bronze().drop("file_name")
    if name == "batch_runs" and warehouse.has_bronze():
        return warehouse.ledger.as_runs()
    return _get_warehouse_table(root, name).read()


def seed_table(table: Table, data_dir: str, name: str) -> Table:
    """Initialize a new ``table`` as a shallow clone of the data folder's table ``name``."""
    root = Location(table.spark, data_dir)
    parquet_path = root / f"{name}.parquet"
    if parquet_path.exists():
        return table.adopt(TableVersion(0, [parquet_path.qualified()], {}))
    return table.adopt(_get_warehouse_table(root, name).version())


def create_warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    """Create an empty warehouse in the shared folder for a single run of a query that writes."""
    return Warehouse(create_work_folder(spark, prefix))


def _get_warehouse_table(root: Location, name: str) -> Table:
    warehouse = Warehouse(root)
    table = {
        "silver_history": warehouse.silver,
        "fact_staged": warehouse.gold.fact,
        "fact_published": warehouse.published.fact,
    }.get(name) or warehouse.published[name]
    if not table.exists():
        raise FileNotFoundError(f"{root} has no table {name}")
    return table
