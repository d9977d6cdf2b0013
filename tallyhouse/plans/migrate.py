"""Bootstrap a warehouse by migrating the tables of a legacy pipeline."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tallyhouse.functions.dates import to_local_time
from tallyhouse.operators.stack import union_tables
from tallyhouse.plans.star import CALENDAR, DIMENSIONS, calendar
from tallyhouse.schemas import COLUMN_TO_FEED_NAME, TABLE_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.snapshot import create_warehouse
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IMPORTABLE_TABLES = (
    "silver_history",
    "fact_published",
    *(dimension.name for dimension in DIMENSIONS),
)

# Legacy table names in a snapshot, and the time zone the legacy pipeline used to parse timestamps.
LEGACY_TABLE_NAMES = {
    "silver_history": "legacy_silver",
    "fact_published": "legacy_fact",
    "dim_customer": "legacy_dim_customer",
    "dim_transaction_type": "dim_transaction_type",
    "dim_location": "legacy_dim_location",
    "dim_junk": "legacy_dim_junk",
}
LEGACY_TIME_ZONE = "Europe/Berlin"

_IMPORT_SOURCE_MARKER = "imported from"


class ImportResult(NamedTuple):
    rows_read: int
    rows_stored: int


def import_tables(
    warehouse: Warehouse, sources: Mapping[str, Location], zone: str
) -> dict[str, ImportResult]:
    """Import Parquet tables into silver, the published fact and gold dimensions; add the calendar.

    Source columns may use the feed's names (case-insensitive), and timestamps are converted to
    local time in ``zone``. All rows and other values are preserved. Every table is validated before
    any is written. A table already imported from the same source is skipped; any other existing
    table raises ``FileExistsError``.
    """
    spark = warehouse.spark
    spark.range(1).select(to_local_time(F.current_timestamp(), zone)).first()
    converted = {
        name: _convert_to_schema(
            spark.read.parquet(str(source)), TABLE_SCHEMAS[name], zone
        )
        for name, source in sources.items()
    }
    for name, source in sources.items():
        table = get_import_target(warehouse, name)
        if (
            table.exists()
            and table.version().marks.get(_IMPORT_SOURCE_MARKER) != source.qualified()
        ):
            raise FileExistsError(
                f"{table.folder} exists; an import would replace its rows"
            )

    def import_table(name: str) -> ImportResult:
        table = get_import_target(warehouse, name)
        if not table.exists():
            table.replace(
                converted[name], {_IMPORT_SOURCE_MARKER: sources[name].qualified()}
            )
        counts = ImportResult(converted[name].count(), table.read().count())
        log.info("%s: %d rows read, %d stored", name, *counts)
        return counts

    warehouse.gold[CALENDAR].write_once(partial(calendar, spark))
    return dict(
        zip(
            sources,
            run_concurrently(spark, [partial(import_table, name) for name in sources]),
        )
    )


def get_import_target(warehouse: Warehouse, name: str) -> Table:
    """Return the target table for an import, which the daily job then loads incrementally."""
    non_dimension_tables = {
        "silver_history": warehouse.silver,
        "fact_published": warehouse.published.fact,
    }
    return (
        non_dimension_tables[name]
        if name in non_dimension_tables
        else warehouse.gold[name]
    )


def legacy_table_import(
    spark: SparkSession, data_dir: str, zone: str = LEGACY_TIME_ZONE
) -> DataFrame:
    """Import a snapshot's six legacy tables into an empty warehouse and return all their rows."""
    warehouse = create_warehouse(spark, "import")
    folder = Location(spark, data_dir)
    sources = {
        name: folder / f"{legacy_name}.parquet"
        for name, legacy_name in LEGACY_TABLE_NAMES.items()
    }
    import_tables(warehouse, sources, zone)
    return union_tables(
        {name: get_import_target(warehouse, name).read() for name in sources}
    )


def _convert_to_schema(df: DataFrame, schema: StructType, zone: str) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {feed_name: column for column, feed_name in COLUMN_TO_FEED_NAME.items()}
    )
    timestamp_columns = [
        field.name for field in renamed.schema if field.dataType == TimestampType()
    ]
    localized = renamed.withColumns(
        {name: to_local_time(F.col(name), zone) for name in timestamp_columns}
    )
    return localized.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
    )
