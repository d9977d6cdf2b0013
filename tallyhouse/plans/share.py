"""Expose the published star schema as catalog views or plain Parquet, readable without this library."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total_amount
from tallyhouse.operators.stack import union_tables
from tallyhouse.plans.publish import STAR_TABLES, publish, require_star, start_gold
from tallyhouse.plans.star import (
    CALENDAR,
    CUSTOMER,
    DIMENSIONS,
    JUNK,
    LOCATION,
    TRANSACTION_TYPE,
)
from tallyhouse.schemas import COLUMN_TO_FEED_NAME
from tallyhouse.session import run_concurrently, clone_session
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.tables import CORRECTED_IN, TableStore, Table

log = logging.getLogger(__name__)

_FACT_TABLE_NAME = "fact_transactions"


def publish_to_catalog(store: TableStore, schema: str) -> None:
    """Point the ``<schema>.<table>`` views at the current table versions, updating the fact last.

    The schema is created if it does not exist. The views persist for the lifetime of the catalog,
    and each is updated atomically. No data is copied.
    """
    require_star(store)
    schema_location = (
        (store.folder / "_schema").qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    store.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{schema_location}'"
    )
    for name in STAR_TABLES:
        view = f"{_quote_identifier(schema)}.{name}"
        # CREATE OR REPLACE is not atomic: it drops the view before creating the new one.
        ddl_command = "ALTER" if store.spark.catalog.tableExists(view) else "CREATE"
        store.spark.sql(f"{ddl_command} VIEW {view} AS {_build_view_sql(store[name])}")
    log.info("catalog: %s shows %s", schema, store.folder)


def export_star(store: TableStore, target: Location) -> None:
    """Export the current star schema as one plain Parquet folder per table, with feed column names.

    All six tables are staged before any is moved into place. Nothing is deleted: the folders of a
    previous export are moved to ``_replaced`` for a retention job to clean up.
    """
    require_star(store)
    archive_dir = (target / "_replaced").unique_child("export")
    with target.temporary_child("_writing") as staging_dir:

        def write_table(name: str) -> None:
            store[name].read().withColumnsRenamed(COLUMN_TO_FEED_NAME).write.parquet(
                str(staging_dir / name)
            )

        run_concurrently(
            store.spark, [partial(write_table, name) for name in STAR_TABLES]
        )
        for name in STAR_TABLES:
            if (target / name).exists():
                (target / name).move_to(archive_dir / name)
            (staging_dir / name).move_to(target / name)


def catalog_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the gold_layer and gold_trial schemas and return table sizes read via the catalog.

    gold_layer gets the published fact with the staged fact merged in; gold_trial gets only the
    staged fact. Existing views with the same names in the session catalog are repointed to this
    run's tables.
    """
    folder = create_work_folder(spark, "catalog")
    schema_facts = {
        "gold_layer": ["fact_published", "fact_staged"],
        "gold_trial": ["fact_staged"],
    }
    stores = {
        fact: start_gold(TableStore(folder / fact), data_dir, fact)
        for fact in schema_facts["gold_layer"]
    }

    def publish_schema(schema: str) -> None:
        for fact in schema_facts[schema]:
            publish(stores[fact], TableStore(folder / schema))
            publish_to_catalog(TableStore(folder / schema), schema)

    run_concurrently(
        spark, [partial(publish_schema, schema) for schema in schema_facts]
    )
    reader_session = clone_session(spark, {})
    return DataFrame.union(
        *[_get_table_sizes(reader_session, schema) for schema in schema_facts]
    )


def gold_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema with the staged fact, then the published fact; return the final rows."""
    folder = create_work_folder(spark, "export")
    target = folder / "export"
    for fact in ("fact_staged", "fact_published"):
        export_star(start_gold(TableStore(folder / fact), data_dir, fact), target)

    feed_name_to_column = {
        feed_name: column for column, feed_name in COLUMN_TO_FEED_NAME.items()
    }
    table_names = [
        _FACT_TABLE_NAME,
        CUSTOMER.name,
        LOCATION.name,
        TRANSACTION_TYPE.name,
        JUNK.name,
        CALENDAR,
    ]
    exported_tables = {
        name: spark.read.parquet(str(target / name)) for name in table_names
    }
    return union_tables(exported_tables).withColumnsRenamed(feed_name_to_column)


def _build_view_sql(table: Table) -> str:
    """Build a query equivalent to the current ``table.read()`` that uses only the Parquet folders."""
    version = table.version()
    column_names = table.schema.names
    if not version.paths:
        return f"SELECT inline(CAST(NULL AS array<{table.schema.simpleString()}>))"

    def build_scan_sql(paths: list[str], columns: list[str]) -> str:
        select_prefix = f"SELECT {', '.join(columns)} FROM parquet."
        return " UNION ALL ".join(
            select_prefix + _quote_identifier(path) for path in paths
        )

    if not version.corrections:
        return build_scan_sql(version.paths, column_names)
    select_list = ", ".join(
        f"if(latest IS NULL, {name}, latest.{name}) AS {name}" for name in column_names
    )
    return f"""
        SELECT {select_list} FROM ({build_scan_sql(version.paths, column_names)})
        LEFT JOIN (
            SELECT {version.key} AS target,
                   max_by(struct({", ".join(column_names)}), {CORRECTED_IN}) AS latest
            FROM ({build_scan_sql(version.corrections, [*column_names, CORRECTED_IN])}) GROUP BY ALL
        ) ON {version.key} = target"""


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _get_table_sizes(spark: SparkSession, schema: str) -> DataFrame:
    keys = {CALENDAR: "date_key", _FACT_TABLE_NAME: "transaction_id"} | {
        d.name: d.key for d in DIMENSIONS
    }

    def get_table_size(name: str) -> DataFrame:
        amount = (
            F.zeroifnull(total_amount())
            if name == _FACT_TABLE_NAME
            else F.lit(None).cast("double")
        )
        return spark.table(f"{schema}.{name}").agg(
            F.count("*").alias("row_count"),
            F.count_distinct(keys[name]).alias("distinct_keys"),
            amount.alias("total_amount"),
        )

    sizes = union_tables({name: get_table_size(name) for name in STAR_TABLES})
    return sizes.select(F.lit(schema).alias("schema_name"), "*")
