"""Erase customers whose retention period has expired.

Their rows are spread across nearly all old files and would remain readable through earlier table
versions. The warehouse is therefore rewritten to a new folder, without table history. Once jobs
and readers have switched over, the operator must delete the old folder; this library does not
delete anything.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.batches import batch_file_for_id
from tallyhouse.functions.dates import date_key, parse_transaction_time
from tallyhouse.operators.merge import exclude_by_keys
from tallyhouse.operators.stack import union_tables
from tallyhouse.plans.publish import STAR_TABLES
from tallyhouse.plans.star import CUSTOMER
from tallyhouse.schemas import INT, LONG, TEXT, schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import get_shared_folder
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import Table, TableVersion
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_CUTOFF = 20270701

_COUNT_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "staged_rows",
    "published_rows",
    "dimension_rows",
)
ERASURE_REPORT_SCHEMA = schema(
    customer_key=TEXT, last_date_key=INT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def erase_expired_customers(
    source: Warehouse, target: Warehouse, cutoff: int
) -> DataFrame:
    """Copy ``source`` to ``target``, excluding customers whose last date key is before ``cutoff``.

    Returns one row per erased customer with the erased row count per table. Customers with no date
    and rows with no customer are retained. Landing files are not copied. Data already in the target
    is skipped, so an interrupted erasure can be resumed by rerunning it. Loads must not run until
    the erasure is complete.
    """
    if source.streams.exists():
        raise ValueError("the checkpoints of a streamed warehouse cannot be moved")
    report = Table(target.root / "erased", ERASURE_REPORT_SCHEMA)
    request = {"source": source.root.qualified(), "cutoff": cutoff}
    if not report.exists():
        if set(target.root.names()) - {"erased"}:
            raise FileExistsError(f"{target.root} is not empty")
        report.replace(
            find_expired_customers(_read_customer_tables(source), cutoff), request
        )
    if report.version().marks != request:
        raise FileExistsError(f"{target.root} holds another erasure")
    expired_customers = report.read()

    def exclude_expired(df: DataFrame) -> DataFrame:
        if not {"account_id", CUSTOMER.key} & set(df.columns):
            return df
        keyed = df.withColumn(CUSTOMER.key, _customer_key_expr(df))
        return exclude_by_keys(keyed, expired_customers, CUSTOMER.key).select(
            df.columns
        )

    def copy_table(
        source_table: Table, target_table: Table, *earlier_versions: TableVersion
    ) -> None:
        versions = {
            version.number: version
            for version in (*earlier_versions, source_table.version())
        }
        versions.pop(0, None)
        for version in list(versions.values())[target_table.version().number :]:
            target_table.replace(
                exclude_expired(source_table.read(version)), version.marks
            )

    store_pairs = ((source.gold, target.gold), (source.published, target.published))
    copy_tasks = [
        partial(source.bronze.copy_to, target.bronze, exclude_expired),
        partial(copy_table, source.silver, target.silver),
        partial(copy_table, source.gold.fact, target.gold.fact),
        # Rollbacks need the fact table version from before the first load.
        partial(
            copy_table,
            source.published.fact,
            target.published.fact,
            source.fact_before_loads(),
        ),
        *(
            partial(copy_table, src[name], dst[name])
            for src, dst in store_pairs
            for name in STAR_TABLES[:-1]
        ),
    ]
    run_concurrently(source.spark, copy_tasks)
    target.ledger.record(source.ledger.finished())
    log.info("%s is complete; move there and destroy %s", target.root, source.root)
    return expired_customers


def find_expired_customers(tables: Mapping[str, DataFrame], cutoff: int) -> DataFrame:
    """Return the customers whose ``last_date_key`` is before ``cutoff``, with row counts per table."""
    activity = {
        name: df.select(
            _customer_key_expr(df).alias(CUSTOMER.key), _date_key_expr(df).alias("day")
        )
        for name, df in tables.items()
    }
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    return (
        union_tables(activity)
        .groupBy(CUSTOMER.key)
        .agg(F.max("day").alias("last_date_key"), *counts)
        .filter(F.isnotnull(CUSTOMER.key) & (F.col("last_date_key") < cutoff))
    )


def expired_account_erasure(
    spark: SparkSession, data_dir: str, cutoff: int = RETENTION_CUTOFF
) -> DataFrame:
    """Erase expired customers from a working copy and return the erased row counts per customer."""
    bronze = read_table(spark, data_dir, "bronze_transactions")
    with get_shared_folder(spark).temporary_child("before-erasure") as folder:
        source = Warehouse(folder)
        source.bronze.restore(
            bronze.withColumn("file_name", batch_file_for_id(F.col("batch_id")))
        )
        seed_table(source.silver, data_dir, "silver_history")
        seed_table(source.gold.fact, data_dir, "fact_staged")
        seed_table(source.published.fact, data_dir, "fact_published")
        seed_table(source.gold[CUSTOMER.name], data_dir, CUSTOMER.name)
        return erase_expired_customers(
            source, create_warehouse(spark, "erasure"), cutoff
        )


def _read_customer_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    gold = warehouse.gold
    published = warehouse.published
    tables = (warehouse.silver, gold.fact, published.fact, gold[CUSTOMER.name])
    return dict(
        zip(
            _COUNT_COLUMNS,
            [warehouse.bronze.all_rows(), *(table.read() for table in tables)],
        )
    )


def _customer_key_expr(df: DataFrame) -> Column:
    return F.col(CUSTOMER.key) if CUSTOMER.key in df.columns else CUSTOMER.hashed_key()


def _date_key_expr(df: DataFrame) -> Column:
    """Build the date key from ``transaction_date`` or ``date_key``, or null if neither exists."""
    dtypes = dict(df.dtypes)
    if "transaction_date" in dtypes:
        is_string = dtypes["transaction_date"] == "string"
        return date_key(parse_transaction_time() if is_string else "transaction_date")
    return F.col("date_key") if "date_key" in dtypes else F.lit(None).cast("int")
