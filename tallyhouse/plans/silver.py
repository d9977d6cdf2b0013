"""Clean bronze data into silver and compact the silver table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import month_label, month_start, parse_transaction_time
from tallyhouse.operators.dedup import max_row_per_key
from tallyhouse.sources.bronze import Deliveries
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.tables import Table, WriteResult

log = logging.getLogger(__name__)

# Cleaned rows retain batch_id because gold needs the arrival order. Silver does not expose it.
CLEANED_SCHEMA = schemas.concat_schemas(
    schemas.SILVER, schemas.schema(batch_id=schemas.TEXT)
)

_FILL_VALUES = dict.fromkeys(schemas.NUMERIC_COLUMNS, 0) | dict.fromkeys(
    schemas.CATEGORY_COLUMNS, schemas.UNKNOWN
)


def get_latest_versions(bronze: DataFrame, per_batch: bool = False) -> DataFrame:
    """Deduplicate by transaction id, keeping the row from the latest batch.

    Ties within a batch go to the row that sorts highest, and all null ids are treated as one key.
    With ``per_batch``, each batch is deduplicated separately.
    """
    keys = ["transaction_id", "batch_id"] if per_batch else ["transaction_id"]
    return max_row_per_key(bronze.select(*schemas.BRONZE.names), keys, ["batch_id"])


def fill_missing(bronze: DataFrame) -> DataFrame:
    """Fill null and NaN numbers with 0 and null categories with 'Unknown'. Ids and dates stay null."""
    columns = bronze.columns
    return bronze.fillna(
        {name: value for name, value in _FILL_VALUES.items() if name in columns}
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Fill missing values, parse the transaction date and drop the delivery-only columns."""
    parsed = fill_missing(bronze).withColumn(
        "transaction_date", parse_transaction_time()
    )
    return parsed.select(*CLEANED_SCHEMA.names)


def append_to_silver(
    silver: Table, deliveries: Deliveries, per_batch: bool = False
) -> DataFrame:
    """Clean the deliveries, append those not yet in silver and return all cleaned rows.

    The result is read from the written files, so downstream steps don't repeat the deduplication.
    """
    if not deliveries.files:
        return silver.scan([], CLEANED_SCHEMA)
    new_deliveries = deliveries.without(silver.version().marks)
    if new_deliveries.files:
        write_result = _append_cleaned(silver, new_deliveries, per_batch)
        if new_deliveries.files == deliveries.files:
            return silver.scan(write_result.paths, CLEANED_SCHEMA)
    return materialize(clean(get_latest_versions(deliveries.rows, per_batch)))


def compact(silver: Table) -> DataFrame:
    """Drop exact duplicates, rewrite silver partitioned by month and return the counts per month.

    Afterwards, ``silver.read_partitions(["2027-03-01"])`` reads only that month's partition.
    """
    original = silver.read()
    deduplicated = original.distinct().withColumn(
        "month", month_label(F.col("transaction_date"))
    )
    silver.replace(
        deduplicated.hint("rebalance", "month"), silver.version().marks, "month"
    )

    month = month_start(F.col("transaction_date")).alias("transaction_month")
    counts_before = original.groupBy(month).agg(F.count("*").alias("rows_before"))
    counts_after = (
        silver.read()
        .groupBy(month)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
        )
        .withColumnRenamed("transaction_month", "month")
    )
    return counts_before.join(
        counts_after, F.col("transaction_month").eqNullSafe(F.col("month"))
    ).drop("month")


def clean_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all of bronze into an empty silver table and return that table.

    The result holds the latest version of each transaction id, with missing values filled and the
    date parsed. Row counts before and after deduplication are logged.
    """
    silver = create_warehouse(spark, "clean").silver
    bronze = read_table(spark, data_dir, "bronze_transactions")
    append_to_silver(silver, Deliveries.named("bronze_transactions", bronze))
    return silver.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the silver history and return each month's row counts before and after.

    Only exact duplicates are dropped, so all versions of a transaction are retained.
    """
    silver = create_warehouse(spark, "compaction").silver
    return compact(seed_table(silver, data_dir, "silver_history"))


def _append_cleaned(
    silver: Table, deliveries: Deliveries, per_batch: bool
) -> WriteResult:
    input_metrics = Observation()
    observed_rows = deliveries.rows.observe(input_metrics, F.count("*").alias("rows"))
    write_result = silver.append(
        clean(get_latest_versions(observed_rows, per_batch)), deliveries.marks
    )
    input_count = input_metrics.get["rows"] if write_result.row_count else 0
    log.info(
        "silver: %d rows before duplicate removal, %d after",
        input_count,
        write_result.row_count,
    )
    return write_result
