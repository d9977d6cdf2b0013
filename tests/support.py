"""Helpers for building test tables and comparing results. All accounts and transactions are synthetic."""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.batches import BATCH_FILE_FORMAT, BATCH_ID_FORMAT
from tallyhouse.operators.graph import TASK_EDGES_SETTING
from tallyhouse.operators.ordered import SLICE_ROWS_SETTING
from tallyhouse.plans.migrate import LEGACY_TABLE_NAMES
from tallyhouse.sources.warehouse import Warehouse

# Lower the thresholds so that small inputs exercise the large-data code paths.
LARGE_DATA_SIMULATION_CONF = {
    SLICE_ROWS_SETTING: 16,
    TASK_EDGES_SETTING: 30,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_bronze_row(transaction_id: str | None, batch: int = 1, **overrides) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "account_id": "A1",
        "transaction_amount": 10.0,
        "transaction_date": "5/6/2026 09:30",
        "transaction_type": "Debit",
        "transaction_duration": 30,
        "account_balance": 100.0,
        "channel": "ATM",
        "location": "Northtown",
        "device_id": "D1",
        "ip_address": "192.0.2.1",
        "merchant_id": "M1",
        "customer_age": 40,
        "customer_occupation": "Teacher",
        "login_attempts": 1,
        "source": "bank_transactions",
        "ingested_at": "2026-05-07 00:10:00",
        "batch_id": BATCH_ID_FORMAT % batch,
    }
    return defaults | overrides


def make_silver_row(transaction_id: str | None, **overrides) -> dict:
    defaults = make_bronze_row(
        transaction_id, transaction_date=datetime(2026, 5, 6, 9, 30)
    )
    return {name: defaults[name] for name in schemas.SILVER.names} | overrides


def make_fact_row(transaction_id: str | None, **overrides) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "customer_key": md5("A1"),
        "transaction_type_key": md5("Debit"),
        "date_key": 20260506,
        "location_key": md5("Northtown"),
        "junk_key": md5("ATM|M1"),
        "transaction_amount": 10.0,
        "transaction_duration": 30,
        "account_balance": 100.0,
        "login_attempts": 1,
    }
    return defaults | overrides


def to_json_line(row: dict) -> str:
    return json.dumps({field.name: row[field.column] for field in schemas.FEED_FIELDS})


def write_landing_batch(warehouse: Warehouse, batch: int, *lines: dict | str) -> Path:
    """Write a batch file to the landing zone, serializing bronze rows as JSON and strings verbatim."""
    path = Path(str(warehouse.landing), BATCH_FILE_FORMAT % batch)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{x if isinstance(x, str) else to_json_line(x)}\n" for x in lines)
    )
    return path


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_data_folder(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write a Parquet snapshot of the given rows, plus legacy copies. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
        if LEGACY_TABLE_NAMES.get(name, name) != name:
            pq.write_table(
                _to_legacy_table(table), folder / f"{LEGACY_TABLE_NAMES[name]}.parquet"
            )
    return str(folder)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[dict | tuple],
) -> list[tuple]:
    """Collect rows as tuples, sorted so that floating-point noise does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row.values() if isinstance(row, dict) else row) for row in result]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_files(folder) -> set[Path]:
    return {path for path in Path(str(folder)).rglob("*") if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written, excluding subqueries."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_shuffle_records(fresh_df._jdf.queryExecution().executedPlan())


def measure_execution_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and sum its stages' peak execution memory (sorts, aggregations, joins), in bytes."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert stages
    return sum(stage.peakExecutionMemory() for stage in stages)


def _to_legacy_table(table: pa.Table) -> pa.Table:
    """Rename columns to their feed names and cast timestamps to UTC."""
    utc_timestamp = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_timestamp) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(
        columns,
        [schemas.COLUMN_TO_FEED_NAME.get(name, name) for name in table.column_names],
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 1e-4:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted and type(found) is type(wanted)
