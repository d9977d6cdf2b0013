"""The command line: one command per job, for a scheduler to call. A failed job exits non-zero."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import find_queries
from tallyhouse.functions.dates import date_from_key, month_label
from tallyhouse.plans import (
    archive,
    batching,
    catch_up,
    daily,
    extract,
    publish,
    remote,
    share,
    silver,
)
from tallyhouse.plans.backfill import backfill_star
from tallyhouse.plans.erasure import erase_expired_customers
from tallyhouse.plans.migrate import IMPORTABLE_TABLES, import_tables
from tallyhouse.plans.rollback import roll_back
from tallyhouse.plans.star import DIMENSIONS
from tallyhouse.plans.transform import transform
from tallyhouse.schemas import BATCH_RUNS
from tallyhouse.session import build_session
from tallyhouse.sources import exports
from tallyhouse.sources.files import Location
from tallyhouse.sources.jdbc import SqlWarehouse
from tallyhouse.sources.tables import empty_dataframe
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.warehouse import fact_stream, load_new_files

_ROWS_SHOWN = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command named by ``arguments``, by default those of the process."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    if command is _queries:
        command()
    elif "warehouse" in options:
        command(
            Warehouse(Location(build_session(master), options.pop("warehouse"))),
            **options,
        )
    else:
        command(build_session(master), **options)


def _split_export(
    spark: SparkSession, export: str, batches: str, batch_size: int
) -> None:
    """Cut CSV exports into numbered batches of JSON lines."""
    lines = exports.read_export_lines(Location(spark, export))
    batching.BatchStore(Location(spark, batches)).write(lines, batch_size)


def _deliver(warehouse: Warehouse, batches: str, number: int) -> None:
    """Put one batch of a split export into the landing zone."""
    batching.BatchStore(Location(warehouse.spark, batches)).deliver(
        number, warehouse.landing
    )


def _daily(
    warehouse: Warehouse, run_date: date, options_file: str | None, schema: str | None
) -> None:
    """Load one day's landing file from end to end."""
    daily.run_day(
        warehouse, run_date, _connect(warehouse, options_file) if options_file else None
    )
    if schema and warehouse.published.fact.exists():
        share.publish_to_catalog(warehouse.published, schema)


def _extract(warehouse: Warehouse, batch_file: str, lenient_ints: bool) -> None:
    """Append one JSON-lines file to bronze."""
    extract.extract(
        warehouse.bronze, Location(warehouse.spark, batch_file), not lenient_ints
    )


def _transform(warehouse: Warehouse) -> None:
    """Clean the waiting bronze rows into silver and gold."""
    transform(warehouse)


def _publish(warehouse: Warehouse, schema: str | None) -> None:
    """Publish gold to the store that readers use."""
    publish.publish(warehouse.gold, warehouse.published)
    if schema:
        share.publish_to_catalog(warehouse.published, schema)


def _register(warehouse: Warehouse, schema: str) -> None:
    """Point the views of a catalog schema at the published tables as they are now."""
    share.publish_to_catalog(warehouse.published, schema)


def _export(warehouse: Warehouse, target: str) -> None:
    """Write the published star as one plain Parquet folder per table."""
    share.export_star(warehouse.published, Location(warehouse.spark, target))


def _publish_remote(warehouse: Warehouse, options_file: str) -> None:
    """Publish gold to a SQL warehouse over JDBC."""
    remote.publish_and_record(warehouse, _connect(warehouse, options_file))


def _archive(warehouse: Warehouse, runs: str | None) -> None:
    """Archive the bronze batches that are published or have a successful run."""
    warehouse.finish_published()
    archive.archive_successful_batches(
        warehouse.bronze, _read_runs(warehouse.spark, runs)
    )


def _catch_up(warehouse: Warehouse, through: date | None, runs: str | None) -> None:
    """Load all pending batches at once."""
    if through:
        extract.extract_batch_files(
            warehouse.bronze, daily.list_arrived_files(warehouse, through).values()
        )
    _show(catch_up.catch_up(warehouse, _read_runs(warehouse.spark, runs)))


def _stream(warehouse: Warehouse) -> None:
    """Stream all new landing files into the published star, instead of daily runs."""
    load_new_files(warehouse)


def _backfill(warehouse: Warehouse) -> None:
    """Add the members and transactions that silver has and the published star lacks."""
    backfill_star(warehouse)


def _import_tables(warehouse: Warehouse, zone: str, **sources: str | None) -> None:
    """Start from the Parquet tables of an earlier pipeline."""
    given = {
        name: Location(warehouse.spark, path) for name, path in sources.items() if path
    }
    import_tables(warehouse, given, zone)


def _roll_back(warehouse: Warehouse, batch_ids: list[str]) -> None:
    """Take faulty batches back out of the published fact and silver, and set them aside."""
    roll_back(warehouse, batch_ids)


def _erase(warehouse: Warehouse, target: str, cutoff: date) -> None:
    """Write the warehouse anew, without the customers who were last active before a day."""
    successor = Warehouse(Location(warehouse.spark, target))
    _show(erase_expired_customers(warehouse, successor, int(f"{cutoff:%Y%m%d}")))


def _compact(warehouse: Warehouse) -> None:
    """Rewrite silver and the published fact by month, and merge the dimensions' small files."""
    _show(silver.compact(warehouse.silver))
    warehouse.published.fact.compact(month_label(date_from_key()))
    fact_stream(warehouse).compact()
    for store in (warehouse.gold, warehouse.published):
        for dimension in DIMENSIONS:
            store[dimension.name].compact()


def _status(warehouse: Warehouse) -> None:
    """Show which tables are published and their sizes."""
    _show(publish.probe(warehouse.published, publish.STAR_TABLES))


def _superseded(warehouse: Warehouse) -> None:
    """List the data that only earlier table versions use, for a retention job to remove."""
    stores = (warehouse.gold, warehouse.published)
    for table in [
        warehouse.silver,
        *(s[name] for s in stores for name in publish.STAR_TABLES),
    ]:
        # A rollback needs the fact as it was before the first load.
        for path in table.superseded(kept=[warehouse.fact_before_loads()]):
            print(path)


def _queries() -> None:
    """List the queries and what each returns."""
    for name, query in find_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a report, check, model or replay on a warehouse or a snapshot."""
    result = find_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _connect(warehouse: Warehouse, options_file: str) -> SqlWarehouse:
    options = json.loads(Location(warehouse.spark, options_file).read_text())
    return SqlWarehouse(warehouse.spark, options)


def _read_runs(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        spark.read.schema(BATCH_RUNS).parquet(path)
        if path
        else empty_dataframe(spark, BATCH_RUNS)
    )


def _show(rows: DataFrame) -> None:
    rows.show(_ROWS_SHOWN, truncate=False)


def _day(text: str) -> date:
    return datetime.fromisoformat(text).date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, on_warehouse: bool = True) -> Callable:
        name = command.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if on_warehouse:
            subparser.add_argument("warehouse", help="root folder of the warehouse")
        return subparser.add_argument

    argument = add(_split_export, on_warehouse=False)
    argument("export", help="a CSV file or a folder of them")
    argument("batches", help="new folder for the batches")
    argument("--batch-size", type=int, default=batching.BATCH_SIZE)

    argument = add(_deliver)
    argument("batches", help="folder written by split-export")
    argument("number", type=int, help="batch number")

    argument = add(_daily)
    argument("run_date", type=_day, help="ISO date; a time of day is ignored")
    argument(
        "--remote",
        dest="options_file",
        help="publish there instead; see publish-remote",
    )
    argument("--schema", help="then switch this catalog schema's views; see register")

    argument = add(_extract)
    argument("batch_file")
    argument(
        "--lenient-ints", action="store_true", help="read 45.0 as 45 instead of null"
    )

    add(_transform)
    add(_publish)(
        "--schema", help="then switch this catalog schema's views; see register"
    )
    add(_register)("schema", help="created if it is missing")
    add(_export)("target", help="folder for the six tables")
    add(_publish_remote)(
        "options_file", help="JSON file with the options of Spark's JDBC source"
    )
    add(_archive)("--runs", help="the scheduler's log, as Parquet")

    argument = add(_catch_up)
    argument(
        "--through", type=_day, help="first extract the landing files up to this date"
    )
    argument("--runs", help="the scheduler's log, as Parquet")

    argument = add(_import_tables)
    argument("zone", help="the time zone in which the earlier pipeline read the feed")
    for name in IMPORTABLE_TABLES:
        argument(
            f"--{name.replace('_', '-')}", help="Parquet folder to take this table from"
        )

    add(_roll_back)("batch_ids", nargs="+", help="such as BANK-BATCH-0570")

    argument = add(_erase)
    argument("target", help="root folder of the new warehouse")
    argument("cutoff", type=_day, help="ISO date")

    for command in (_stream, _backfill, _compact, _status, _superseded):
        add(command)

    add(_queries, on_warehouse=False)
    argument = add(_query, on_warehouse=False)
    argument(
        "name", choices=find_queries(), metavar="NAME", help="see the command queries"
    )
    argument(
        "data_dir", help="a warehouse, or a folder with one Parquet file per table"
    )
    argument(
        "--output",
        help="new folder for the whole result; without it, the start is shown",
    )
    return parser
