import json

import pytest

from tallyhouse import cli
from tallyhouse.catalog import find_queries
from tallyhouse.sources.files import Location
from tallyhouse.sources.jdbc import SqlWarehouse, embedded_database
from tests.awkward import CSV_HEADER
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_export_to_report(spark, run, tmp_path, warehouse):
    root = warehouse.root
    export_path = tmp_path / "export.csv"
    batches_dir = tmp_path / "batches"
    export_path.write_text(
        "\n".join([CSV_HEADER, *(f"T{n},A1,{n},5/6/2026 09:30" for n in range(5))])
    )
    run("split-export", export_path, batches_dir, "--batch-size", 2)
    for batch_number in (1, 2, 3):
        run("deliver", root, batches_dir, batch_number)

    run("daily", root, "2026-05-07T03:00:00+00:00")
    run("extract", root, warehouse.landing / "file_name=bank_batch_0002.json")
    for step in ("transform", "publish", "archive"):
        run(step, root)
    assert "BANK-BATCH-0003" in run("catch-up", root, "--through", "2026-05-09")
    assert len(warehouse.ledger.finished()) == 3 and not warehouse.bronze.live().files

    run("backfill", root)
    assert "2026-05-01" in run("compact", root)
    assert "FACT_TRANSACTIONS" in run("status", root)
    assert sum("/silver/" in line for line in run("superseded", root).splitlines()) == 3

    run("query", "daily_totals_calendar", root, "--output", tmp_path / "report")
    [daily_totals] = spark.read.parquet(str(tmp_path / "report")).collect()
    assert (daily_totals.transactions, daily_totals.total_amount) == (5, 10.0)

    with embedded_database(Location(spark, tmp_path)) as options:
        (tmp_path / "options.json").write_text(json.dumps(options))
        run("publish-remote", root, tmp_path / "options.json")
        assert SqlWarehouse(spark, options).row_count("fact_transactions") == 5

    run("roll-back", root, "BANK-BATCH-0003")
    run("register", root, "from_the_command_line")
    assert spark.table("from_the_command_line.fact_transactions").count() == 4
    run("erase", root, tmp_path / "erased", "2026-05-07")
    run("export", tmp_path / "erased", tmp_path / "plain")
    assert spark.read.parquet(str(tmp_path / "plain" / "fact_transactions")).isEmpty()


def test_imports_table_from_parquet(spark, run, tmp_path, warehouse):
    locations_df = spark.sql("SELECT 'Northtown' AS Location, 'k' AS location_key")
    locations_df.write.parquet(str(tmp_path / "old"))
    run("import-tables", warehouse.root, "UTC", "--dim-location", tmp_path / "old")
    assert collect_sorted_rows(warehouse.gold["dim_location"].read()) == [
        ("k", "Northtown")
    ]


def test_lists_queries_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert descriptions.keys() == find_queries().keys()


def test_extract_fails_without_batch_file(run, warehouse):
    with pytest.raises(SystemExit) as exc_info:
        run("extract", warehouse.root)
    assert exc_info.value.code != 0


def test_query_fails_when_input_table_is_missing(run, warehouse):
    with pytest.raises(FileNotFoundError, match="fact_published"):
        run("query", "cohort_retention", warehouse.root)
