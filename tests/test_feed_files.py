"""Tests for reading, validating and batching feed files. The corrupt records are synthetic."""

import json
import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import batching
from tallyhouse.plans.extract import extract
from tallyhouse.plans.sql import BATCH_ASSIGNMENTS
from tallyhouse.quality.landing import (
    Quarantine,
    parse_numbers_leniently,
    detect_schema_drift,
    validate_lines,
)
from tallyhouse.schemas import EXPORT_FIELDS, FEED_FIELDS, TEXT_LINES
from tallyhouse.sources import exports, landing
from tallyhouse.sources.files import Location
from tests.awkward import CSV_HEADER
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    list_files,
    make_df,
    to_json_line,
    write_landing_batch,
    collect_sorted_rows,
    run_sql,
)


def test_extract_casts_each_field_independently(spark, warehouse, caplog):
    expected_by_line = {
        '{"TransactionID":"ok","TransactionAmount":7,"CustomerAge":45}': (
            "ok",
            7.0,
            45,
        ),
        '{"TransactionID":12,"TransactionAmount":"7.5","CustomerAge":45.0}': (
            "12",
            None,
            None,
        ),
        '{"TransactionID":"big","CustomerAge":3000000000,"Extra":1}': (
            "big",
            None,
            None,
        ),
        '{"TransactionID":"crlf"}\r': ("crlf", None, None),
        '{"TransactionID":"cut","CustomerAge":4': (None, None, None),
        '{"TransactionID":"one"} and more': (None, None, None),
        '[{"TransactionID":"a"},{"TransactionID":"b"}]': (None, None, None),
    }
    with caplog.at_level(logging.INFO, "tallyhouse"):
        row_count = extract(
            warehouse.bronze,
            Location(
                spark, write_landing_batch(warehouse, 1, *expected_by_line, "", "  ")
            ),
        )
    bronze_df = warehouse.bronze.live().rows
    assert (
        row_count == len(expected_by_line)
        and "bank_batch_0001.json: 7 records" in caplog.text
    )
    assert_same_rows(
        bronze_df.select("transaction_id", "transaction_amount", "customer_age"),
        expected_by_line.values(),
    )


def test_unmatched_closing_bracket_is_malformed_in_all_parsers(spark):
    malformed_lines = [
        '{"TransactionID":"A"},{"TransactionID":"B"}]',
        '{"TransactionID":"A"},1] junk',
    ]
    lines = [*malformed_lines, '{"TransactionID":"A]","Extra":[1]}']
    lines_df = make_df(
        spark, TEXT_LINES, [(n, "f", line) for n, line in enumerate(lines)]
    )

    bronze_df = landing.parse_to_bronze(lines_df.selectExpr("line_text AS value"))
    assert_same_rows(bronze_df, [(None,) * 18, (None,) * 18, ("A]", *[None] * 17)])
    reasons_df = validate_lines(lines_df).select("line_id", "reason")
    assert collect_sorted_rows(reasons_df) == [
        (0, "malformed"),
        (1, "malformed"),
        (2, "missing_account"),
    ]
    assert collect_sorted_rows(parse_numbers_leniently(lines_df).select("line_id")) == [
        (2,)
    ]
    assert collect_sorted_rows(
        detect_schema_drift(lines_df).select("line_count").distinct()
    ) == [(1,)]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    expected_by_line = {
        '{"TransactionID":12345678.90}': "12345678.90",
        '{"Extra":{"a":"}"}, "TransactionID" : 1e3 , "More":{"b":{}}}': "1e3",
        '{"TransactionID":12345678901234567.25,"Location":"{\\""}': "12345678901234567.25",
        '{"TransactionID":-0}': "-0",
        '{"TransactionID":{"TransactionID":1.5}}': '{"TransactionID":1.5}',
        '{"TransactionID":"\\"Location\\":1.50"}': '"Location":1.50',
        '{"TransactionID":007}': None,
        '{"TransactionID":1.}': None,
    }
    bronze_df = landing.parse_to_bronze(
        make_df(spark, "value string", zip(expected_by_line)), F.col("value")
    )
    assert (
        dict(collect_sorted_rows(bronze_df.select("value", "transaction_id")))
        == expected_by_line
    )


def test_export_lines_split_only_on_line_feed(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{CSV_HEADER}\r\nT1,A1\r\nT3,A\rB,2\n".encode())
    records_df = exports.read_exports(Location(spark, tmp_path))
    actual_df = records_df.select("transaction_id", "account_id", "transaction_amount")
    assert collect_sorted_rows(actual_df) == [("T1", "A1", None), ("T3", "A\rB", 2.0)]
    assert exports.read_export_lines(Location(spark, tmp_path)).count() == 3


def test_rejects_exports_with_mismatched_headers(spark, tmp_path):
    first_column, *other_columns = CSV_HEADER.split(",")
    (tmp_path / "a.csv").write_text(CSV_HEADER)
    (tmp_path / "b.csv").write_text(",".join([first_column, *reversed(other_columns)]))
    with pytest.raises(ValueError, match="headers"):
        exports.read_exports(Location(spark, tmp_path))


def test_lenient_extract_casts_integral_floats_to_int(spark, warehouse):
    batch_file = write_landing_batch(
        warehouse, 1, '{"CustomerAge":45.0,"LoginAttempts":1.5,"TransactionDuration":9}'
    )
    extract(warehouse.bronze, Location(spark, batch_file), strict_ints=False)
    row = warehouse.bronze.live().rows.first()
    assert (row.customer_age, row.login_attempts, row.transaction_duration) == (
        45,
        None,
        9,
    )


def test_extract_raises_on_missing_file(spark, warehouse):
    for path in ("", warehouse.landing / "bank_batch_0001.json"):
        with pytest.raises(FileNotFoundError):
            extract(warehouse.bronze, Location(spark, path))


def test_empty_batch_writes_nothing(spark, warehouse):
    batch_file = write_landing_batch(warehouse, 1, " ")
    assert extract(warehouse.bronze, Location(spark, batch_file)) == 0
    assert list_files(warehouse.root) == {batch_file}


def test_extract_is_idempotent_even_after_archiving(spark, warehouse):
    batch_file = write_landing_batch(warehouse, 1, make_bronze_row("T1"))
    assert [
        extract(warehouse.bronze, Location(spark, batch_file)) for _ in range(2)
    ] == [1, 0]
    warehouse.bronze.archive([batch_file.name])
    assert extract(warehouse.bronze, Location(spark, batch_file)) == 0


def test_quarantine_accepts_or_rejects_every_non_blank_line(spark, folder):
    lines = [
        to_json_line(make_bronze_row("T1", customer_age=45.0)),
        to_json_line(make_bronze_row("", account_id=None)),
        to_json_line(make_bronze_row("T3", account_id="", login_attempts="1")),
        to_json_line(make_bronze_row("T4", login_attempts=1.5, transaction_date="")),
        to_json_line(make_bronze_row("T5", transaction_date="5/6/2026 9:30")),
        "not json",
        " ",
    ]
    quarantine = Quarantine(folder)
    quarantine.screen(
        make_df(spark, TEXT_LINES, [(n, "f", line) for n, line in enumerate(lines)])
    )
    reasons = ["missing_id", "missing_account", "wrong_type", "bad_date", "malformed"]
    assert_same_rows(
        quarantine.rejected(),
        [(n, "f", reason, lines[n]) for n, reason in enumerate(reasons, 1)],
    )
    assert_same_rows(
        quarantine.accepted(),
        [(0, "f", *make_bronze_row("T1", customer_age=45).values())],
    )


def test_accepted_record_matches_bronze_parser_output(spark, folder):
    line = to_json_line(
        make_bronze_row("T1", location={"town": "Northtown"}, merchant_id=7)
    )
    lines_df = make_df(
        spark, TEXT_LINES, [(0, "f", line.replace("{", '{"misfit": "x", ', 1))]
    )
    quarantine = Quarantine(folder)
    quarantine.screen(lines_df)
    assert_same_rows(
        quarantine.accepted().drop("line_id", "file_name"),
        landing.parse_to_bronze(lines_df.selectExpr("line_text AS value")),
    )


def test_export_columns_are_resolved_by_trimmed_header_name(spark, tmp_path):
    first_field, *other_fields = EXPORT_FIELDS
    fields = [first_field, *reversed(other_fields)]
    row = make_bronze_row("T1")
    path = tmp_path / "export 1.csv"
    header = ",".join(f"  {field.name} " for field in fields)
    path.write_text(
        f"{header}\r\n{','.join(str(row[field.column]) for field in fields)}\r\n"
    )
    assert collect_sorted_rows(exports.read_exports(Location(spark, path))) == [
        ("export 1.csv", *(row[field.column] for field in EXPORT_FIELDS))
    ]


def test_unclosed_quote_does_not_corrupt_other_lines(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f'{CSV_HEADER}\nT1,"open,1.5\nT2,A2,2.5\n')
    records_df = exports.read_exports(Location(spark, tmp_path))
    assert collect_sorted_rows(
        records_df.select("transaction_id", "transaction_amount")
    ) == [
        ("T1", None),
        ("T2", 2.5),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_batches_are_assigned_in_file_order(
    spark, sample_data, awkward_data, empty_data
):
    for data_dir in (str(sample_data / "sf0.01"), awkward_data, empty_data):
        start_time = datetime.now().replace(microsecond=0)
        assignments = batching.assign_batches(spark, data_dir).toArrow()
        assert_same_rows(
            assignments.drop("ingested_at"), run_sql(data_dir, BATCH_ASSIGNMENTS)
        )
        for ingested_at in set(assignments["ingested_at"].to_pylist()):
            assert (
                start_time
                <= datetime.strptime(ingested_at, "%Y-%m-%d %H:%M:%S")
                <= datetime.now()
            )


def test_large_batch_numbers_are_not_truncated(spark):
    lines_df = spark.range(10_001).selectExpr(
        "id AS line_id", "'f' AS file_name", "'T' AS line_text"
    )
    last_row = (
        batching.assign_batch_positions(lines_df, batch_size=1)
        .filter("line_id = 10000")
        .first()
    )
    assert (last_row.batch_id, last_row.batch_file) == (
        "BANK-BATCH-10001",
        "bank_batch_10001.json",
    )


def test_exports_round_trip_through_batching_and_extract(
    spark, tmp_path, warehouse, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    monkeypatch.setattr(batching, "RECORDS_PER_PACK", 40)
    (tmp_path / "in").mkdir()
    for file_name, ids in {"b.csv": range(30, 61), "a.csv": range(30)}.items():
        records = [f'T{n},"A,{n}",{n}.5' for n in ids]
        (tmp_path / "in" / file_name).write_text("\n".join([CSV_HEADER, *records, ""]))
    batch_store = batching.BatchStore(Location(spark, tmp_path / "batches"))
    batch_store.write(
        exports.read_export_lines(Location(spark, tmp_path / "in")), batch_size=20
    )

    for batch_number, expected_ids in {1: range(20), 2: range(20, 40), 4: [60]}.items():
        batch = [
            json.loads(row.value) for row in batch_store.read(batch_number).collect()
        ]
        assert sorted(int(record["TransactionID"][1:]) for record in batch) == list(
            expected_ids
        )
        assert list(batch[0]) == [field.name for field in FEED_FIELDS]

    batch_store.deliver(4, warehouse.landing)
    extract(
        warehouse.bronze,
        landing.find_delivery(warehouse.landing, "bank_batch_0004.json"),
    )
    columns = ["file_name", "account_id", "transaction_amount", "source", "batch_id"]
    assert collect_sorted_rows(warehouse.bronze.live().rows.select(columns)) == [
        ("bank_batch_0004.json", "A,60", 60.5, "bank_transactions", "BANK-BATCH-0004")
    ]
