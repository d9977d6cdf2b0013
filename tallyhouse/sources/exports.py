"""Read the source system's CSV exports, whose header names are padded with spaces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_lines import has_content
from tallyhouse.functions.numbers import parse_decimal, to_exact_int
from tallyhouse.schemas import DOUBLE, EXPORT_FIELDS, INT, TEXT, FeedField, schema
from tallyhouse.sources import landing
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table

_CSV_OPTIONS = {"quote": '"', "escape": '"'}
_RAW_CSV_SCHEMA = schema(
    **{f"cell_{index}": TEXT for index in range(len(EXPORT_FIELDS))}
)
_EXPORT_FIELD_NAMES = tuple(field.name for field in EXPORT_FIELDS)


def read_exports(location: Location) -> DataFrame:
    """Read a CSV file or a folder of CSV files into typed records with their ``file_name``.

    Fields are matched by trimmed header name, and conflicting headers raise ``ValueError``.
    Without a complete header, the default column order applies. Header lines are detected at any
    position, so a file may be split into parts or be a concatenation of several files.
    """
    lines_df = read_export_lines(location).drop("line_id")
    line = F.col("line_text")
    cells = F.slice(F.split(line, ","), 1, len(_EXPORT_FIELD_NAMES))
    names = F.transform(cells, lambda cell: F.btrim(cell, F.lit(' "'))).alias("names")
    headers_df = lines_df.filter(_is_header(line)).select(names)
    complete_df = headers_df.filter(
        F.sort_array("names") == F.lit(sorted(_EXPORT_FIELD_NAMES))
    )
    column_orders = [row.names for row in complete_df.distinct().take(2)]
    if len(column_orders) > 1:
        raise ValueError(f"the headers in {location} differ: {column_orders}")
    return parse_records(lines_df.filter(is_record(line)), *column_orders)


def read_export_lines(location: Location) -> DataFrame:
    """Read export files as lines, with a ``line_id`` that increases within each file.

    Lines end with LF or CRLF. A carriage return anywhere else is preserved.
    """
    # The counter orders lines within a split; the split offset orders splits within a file.
    line_id = F.struct(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("counter"),
    )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return landing.read_lines(location).select(
        line_id.alias("line_id"), landing.file_name(), line.alias("line_text")
    )


def is_record(line: Column) -> Column:
    """Return whether an export line is neither blank nor a header."""
    return has_content(line) & ~_is_header(line)


def parse_records(
    lines_df: DataFrame, header: Sequence[str] = _EXPORT_FIELD_NAMES
) -> DataFrame:
    """Replace ``line_text`` with typed columns, using ``header`` as the CSV column order."""
    fields = [
        _typed(F.col(f"cells.cell_{header.index(f.name)}"), f) for f in EXPORT_FIELDS
    ]
    cells = F.from_csv("line_text", F.lit(_RAW_CSV_SCHEMA.simpleString()), _CSV_OPTIONS)
    return (
        lines_df.withColumn("cells", cells)
        .select("*", *fields)
        .drop("line_text", "cells")
    )


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the captured exports as CSV files and read them into typed records.

    Headers and blank lines are skipped. Missing fields and invalid numbers become null, extra
    fields are ignored, and strings are left unchanged.
    """
    df = read_table(spark, data_dir, "export_lines").sortWithinPartitions(
        "file_name", "line_id"
    )
    return read_exports(
        landing.write_deliveries(df, create_work_folder(spark, "exports"))
    )


def _is_header(line: Column) -> Column:
    return line.rlike(rf'^ *("?) *{_EXPORT_FIELD_NAMES[0]} *\1 *(,|\z)')


def _typed(cell: Column, field: FeedField) -> Column:
    """Cast a cell to its field's type. Invalid numbers become null; 45.0 is a valid int."""
    if field.kind == DOUBLE:
        cell = parse_decimal(cell)
    elif field.kind == INT:
        cell = to_exact_int(parse_decimal(cell))
    return cell.alias(field.column)
