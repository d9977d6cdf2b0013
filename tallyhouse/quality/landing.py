"""Data quality checks on raw landing lines, before the strict schema nulls out invalid values."""

import logging
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tallyhouse import schemas
from tallyhouse.functions import json_lines
from tallyhouse.functions.dates import parse_transaction_time
from tallyhouse.functions.numbers import parse_decimal
from tallyhouse.schemas import DOUBLE, FEED_FIELDS, INT, NUMERIC_FIELDS, TEXT
from tallyhouse.sources.files import Location, is_within_size_limit, plain_path
from tallyhouse.sources.landing import with_bronze_columns
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

_SMALL_INPUT_BYTES = 64 * 2**20
_REJECTED_SCHEMA = schemas.schema(
    line_id=schemas.LONG, file_name=TEXT, reason=TEXT, line_text=TEXT
)


def parse_numbers_leniently(lines_df: DataFrame) -> DataFrame:
    """Parse each JSON object's numeric fields, accepting quoted numbers and decimals for ints.

    ``recovered_fields`` counts the values that the strict schema would have set to null.
    """
    # VariantType accepts any JSON value and preserves its original type.
    variant_fields = [field._replace(kind=VariantType()) for field in NUMERIC_FIELDS]
    record = F.col("record")
    parsed_columns, recovered_flags = {}, []
    for _, column, data_type in NUMERIC_FIELDS:
        parsed_columns[column] = parse_decimal(
            record[column].try_cast("string")
        ).try_cast(data_type)
        json_type = F.schema_of_variant(record[column])
        is_type_mismatch = (
            json_type != "BIGINT" if data_type == INT else json_type == "STRING"
        )
        recovered_flags.append((F.isnotnull(column) & is_type_mismatch).cast("int"))
    return (
        _with_pushdown_barrier(
            lines_df,
            "record",
            json_lines.parse_typed_record(F.col("line_text"), variant_fields),
        )
        .filter(json_lines.is_object(record))
        .withColumns(parsed_columns)
        .select(
            "line_id",
            *parsed_columns,
            reduce(add, recovered_flags).alias("recovered_fields")
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line and add the first rejection ``reason``, or null if it is valid."""
    line, record = F.col("line_text"), F.col("record")
    records_df = with_bronze_columns(
        _repartition_small_input(lines_df)
        .filter(json_lines.has_content(line))
        .withColumn(
            "record", json_lines.parse_typed_record(line, FEED_FIELDS, ints_as=DOUBLE)
        )
    )
    cast_failures = [
        record[name].isNotNull() & F.isnull(name) for name in schemas.NUMERIC_COLUMNS
    ]
    has_type_mismatch = reduce(or_, cast_failures, record["misfit"].isNotNull())
    reason = (
        F.when(~json_lines.is_object(record), "malformed")
        .when(F.expr("coalesce(transaction_id, '') = ''"), "missing_id")
        .when(F.expr("coalesce(account_id, '') = ''"), "missing_account")
        .when(has_type_mismatch, "wrong_type")
        .when(parse_transaction_time().isNull(), "bad_date")
    )
    return records_df.withColumn("reason", reason).drop("record")


class Quarantine:
    """Stores rejected lines and accepted records in separate partitions, written in one pass."""

    def __init__(self, folder: Location):
        self._table = Table(
            folder, schemas.concat_schemas(_REJECTED_SCHEMA, schemas.BRONZE)
        )

    def screen(self, lines_df: DataFrame) -> None:
        """Append each non-blank line as accepted or rejected. Invalid lines never fail the job."""
        is_rejected = F.col("reason").isNotNull()
        validated_df = validate_lines(lines_df).withColumns(
            {
                "line_text": F.when(is_rejected, F.col("line_text")),
                "status": F.when(is_rejected, "rejected").otherwise("accepted"),
            }
        )
        write_result = self._table.append(validated_df, partition_by="status")
        log.info("quarantine: %d lines screened", write_result.row_count)

    def rejected(self) -> DataFrame:
        """Return the quarantined lines, unmodified, with their rejection reason."""
        return self._table.read_partitions(["rejected"]).select(_REJECTED_SCHEMA.names)

    def accepted(self) -> DataFrame:
        """Return the records that passed validation, as bronze rows."""
        return self._table.read_partitions(["accepted"]).select(
            "line_id", *schemas.BRONZE_WITH_FILE_NAME.names
        )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Count lines per file, field and JSON type. Absent declared fields have the type 'missing'.

    Nearly all lines in a file share the same field names and types, so lines are first aggregated
    by schema and only the distinct schemas are exploded.
    """
    schema_counts_df = (
        _with_pushdown_barrier(
            lines_df, "tokens", json_lines.parse_key_value_tokens(F.col("line_text"))
        )
        .filter("tokens IS NOT NULL")
        .groupBy(
            "file_name",
            F.col("tokens.key").alias("names"),
            F.transform("tokens.value", json_lines.kind_of).alias("kinds"),
        )
        .agg(F.count("*").alias("lines"))
    )
    declared_fields = F.lit([field.name for field in FEED_FIELDS])
    # Reverse both arrays so that a duplicate JSON key resolves to its last value.
    field_names = F.reverse(F.transform("names", json_lines.string_of))
    position = F.array_position("names", F.col("field_name")).cast("int")
    json_type = F.coalesce(F.get("kinds", position - 1), F.lit("missing"))
    return (
        schema_counts_df.withColumns(
            {"names": field_names, "kinds": F.reverse("kinds")}
        )
        .withColumn("field_name", F.explode(F.array_union("names", declared_fields)))
        .groupBy(
            "file_name",
            "field_name",
            json_type.alias("json_kind"),
            F.array_contains(declared_fields, F.col("field_name")).alias("is_declared"),
        )
        .agg(F.sum("lines").alias("line_count"))
    )


def landing_lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the numeric fields of the captured landing lines.

    Returns one row per JSON object, showing the values that the regular load loses: it turns
    quoted numbers, or ages like 45.0, into null and then 0.
    """
    return parse_numbers_leniently(read_table(spark, data_dir, "landing_lines"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the captured landing lines and return the rejected ones.

    The ``reason`` is the first of 'malformed', 'missing_id', 'missing_account', 'wrong_type' and
    'bad_date' that applies. The raw line is preserved so that it can be fixed and resubmitted.
    """
    quarantine = Quarantine(create_work_folder(spark, "quarantine"))
    quarantine.screen(read_table(spark, data_dir, "landing_lines"))
    return quarantine.rejected()


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in each captured landing file.

    This surfaces renamed or retyped fields, which silently become null instead of failing the load.
    """
    return detect_schema_drift(read_table(spark, data_dir, "landing_lines"))


def _with_pushdown_barrier(
    lines_df: DataFrame, name: str, parse_expr: Column
) -> DataFrame:
    """Add a column via a generator to block predicate pushdown, which would re-parse each line."""
    return _repartition_small_input(lines_df).withColumn(
        name, F.explode_outer(F.array(parse_expr))
    )


def _repartition_small_input(lines_df: DataFrame) -> DataFrame:
    """Repartition a small input with too few splits, as parsing costs far more than the shuffle."""
    spark = lines_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = lines_df.inputFiles()
    if 0 < len(files) < parallelism and is_within_size_limit(
        spark, map(plain_path, files), _SMALL_INPUT_BYTES
    ):
        return lines_df.repartition(parallelism, "line_id")
    return lines_df
