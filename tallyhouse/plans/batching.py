"""Split an export into numbered batches of JSON lines with ingestion metadata."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import batches
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.schemas import FEED_FIELDS
from tallyhouse.sources import exports, landing
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table

# The feed's default batch size and the source name added to its records.
BATCH_SIZE = 50
SOURCE_NAME = "bank_transactions"

RECORDS_PER_PACK = 100_000


def assign_batch_positions(
    lines: DataFrame, batch_size: int = BATCH_SIZE, now: datetime | None = None
) -> DataFrame:
    """Filter export lines to records and add their batch, position and ingestion metadata.

    Records are numbered across all files, ordered by ``file_name`` and then ``line_id``.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    records = lines.filter(exports.is_record(F.col("line_text")))
    batch_number = F.expr(f"(running_total - 1) div {batch_size} + 1")
    return with_running_total(records, [], ["file_name", "line_id"]).select(
        "line_id",
        batch_number.alias("batch_number"),
        ((F.col("running_total") - 1) % batch_size + 1)
        .cast("int")
        .alias("batch_position"),
        batches.batch_id(batch_number).alias("batch_id"),
        batches.batch_file(batch_number).alias("batch_file"),
        F.lit(SOURCE_NAME).alias("source"),
        F.lit(f"{now or datetime.now():%Y-%m-%d %H:%M:%S}").alias("ingested_at"),
        "line_text",
    )


class BatchStore:
    """Stores an export's batches as JSON lines, so that each can be read or delivered separately.

    One file per 50 records would create too many small files, so consecutive small batches share
    a ``pack`` partition. Reading a batch scans only that partition.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._layout = folder / "_layout.json"

    def write(self, lines: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
        """Split export lines into batches, write them and return each line's batch assignment."""
        assignments = assign_batch_positions(lines, batch_size)
        batches_per_pack = max(1, RECORDS_PER_PACK // batch_size)
        record = F.struct(
            *[F.col(field.column).alias(field.name) for field in FEED_FIELDS]
        )
        exports.parse_records(assignments).select(
            F.expr(f"(batch_number - 1) div {batches_per_pack} AS pack"),
            F.to_json(record, {"ignoreNullFields": "false"}),
        ).write.partitionBy("pack").text(str(self.folder))
        self._layout.write_text(json.dumps({"batches_per_pack": batches_per_pack}))
        return assignments.drop("line_text")

    def read(self, number: int) -> DataFrame:
        """Return the JSON lines of one batch in the ``value`` column."""
        pack = (number - 1) // json.loads(self._layout.read_text())["batches_per_pack"]
        batch_id = F.get_json_object("value", "$.batch_id")
        lines = landing.read_lines(self.folder / f"pack={pack}")
        return lines.filter(batch_id == batches.BATCH_ID_FORMAT % number)

    def deliver(self, number: int, landing_zone: Location) -> None:
        """Atomically write one batch to a landing zone."""
        file_name = batches.BATCH_FILE_FORMAT % number
        with landing_zone.temporary_child("_arriving") as staging_dir:
            self.read(number).write.text(str(staging_dir))
            staging_dir.move_to(
                landing_zone / landing.get_partition_folder_name(file_name)
            )


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the captured exports into batches, write them and return each line's batch assignment.

    Only the last batch can be partial. All records get this run's timestamp as ``ingested_at``.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return BatchStore(create_work_folder(spark, "batches")).write(lines, batch_size)
