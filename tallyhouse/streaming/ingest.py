"""Streaming ingestion of new files from the landing zone into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.schemas import BRONZE_WITH_FILE_NAME
from tallyhouse.sources import landing
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import empty_dataframe
from tallyhouse.streaming.base import run_until_caught_up


class LandingStream:
    """Appends landing files to the Parquet folder ``bronze``, one at a time and exactly once.

    The other streaming jobs can use that folder as their source. Files must be moved into the
    landing zone by an atomic rename. Spark's per-trigger limit counts part files, so the stream
    watches an ``intake`` folder that holds one delivery at a time. Each micro-batch is therefore
    one complete delivery, read in parallel.
    """

    def __init__(self, landing_zone: Location, folder: Location):
        self.zone = landing_zone
        self.intake = folder / "intake"
        self.bronze = folder / "bronze"
        self.archive = folder / "archive"
        self._checkpoint = folder / "checkpoint"

    def writer(self) -> DataStreamWriter:
        # The default maxFileAge silently skips files more than a week older than the newest one.
        reader = self.zone.spark.readStream.options(
            maxFileAge="36500d", **landing.TEXT_READ_OPTIONS
        )
        lines_df = reader.text(str(self.intake))
        return (
            landing.parse_to_bronze(lines_df, landing.file_name())
            .writeStream.format("parquet")
            .options(path=str(self.bronze), checkpointLocation=str(self._checkpoint))
        )

    def ingest_arrived(self) -> None:
        """Ingest and archive files left in ``intake`` by an interrupted run, then new files.

        Spark's ``cleanSource`` option would leave the last file behind and only log a failed move.
        Spark would also skip a file that reuses an archived name, so such a file raises
        ``FileExistsError`` and stays in the landing zone.
        """
        self._empty_intake()
        for name in self.zone.names():
            if (self.archive / name).exists():
                raise FileExistsError(f"{name} was ingested before")
            (self.zone / name).move_to(self.intake / name)
            self._empty_intake()

    def read(self) -> DataFrame:
        """Return the rows ingested so far, including their ``file_name``."""
        spark = self.zone.spark
        if not self.bronze.exists():
            return empty_dataframe(spark, BRONZE_WITH_FILE_NAME)
        return spark.read.schema(BRONZE_WITH_FILE_NAME).parquet(str(self.bronze))

    def _empty_intake(self) -> None:
        for name in self.intake.names():
            run_until_caught_up(self.writer())
            (self.intake / name).move_to(self.archive / name)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured landing files into bronze, restarting halfway, and return bronze.

    The result matches batch extraction, and all files are archived.
    """
    folder = create_work_folder(spark, "stream-ingest")
    staging_dir = folder / "outbox"
    stream = LandingStream(folder / "landing", folder)
    file_names = landing.write_deliveries(
        read_table(spark, data_dir, "landing_lines"), staging_dir
    ).names()
    midpoint = (len(file_names) + 1) // 2
    for file_group in (file_names[:midpoint], file_names[midpoint:]):
        for name in file_group:
            (staging_dir / name).move_to(stream.zone / name)
        stream.ingest_arrived()
    return stream.read()
