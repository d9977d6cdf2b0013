"""The bronze table: typed but uncleaned rows, in one Parquet partition per landing file."""

from collections.abc import Callable, Container, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import BRONZE_WITH_FILE_NAME
from tallyhouse.session import bind_to_session, clone_session, get_conf_bytes
from tallyhouse.sources.files import Location
from tallyhouse.sources.landing import list_deliveries, get_partition_folder_name
from tallyhouse.sources.tables import CommitLog, empty_dataframe, write_atomically

# Parquet bytes read per task. Bronze rows are about twenty times larger in memory.
SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# A task that writes more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64


class Deliveries(NamedTuple):
    """Bronze rows with a ``file_name`` column, and the names of their source files.

    Jobs record these names in the tables they write, to skip processed files after a restart.
    """

    rows: DataFrame
    files: list[str]

    @classmethod
    def named(cls, file_name: str, df: DataFrame) -> "Deliveries":
        """Wrap bronze rows as a single delivery with the given file name."""
        return cls(df.withColumn("file_name", F.lit(file_name)), [file_name])

    @property
    def marks(self) -> dict:
        return dict.fromkeys(self.files, True)

    def without(self, processed_files: Container[str]) -> "Deliveries":
        files = [name for name in self.files if name not in processed_files]
        if files == self.files:
            return self
        return Deliveries(self.rows.filter(F.col("file_name").isin(files)), files)


class Bronze:
    """The bronze table, with a live zone for pending partitions and an archive for processed ones."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._live = folder / "live"
        self._archive = folder / "archive"
        self._withdrawals = CommitLog(folder / "withdrawn")

    def __contains__(self, file: str) -> bool:
        return any(
            (zone / get_partition_folder_name(file)).exists()
            for zone in (self._live, self._archive)
        )

    def exists(self) -> bool:
        return self._live.exists() or self._archive.exists()

    def append(self, file: str, df: DataFrame) -> int:
        """Append a file's rows atomically and return their count. Empty input adds no partition."""
        return write_atomically(df, self._live / get_partition_folder_name(file))

    def restore(self, df: DataFrame) -> None:
        """Create the live table from a backup with a ``file_name`` column. Fails if it exists.

        Bronze is appended file by file, so the backup can be partitioned again without a shuffle.
        """
        _with_concurrent_writers(df).write.parquet(
            str(self._live), partitionBy="file_name"
        )

    def live(self, only: Container[str] | None = None) -> Deliveries:
        """Return the pending deliveries, optionally filtered to the file names in ``only``."""
        return self._read(self._live, only)

    def live_files(self) -> list[str]:
        return list(list_deliveries(self._live))

    def archived(self) -> Deliveries:
        return self._read(self._archive, None)

    def all_rows(self) -> DataFrame:
        """Return the union of the live and archived rows."""
        return self.live().rows.union(self.archived().rows)

    def archive(self, files: Iterable[str]) -> list[str]:
        """Move the live partitions of ``files`` to the archive and return the moved file names.

        Each move is a rename, so no rows are copied or duplicated. Raises if a move fails.
        """
        live_partitions = list_deliveries(self._live)
        files_to_move = sorted(live_partitions.keys() & set(files))
        for name in files_to_move:
            live_partitions[name].move_to(
                self._archive / get_partition_folder_name(name)
            )
        return files_to_move

    def withdraw(self, batch_ids: Iterable[str]) -> None:
        """Soft-delete batches permanently: their rows stay on disk but are excluded from reads."""
        current_ids = self.withdrawn()
        if (updated_ids := sorted({*current_ids, *batch_ids})) != current_ids:
            self._withdrawals.add(
                self._withdrawals.latest()[0] + 1, {"batches": updated_ids}
            )

    def withdrawn(self) -> list[str]:
        """Return the sorted IDs of the withdrawn batches."""
        return self._withdrawals.latest()[1].get("batches", [])

    def copy_to(
        self, target: "Bronze", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and copy the live and archive zones, skipping any ``target`` already has."""
        for deliveries, zone in (
            (self.archived(), target._archive),
            (self.live(), target._live),
        ):
            if not zone.exists():
                write_atomically(
                    _with_concurrent_writers(transform(deliveries.rows)),
                    zone,
                    partition_by="file_name",
                )
        target.withdraw(self.withdrawn())

    def _read(self, zone: Location, only: Container[str] | None) -> Deliveries:
        files = [name for name in list_deliveries(zone) if only is None or name in only]
        if not files:
            return Deliveries(empty_dataframe(self.spark, BRONZE_WITH_FILE_NAME), [])
        df = read_bronze(zone, BRONZE_WITH_FILE_NAME).select(
            *BRONZE_WITH_FILE_NAME.names
        )
        if withdrawn_ids := self.withdrawn():
            df = df.filter(
                F.isnull("batch_id") | ~F.col("batch_id").isin(withdrawn_ids)
            )
        return Deliveries(df.filter(F.col("file_name").isin(files)), files)


def read_bronze(location: Location, schema: StructType) -> DataFrame:
    """Read bronze rows in splits of at most ``SPLIT_BYTES``, where row group sizes allow.

    Deduplication sorts a whole split, so a larger table must produce more tasks, not larger ones.
    """
    spark = location.spark
    if (
        get_conf_bytes(spark, _SPLIT_SETTING) <= SPLIT_BYTES
        or location.size() <= SPLIT_BYTES
    ):
        return spark.read.schema(schema).parquet(str(location))
    # The split size comes from the config of the session that opened the files.
    read_session = clone_session(spark, {_SPLIT_SETTING: SPLIT_BYTES})
    return bind_to_session(
        spark, read_session.read.schema(schema).parquet(str(location))
    )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session whose partitioned writes stream rows directly to the output files.

    By default, each task would first buffer all of its rows to sort them by partition. Row groups
    are kept small because readers cannot split them.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        "parquet.block.size": SPLIT_BYTES // 2,
    }
    return bind_to_session(clone_session(df.sparkSession, settings), df)
