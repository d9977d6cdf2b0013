"""The directory layout of the warehouse layers under a root folder."""

from collections.abc import Container, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import batches
from tallyhouse.schemas import BRONZE_WITH_FILE_NAME, SILVER
from tallyhouse.sources.bronze import Bronze, Deliveries, read_bronze
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import CommitLog, TableStore, Table, TableVersion


class LoadLedger:
    """A durable record of the batch files that have finished loading."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._journal = CommitLog(folder)

    def finished(self) -> set[str]:
        return set(self._journal.latest()[1].get("finished", []))

    def as_runs(self) -> DataFrame:
        """Return a scheduler run log with one successful run per finished batch."""
        batch_number = F.col("id")
        logical_date = F.date_add(
            F.lit(batches.FIRST_DAY), (batch_number - 1).cast("int")
        )
        scheduled_df = self.spark.range(1, batches.LAST_BATCH + 1, numPartitions=1)
        return scheduled_df.filter(
            batches.batch_file(batch_number).isin(self.finished())
        ).select(
            batch_number.alias("run_id"),
            logical_date.cast("timestamp_ntz").alias("logical_date"),
            F.lit("scheduled").alias("run_type"),
            F.lit("success").alias("run_state"),
        )

    def record(self, files: Iterable[str]) -> None:
        version, entry = self._journal.latest()
        previous_files = set(entry.get("finished", []))
        updated_files = previous_files.union(files)
        if updated_files != previous_files:
            self._journal.add(version + 1, {"finished": sorted(updated_files)})


class Warehouse:
    """Stateless handles to all warehouse layers. All state is read from the root folder."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root
        self.landing = root / "landing"
        self.bronze = Bronze(root / "bronze")
        self.silver = Table(root / "silver", SILVER)
        self.gold = TableStore(root / "gold")
        self.published = TableStore(root / "published")
        self.ledger = LoadLedger(root / "ledger")
        self.streams = root / "streams"
        self._streamed_bronze = self.streams / "ingest" / "bronze"

    def has_bronze(self) -> bool:
        return self.bronze.exists() or self._streamed_bronze.exists()

    def all_bronze(self) -> DataFrame:
        """Return all live, archived and streamed bronze rows with their ``file_name``."""
        batch_df = self.bronze.all_rows()
        if not self._streamed_bronze.exists():
            return batch_df
        return batch_df.union(read_bronze(self._streamed_bronze, BRONZE_WITH_FILE_NAME))

    def fact_before_loads(self) -> TableVersion:
        """Return the published fact table's initial version, or an empty one if it was a merge."""
        first_version = self.published.fact.first_version()
        return TableVersion(0, [], {}) if first_version.is_merge else first_version

    def published_files(self) -> set[str]:
        """Return the names of the deliveries published locally or to a remote warehouse."""
        return self.ledger.finished().union(self.published.fact.version().marks)

    def waiting(self, only: Container[str] | None = None) -> Deliveries:
        """Return the live bronze deliveries that haven't been published yet."""
        return self.bronze.live(only).without(self.published_files())

    def finish(self, files: list[str]) -> None:
        """Archive the bronze rows of published files and record the files as finished."""
        self.bronze.archive(files)
        self.ledger.record(files)

    def finish_published(self) -> None:
        """Archive every live file that has been published and record it as finished."""
        self.finish(self.bronze.live(only=self.published_files()).files)
