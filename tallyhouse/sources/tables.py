"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder. It becomes visible once a numbered JSON manifest listing the
table's folders is committed. Readers therefore see either the old or the new version, and a
failed write changes nothing. The manifest also holds ``marks``: commit metadata that records
which input the table already contains, so that a restarted job can write idempotently.

Upserts are merge-on-read and rewrite no existing rows. Updates go to a delta folder, listed in
``corrections``, which is applied at read time until ``compact`` merges it into the base data.

A table supports one writer at a time. This module never deletes data of earlier versions.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.merge import apply_updates, with_match_flag
from tallyhouse.sources.files import Location, is_within_size_limit
from tallyhouse.sources.scratch import staged

# Delta rows store the version that wrote them, so that the latest update per key is applied.
CORRECTED_IN = "corrected_in"

_VERSIONS_DIR = "versions"
_MATCHED = "matched"
# Every _FOLD_EVERY deltas, compact if the base data is at most _COMPACTION_FACTOR times their size.
_FOLD_EVERY = 16
_COMPACTION_FACTOR = 5


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>)) LIMIT 0"
    )


def write_counted(
    rows: DataFrame, target: Location, partition_by: str | None = None
) -> int:
    """Write a new Parquet folder and count its rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.parquet(str(target), partitionBy=partition_by)
    return observation.get["rows"]


def write_atomically(
    rows: DataFrame, target: Location, partition_by: str | None = None
) -> int:
    """Write a Parquet folder atomically and return its row count.

    The target folder is not created if ``rows`` is empty.
    """
    with target.parent().temporary_child("_writing") as temp_folder:
        row_count = write_counted(rows, temp_folder, partition_by)
        if row_count:
            temp_folder.move_to(target)
    return row_count


class CommitLog:
    """An append-only log of numbered JSON entries. The latest entry holds the current state."""

    def __init__(self, folder: Location):
        self.folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its entry, or ``(0, {})`` if the log is empty."""
        # Versions are contiguous, so an exponential search avoids listing an ever-growing folder.
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._entry(n).exists(),
        )
        return version, self.read(version) if version else {}

    def read(self, version: int) -> dict:
        return json.loads(self._entry(version).read_text())

    def add(self, version: int, entry: dict) -> None:
        """Add an entry atomically. Fails if another writer has already committed ``version``."""
        with self.folder.temporary_child("_draft") as temp_file:
            temp_file.write_text(json.dumps(entry))
            temp_file.move_to(self._entry(version))

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"


class TableVersion(NamedTuple):
    """A snapshot of a table. Version 0 means that the table doesn't exist yet."""

    number: int
    paths: list[str]
    marks: dict
    corrections: Sequence[str] = ()
    #: The merge key: a SQL expression that matches delta rows to base rows.
    key: str | None = None
    is_merge: bool = False


class WriteResult(NamedTuple):
    """The output paths and row count of a single write."""

    paths: list[str]
    row_count: int


class Table:
    """A Parquet table with a declared schema. It reads as empty until it is first written."""

    def __init__(self, folder: Location, schema: StructType):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self._versions = CommitLog(folder / _VERSIONS_DIR)

    def version(self) -> TableVersion:
        number, manifest = self._versions.latest()
        return TableVersion(number, **(manifest or {"paths": [], "marks": {}}))

    def first_version(self) -> TableVersion:
        return (
            TableVersion(1, **self._versions.read(1))
            if self.exists()
            else self.version()
        )

    def history(self) -> Iterator[TableVersion]:
        """Yield all versions, newest first. Each is readable until retention deletes its data."""
        for number in range(self.version().number, 0, -1):
            yield TableVersion(number, **self._versions.read(number))

    def exists(self) -> bool:
        return self.version().number > 0

    def is_populated(self) -> bool:
        paths = self.version().paths
        return bool(paths) and not self.scan(paths).isEmpty()

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes don't affect the DataFrame."""
        version = version or self.version()
        df = self.scan(version.paths)
        if not version.corrections:
            return df
        delta_schema = schemas.concat_schemas(
            self.schema, schemas.schema(**{CORRECTED_IN: schemas.INT})
        )
        order_by = CORRECTED_IN if len(version.corrections) > 1 else None
        return apply_updates(
            df, self.scan(version.corrections, delta_schema), version.key, order_by
        )

    def read_added_since(self, since_version: TableVersion) -> DataFrame:
        """Read the rows appended after ``since_version``, without applying deltas."""
        previous_paths = set(since_version.paths)
        return self.scan(
            [path for path in self.version().paths if path not in previous_paths]
        )

    def partitions(self) -> set[str]:
        """Return the table's partition values."""
        return set(filter(None, map(_get_partition_value, self.version().paths)))

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the partitions with the given values, plus any unpartitioned data."""
        version = self.version()
        paths = [path for path in version.paths if _matches_partitions(path, values)]
        return self.read(version._replace(paths=paths))

    def scan(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the given folders or files of the table, without applying deltas."""
        schema = schema or self.schema
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def adopt(self, source_version: TableVersion) -> "Table":
        """Initialize the table as a shallow clone. Source files are never copied or modified."""
        self._commit(source_version._replace(number=0, marks={}))
        return self

    def append(
        self,
        rows: DataFrame,
        marks: dict | None = None,
        partition_by: str | None = None,
    ) -> WriteResult:
        """Append ``rows`` and record ``marks``. Nothing is committed if ``rows`` is empty.

        Uncompacted deltas also apply to the appended rows.
        """
        base = self.version()
        result = self.write(rows, partition_by)
        if result.row_count:
            self._commit(base._replace(paths=base.paths + result.paths), marks)
        return result

    def replace(
        self,
        rows: DataFrame,
        marks: dict | None = None,
        partition_by: str | None = None,
    ) -> WriteResult:
        """Create or overwrite the table, including its marks. ``rows`` may read from the table."""
        base = self.version()
        result = self.write(rows, partition_by)
        self._commit(TableVersion(base.number, result.paths, {}), marks)
        return result

    def replace_partitions(
        self,
        values: Collection[str],
        rows: DataFrame,
        partition_by: str,
        marks: dict | None = None,
    ) -> None:
        """Overwrite the data of ``read_partitions(values)`` with ``rows`` and record ``marks``."""
        base = self.version()
        retained = [
            path for path in base.paths if not _matches_partitions(path, values)
        ]
        self._commit(
            base._replace(paths=retained + self.write(rows, partition_by).paths), marks
        )

    def upsert(
        self, changes_df: DataFrame, key: str, marks: dict | None = None
    ) -> None:
        """Update all rows that match a change on ``key`` and insert the rest, like SQL MERGE.

        ``changes_df`` must have unique keys and should be file-backed; see ``stage_and_upsert``. A
        null key matches nothing unless it is wrapped in a struct. Only the changes are written.
        Only the key is read from existing rows, and few non-matching keys are shuffled.
        """
        base = self.version()
        if base.key not in (None, key):
            raise ValueError(
                f"{self.folder} has corrections by {base.key}; compact it first"
            )
        flagged_df = with_match_flag(changes_df, self.scan(base.paths), key, _MATCHED)
        result = self.write(
            flagged_df.withColumn(CORRECTED_IN, F.lit(base.number + 1)), _MATCHED
        )
        insert_paths = [path for path in result.paths if path.endswith("=false")]
        deltas = [
            *base.corrections,
            *(path for path in result.paths if path not in insert_paths),
        ]
        new_version = base._replace(
            paths=base.paths + insert_paths, corrections=deltas, key=key
        )
        self._commit(new_version, marks, is_merge=True)

        if deltas and len(deltas) % _FOLD_EVERY == 0:
            delta_bytes = sum(Location(self.spark, path).size() for path in deltas)
            if is_within_size_limit(
                self.spark, base.paths, _COMPACTION_FACTOR * delta_bytes
            ):
                self.compact()

    def stage_and_upsert(
        self, changes_df: DataFrame, key: str, marks: dict | None = None
    ) -> None:
        """Upsert ``changes_df`` via a temporary staging table, or create the table if missing."""
        if not self.exists():
            self.replace(changes_df, marks)
            return
        with staged(self.spark, changes_df) as staged_df:
            self.upsert(staged_df, key, marks)

    def write(self, rows: DataFrame, partition_by: str | None = None) -> WriteResult:
        """Write ``rows`` to a new folder without committing it; see ``switch_to``."""
        self._check_columns(rows)
        target, row_count = self.folder.filled_child(
            "data", partial(write_counted, rows, partition_by=partition_by)
        )
        if not row_count:
            return WriteResult([], 0)
        folders = (
            [target / name for name in target.names()] if partition_by else [target]
        )
        return WriteResult([folder.qualified() for folder in folders], row_count)

    def switch_to(self, result: WriteResult, marks: dict | None = None) -> None:
        """Commit the result of ``write``, replacing the table's contents."""
        self._commit(TableVersion(self.version().number, result.paths, {}), marks)

    def write_once(self, rows: Callable[[], DataFrame]) -> bool:
        """Populate the table if it is missing or empty. Return whether it was written."""
        if self.is_populated():
            return False
        self.replace(rows())
        return True

    def compact(self, partition: Column | None = None) -> None:
        """Apply deltas and merge small files, optionally partitioning by ``partition``."""
        version = self.version()
        if len(version.paths) + len(version.corrections) < 2:
            return
        if partition is None:
            self.replace(self.read(version).hint("rebalance"), version.marks)
        else:
            df = self.read(version).withColumn("part", partition)
            self.replace(df.hint("rebalance", "part"), version.marks, "part")

    def superseded(self, kept: Iterable[TableVersion] = ()) -> list[str]:
        """List the table's own folders that neither the current nor a ``kept`` version uses."""
        versions = [self.version(), *kept]
        in_use = {
            path
            for version in versions
            for path in (*version.paths, *version.corrections)
        }
        parents_in_use = {dirname(path) for path in in_use}
        candidates = []
        for folder in (
            self.folder / name for name in self.folder.names() if name != _VERSIONS_DIR
        ):
            is_parent = folder.qualified() in parents_in_use
            candidates += (
                [folder / name for name in folder.names()] if is_parent else [folder]
            )
        return [
            path for path in map(Location.qualified, candidates) if path not in in_use
        ]

    def _check_columns(self, rows: DataFrame) -> None:
        actual_types = {field.name: field.dataType for field in rows.schema}
        mismatched = [
            field.name
            for field in self.schema
            if actual_types.get(field.name) != field.dataType
        ]
        if mismatched:
            raise ValueError(
                f"columns missing or of another type than in {self.folder}: {mismatched}"
            )

    def _commit(
        self, pending: TableVersion, marks: dict | None = None, is_merge: bool = False
    ) -> None:
        """Commit ``pending`` as the next version. Its ``number`` must be the base version's."""
        marks = pending.marks | (marks or {})
        manifest = pending._replace(marks=marks, is_merge=is_merge)._asdict()
        self._versions.add(manifest.pop("number") + 1, manifest)


def _get_partition_value(path: str) -> str | None:
    name, is_partition, value = basename(path).partition("=")
    return value if is_partition and name != _MATCHED else None


def _matches_partitions(path: str, values: Collection[str]) -> bool:
    return (value := _get_partition_value(path)) is None or value in values


class TableStore:
    """A folder of warehouse tables, looked up by case-insensitive name."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / name.lower(), schemas.TABLE_SCHEMAS[name.lower()])

    def __contains__(self, name: str) -> bool:
        return name.lower() in schemas.TABLE_SCHEMAS and self[name].exists()

    @property
    def fact(self) -> Table:
        return self["fact_transactions"]

    def create_views(self, names: Iterable[str] | None = None) -> None:
        """Register each table's current version as a temporary view with the same name."""
        for name in names or self.folder.names():
            self[name].read().createOrReplaceTempView(name)
