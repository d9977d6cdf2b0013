import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.schemas import LONG, schema
from tallyhouse.sources import scratch
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import CommitLog, Table, TableVersion
from tests.support import list_files, make_df, collect_sorted_rows

ID_SCHEMA = schema(id=LONG)
ID_VALUE_SCHEMA = schema(id=LONG, value=LONG)


@pytest.fixture
def table(folder) -> Table:
    return Table(folder / "table", ID_SCHEMA)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty(table):
    assert not table.exists() and not table.is_populated()
    assert table.read().schema == ID_SCHEMA and ids(table.read()) == []


def test_append_accumulates_and_replace_overwrites_rows_and_metadata(spark, table):
    table.append(spark.range(2), {"first": True})
    first_version = table.version()
    assert table.append(spark.range(1, 3), {"second": True}).row_count == 2
    assert ids(table.read()) == [0, 1, 1, 2]
    assert ids(table.read_added_since(first_version)) == [1, 2]
    assert table.version().marks == {"first": True, "second": True}

    table.replace(spark.range(7, 8))
    assert ids(table.read()) == [7] and table.version().marks == {}


def test_empty_append_leaves_no_files(spark, table):
    assert table.append(spark.range(0)).row_count == 0
    assert not table.exists() and not list_files(table.folder)


def test_reads_are_snapshot_isolated(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert ids(snapshot_df) == [0, 1, 2] and ids(table.read()) == [10, 11, 12]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    files_before = list_files(table.folder)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('broken')) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1, 2] and files_before <= list_files(table.folder)
    assert table.superseded() == []


def test_replace_fails_on_concurrent_append_without_losing_rows(
    spark, table, monkeypatch
):
    def write_with_concurrent_append(*args):
        concurrent_writer = Table(table.folder, ID_SCHEMA)
        concurrent_writer.append(spark.range(5, 6))
        return concurrent_writer.write(*args)

    table.replace(spark.range(1))
    monkeypatch.setattr(table, "write", write_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.replace(table.read())
    assert ids(table.read()) == [0, 5]


def test_append_rejects_mismatched_column_type(spark, table):
    with pytest.raises(ValueError, match="id"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_write_once_populates_only_missing_or_empty_table(spark, table):
    table.replace(spark.range(0))
    assert table.write_once(lambda: spark.range(2))
    assert not table.write_once(lambda: spark.range(5))
    assert ids(table.read()) == [0, 1]


def test_upserts_are_applied_in_order_and_merged_by_compaction(spark, folder):
    def make_id_value_df(*rows):
        return make_df(spark, ID_VALUE_SCHEMA, rows)

    table = Table(folder, ID_VALUE_SCHEMA)
    table.replace(make_id_value_df((1, 0), (2, 0), (2, 0), (3, 0)), {"loaded": True})
    first_version = table.version()
    table.upsert(make_id_value_df((2, 1), (4, 1)), "id")
    table.upsert(make_id_value_df((2, 2), (3, 2), (4, 2)), "id")
    expected = [(1, 0), (2, 2), (2, 2), (3, 2), (4, 2)]
    assert collect_sorted_rows(table.read()) == expected and table.superseded() == []
    with pytest.raises(ValueError, match="compact it first"):
        table.upsert(make_id_value_df((1, 1)), "value")

    table.compact(partition=F.col("value"))
    assert (
        collect_sorted_rows(table.read()) == expected
        and not table.version().corrections
    )
    assert collect_sorted_rows(table.read_partitions(["0"])) == [(1, 0)]
    assert table.version().marks == first_version.marks
    assert (len(table.superseded()), len(table.superseded(kept=[first_version]))) == (
        3,
        2,
    )


def test_upsert_heavy_table_is_compacted_automatically(spark, folder, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.tables._FOLD_EVERY", 3)
    table = Table(folder, ID_VALUE_SCHEMA)
    for value in range(5):
        table.stage_and_upsert(make_df(spark, ID_VALUE_SCHEMA, [(1, value)]), "id")
    assert (
        collect_sorted_rows(table.read()) == [(1, 4)]
        and len(table.version().corrections) == 1
    )


def test_compaction_preserves_rows_and_metadata(spark, table):
    table.compact()
    assert not table.exists()
    for i in range(3):
        table.append(spark.range(2), {"last": i})
    table.compact()
    assert ids(table.read()) == [0, 0, 0, 1, 1, 1] and table.version().marks == {
        "last": 2
    }
    assert len(table.read().inputFiles()) == 1


def test_adopted_external_files_are_never_modified(spark, folder, table):
    source_dir = folder / "source"
    spark.range(0, 4, numPartitions=2).write.parquet(str(source_dir))
    files_before = list_files(source_dir)
    table.adopt(TableVersion(0, [source_dir.qualified()], {}))
    table.replace(table.read().filter("id > 0"))
    assert ids(table.read()) == [1, 2, 3]
    assert list_files(source_dir) == files_before and table.superseded() == []


def test_read_partitions_prunes_other_partitions(spark, table):
    table.replace(
        spark.range(6).selectExpr("id", "string(id div 2) AS pair"), partition_by="pair"
    )
    assert ids(table.read_partitions(["1"])) == [2, 3]
    assert all("pair=1" in file for file in table.read_partitions(["1"]).inputFiles())


def test_commit_log_returns_latest_entry_and_rejects_conflicting_commit(folder):
    commit_log = CommitLog(folder)
    assert commit_log.latest() == (0, {})
    for version in range(1, 19):
        commit_log.add(version, {"n": version})
        assert CommitLog(folder).latest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        commit_log.add(18, {"n": "other"})
    assert commit_log.latest() == (18, {"n": 18})


def test_staged_files_use_shared_folder_and_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch.staged(
        spark, spark.range(3)
    ) as staged_df:
        staged_file = Location(spark, staged_df.inputFiles()[0])
        assert staged_file.qualified().startswith(
            scratch.get_shared_folder(spark).qualified()
        )
        raise ZeroDivisionError
    assert not staged_file.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
