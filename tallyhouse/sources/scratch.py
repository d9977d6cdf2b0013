"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local
from tallyhouse.sources.files import Location

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def create_work_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique working folder for the tables of a single run."""
    return get_shared_folder(spark).unique_child(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The files are deleted on application exit.

    Slightly more expensive than a checkpoint, but gives downstream steps column pruning and size
    statistics.
    """
    folder = get_shared_folder(rows.sparkSession).child_until_exit("step")
    return _write_and_read(rows.sparkSession, rows, folder / "rows")


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Write ``rows`` to a staging table, yield it as read by ``spark`` and delete it on exit."""
    with get_shared_folder(spark).temporary_child("staging") as folder:
        yield _write_and_read(spark, rows, folder)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(spark, rows))


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: Location
) -> DataFrame:
    rows.write.parquet(str(folder), compression="zstd")
    return spark.read.schema(rows.schema).parquet(str(folder))
