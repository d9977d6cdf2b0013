"""Shared streaming utilities: idempotent sinks and replaying a table as a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import clone_session
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Table

REPLAY_DELIVERIES = 2
SMALL_STATE_PARTITIONS = 16

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MicroBatch:
    """A micro-batch and its commit markers. Spark retries the same batch after a failure."""

    def __init__(self, df: DataFrame, number: int, checkpoint: Location):
        self.rows = df
        self.marks = {str(checkpoint): number}

    def is_in(self, table: Table) -> bool:
        """Return whether ``table`` already has this micro-batch's commit markers."""
        return self.marks.items() <= table.version().marks.items()


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with capped shuffle partitions, for streams with little state.

    A stream keeps a state store per shuffle partition and commits each one in every micro-batch.
    """
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), SMALL_STATE_PARTITIONS
    )
    return clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions})


def create_large_state_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with the RocksDB state store, for state that may exceed executor memory."""
    return clone_session(spark, _ROCKSDB_STATE_SETTINGS)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: Location,
    process_batch: Callable[[MicroBatch], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch``, without starting it."""
    return stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(
        lambda df, batch_id: process_batch(MicroBatch(df, batch_id, checkpoint))
    )


def build_upsert_writer(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str], checkpoint: Location
) -> DataStreamWriter:
    """Build a writer that upserts the changed groups of a streaming aggregation into ``table``."""
    key_expr = f"struct({', '.join(keys)})"
    return build_foreach_batch_writer(
        aggregated_df,
        checkpoint,
        lambda batch: table.stage_and_upsert(batch.rows, key_expr),
    ).outputMode("update")


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Start the writers, process all available data, and stop the queries."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_as_stream(
    df: DataFrame,
    split_by: str,
    folder: Location,
    *jobs: Callable[[DataFrame], DataStreamWriter],
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay ``df`` through streaming jobs in several deliveries, restarting them after each.

    Rows are assigned to deliveries by a hash of ``split_by``, so they arrive out of time order.
    """
    staging_dir = folder / "outbox"
    source_dir = folder / "inbox"
    delivery_id = F.pmod(F.xxhash64(split_by), F.lit(deliveries))
    df.withColumn("delivery", delivery_id).write.parquet(
        str(staging_dir), partitionBy="delivery"
    )
    for name in staging_dir.names():
        (staging_dir / name).move_to(source_dir / name)
        reader = df.sparkSession.readStream.schema(df.schema)
        stream_df = reader.parquet(str(source_dir), recursiveFileLookup=True)
        run_until_caught_up(*[job(stream_df) for job in jobs])
