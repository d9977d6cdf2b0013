"""Classify transaction IDs as new or possibly published, without scanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import BLOCK_SCHEMA, BloomFilter
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table


class TransactionIdBloomFilter:
    """A persisted Bloom filter of a fact table's transaction IDs, using about two bytes per ID."""

    def __init__(self, folder: Location):
        self._table = Table(folder, BLOCK_SCHEMA)

    def rebuild(self, fact: DataFrame) -> None:
        bloom_filter = BloomFilter.of(fact, "transaction_id", capacity=fact.count())
        self._table.replace(
            bloom_filter.blocks, {"block_count": bloom_filter.block_count}
        )

    def screen(self, bronze: DataFrame) -> DataFrame:
        """Return each ID's row count and ``maybe_published``, which is false only for new IDs."""
        version = self._table.version()
        bloom_filter = BloomFilter(
            self._table.scan(version.paths), version.marks["block_count"]
        )
        incoming_ids = (
            bronze.filter("transaction_id IS NOT NULL")
            .groupBy("transaction_id")
            .agg(F.count("*").alias("deliveries"))
        )
        return bloom_filter.probe(incoming_ids, "transaction_id", "maybe_published")


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the published IDs and check the bronze IDs against it.

    An ID that isn't ``maybe_published`` can be appended without a merge. The false positive rate
    is below 1%.
    """
    bloom_filter = TransactionIdBloomFilter(create_work_folder(spark, "known-ids"))
    bloom_filter.rebuild(read_table(spark, data_dir, "fact_published"))
    return bloom_filter.screen(read_table(spark, data_dir, "bronze_transactions"))
