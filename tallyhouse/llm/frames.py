"""DataFrame helpers and column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

BROADCAST_THRESHOLD_KEY = "spark.tallyhouse.lookupBytes"
DEFAULT_BROADCAST_THRESHOLD = 8 << 20
_ROW_OVERHEAD_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def document_key() -> Column:
    """Build a key that identifies a document despite null or duplicate IDs. Sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise inlines the expression into each lambda that uses it and reevaluates it for
    every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_array(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    The lookup table is materialized and its size estimated. It is broadcast if it fits within
    ``spark.tallyhouse.lookupBytes``; otherwise both sides are shuffled and hot keys are salted.
    """
    lookup_df = materialize(lookup_df)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    lookup_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD)
        )
    ):
        return df.join(F.broadcast(lookup_df), on, how)
    return skew_aware_join(df, lookup_df, [on], how)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` matches a ``key`` in ``rejected_df``, keeping all columns."""
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return join_lookup(
        keyed_df, rejected_df.select("key").distinct(), "key", "left_anti"
    ).select("row.*")
