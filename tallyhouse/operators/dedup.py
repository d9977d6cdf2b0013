"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null is treated as a regular key.

    Spark plans this as a group limit before the shuffle, so each input partition sends at most
    one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row for each key by ``order_by``, then by all other columns, left to right.

    Nulls sort lowest, NaN sorts highest and strings compare by code point. Every column is used to
    break ties, so the result doesn't depend on the input order.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    return first_row_per_key(df, keys, [F.desc(name) for name in sort_cols])


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that aren't in ``existing``, using null-safe equality.

    Unlike ``subtract``, this needs only one shuffle, and duplicates are dropped before it.
    """
    return (
        incoming.withColumn("_known", F.lit(False))
        .unionByName(existing.withColumn("_known", F.lit(True)))
        .groupBy(incoming.columns)
        .agg(F.bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )
