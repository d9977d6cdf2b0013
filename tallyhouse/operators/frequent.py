"""Heavy hitter detection in a single pass that shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This many counters bounds the count error at about 0.1% of the column's non-null values.
_NUM_COUNTERS = 3000
_NUM_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a salt for the grouping key, so no single task merges the sketches of all partitions."""
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of their column's non-null values.

    Returns the columns ``column_name``, ``key_value``, ``rows_estimate`` and ``total_rows``.
    """
    sketches = (
        df.unpivot([], list(columns), "column_name", "key")
        .filter("key IS NOT NULL")
        .groupBy("column_name", merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {_NUM_COUNTERS}) AS sketch"),
            F.count("*").alias("cells"),
        )
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_NUM_COUNTERS})"
    return (
        sketches.groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch}, {_NUM_COUNTERS}) AS top"),
            F.sum("cells").alias("total_rows"),
        )
        .select(
            "column_name",
            F.inline("top").alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .filter(F.col("rows_estimate") >= min_share * F.col("total_rows"))
    )
