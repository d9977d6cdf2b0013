"""Exact percentiles and medians that never shuffle a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import split_by_group_size, with_running_total
from tallyhouse.sources.scratch import checkpoint


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a histogram with running totals to the value at the 1-based ``rank``."""
    return F.min(
        F.when(F.col("running_total") >= F.greatest(rank, F.lit(1)), F.col(value_col))
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram with running totals to the nearest-rank percentile."""
    return value_at_rank(value_col, F.expr(f"(group_total * {percent} + 99) div 100"))


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's ``group_size``, ``median`` and ``spread`` (median absolute deviation).

    Rows must be distinct, with no null keys or values. Small groups need a single shuffle. Large
    groups are aggregated into histograms, which are ranked slice by slice.
    """
    deviation = F.abs(F.col(value_col) - F.col("median"))
    small_groups, large_groups = split_by_group_size(df, keys)
    group_window = Window.partitionBy(*keys)
    small_with_stats = small_groups.withColumns(
        {
            "group_size": F.count("*").over(group_window),
            "median": F.median(value_col).over(group_window),
        }
    ).withColumn("spread", F.median(deviation).over(group_window))
    if large_groups is None:
        return small_with_stats

    # The medians are safe to broadcast: one row per large group, and their number is bounded.
    keys = list(keys)
    histogram = checkpoint(
        large_groups.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    )
    medians = F.broadcast(
        checkpoint(_weighted_median(histogram, keys, value_col, "median"))
    )
    deviations = checkpoint(
        histogram.join(medians, keys)
        .groupBy(*keys, "median", deviation.alias("distance"))
        .agg(F.sum("weight").alias("weight"))
    )
    large_stats = F.broadcast(
        _weighted_median(deviations, [*keys, "median"], "distance", "spread")
    )
    return small_with_stats.unionByName(large_groups.join(large_stats, keys))


def _weighted_median(
    histogram: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    lower = value_at_rank(value_col, F.expr("(group_total + 1) div 2"))
    upper = value_at_rank(value_col, F.expr("group_total div 2 + 1"))
    ranked = with_running_total(histogram, keys, [value_col], "weight")
    return ranked.groupBy(*keys).agg(
        F.sum("weight").alias("group_size"), (lower / 2 + upper / 2).alias(output_col)
    )
