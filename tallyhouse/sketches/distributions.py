"""Approximate amount percentiles and hot keys, each in one pass that shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.frequent import find_frequent_values, merge_group
from tallyhouse.sources.snapshot import read_table

PERCENTILE_LEVELS = (25, 50, 75, 95, 99)
KEY_COLUMNS = ("account_id", "device_id", "merchant_id", "location")

# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
_SKETCH_SIZE = 8192


def estimate_amount_quantiles(
    silver: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Estimate amount percentiles per channel and type. Each estimate is an observed amount."""
    group_cols = ["channel", "transaction_type"]
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit([level / 100 for level in levels])
    )
    estimates_by_level = F.map_from_arrays(F.lit(list(levels)), "estimates")
    return (
        silver.filter(is_finite("transaction_amount"))
        .groupBy(*group_cols, merge_group())
        .agg(
            F.kll_sketch_agg_double("transaction_amount", _SKETCH_SIZE).alias("sketch")
        )
        .groupBy(group_cols)
        .agg(
            F.kll_sketch_get_n_double(merged_sketch).alias("row_count"),
            estimates.alias("estimates"),
        )
        .select(
            "*", F.explode(estimates_by_level).alias("percent_level", "amount_estimate")
        )
        .select(*group_cols, "percent_level", "row_count", "amount_estimate")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.0075
) -> DataFrame:
    """Return values estimated to make up at least ``min_share`` of a column's non-null values.

    With the default, every value with a share of at least 1% is reported, and none below 0.5%.
    """
    return find_frequent_values(df, columns, min_share)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles over the silver history, for setting limits and alert thresholds.

    Results are exact for groups of up to a few thousand rows. For larger groups, estimates vary
    slightly between runs.
    """
    return estimate_amount_quantiles(read_table(spark, data_dir, "silver_history"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts, devices, merchants and locations in bronze.

    These hot keys skew joins and averages, and often turn out to be test accounts or default values.
    """
    return find_hot_keys(read_table(spark, data_dir, "bronze_transactions"))
