"""Skew-aware joins that keep tasks balanced when one join key holds most of the rows.

Spark's adaptive skew join measures compressed bytes, so it misses skew from many identical rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.session import get_conf_bytes
from tallyhouse.sources.files import is_within_size_limit, plain_path

# Keys with at least this fraction of the rows are salted across all tasks. Only a few can qualify.
HOT_KEY_THRESHOLD = 0.002
# Salts are hashed to tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti join against a ``right`` side that has few rows per key.

    If the input files of ``right`` fit within the session's broadcast threshold, broadcasting is
    left to Spark. Otherwise, one extra pass detects the hot keys, including null, which are then
    salted. Pass ``keys_from`` to scan a cheaper DataFrame with the same keys as ``left`` instead.
    """
    spark = left.sparkSession
    files = right.inputFiles()
    broadcast_threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    if files and is_within_size_limit(
        spark, map(plain_path, files), broadcast_threshold
    ):
        return left.join(right, list(on), how)

    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise ValueError(f"{on} must have the same types on both sides, to hash alike")
    key_hash = F.xxhash64(*on)
    hot_keys = find_frequent_values(
        (keys_from or left).select(key_hash.alias("key")), ["key"], HOT_KEY_THRESHOLD
    )
    is_hot = key_hash.isin([row.key_value for row in hot_keys.collect()])
    num_salts = _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition id spreads duplicate rows. Unlike a random salt, it is stable on task retry.
    hashable_cols = [
        name for name, dtype in left.dtypes if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(num_salts))
    salted = left.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_dimension(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the matching dimension row, or nulls if there is no match.

    The row count is preserved: duplicate dimension keys are resolved by keeping the first row
    ordered by ``columns``, ascending with nulls last.
    """
    members = first_row_per_key(
        dimension.select(*on, *columns),
        on,
        [F.asc_nulls_last(name) for name in columns],
    )
    return skew_aware_join(df, members, on)
