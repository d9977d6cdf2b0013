"""Merge a small change set into a large table without shuffling the unaffected rows.

Keys are SQL expressions. A null key never matches; wrap it in a struct for null-safe matching.
The change set is read more than once, so it should be backed by files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import bloom_might_contain
from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.operators.joins import skew_aware_join

_KEY = "_key"


def with_match_flag(
    changes: DataFrame, target: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the change's key exists in ``target``. Reads only target keys."""
    # Deduplicate first: repeated keys compress so well that Spark wouldn't detect the join skew.
    target_keys = (
        target.filter(bloom_might_contain(changes, key))
        .select(F.expr(key).alias(_KEY))
        .distinct()
    )
    joined = changes.filter(f"{key} IS NOT NULL").join(
        target_keys, F.expr(key) == F.col(_KEY), "left"
    )
    null_key_rows = changes.filter(f"{key} IS NULL").withColumn(flag_col, F.lit(False))
    return (
        joined.withColumn(flag_col, F.isnotnull(_KEY)).drop(_KEY).union(null_key_rows)
    )


def apply_updates(
    target: DataFrame, changes: DataFrame, key: str, latest_by: str | None = None
) -> DataFrame:
    """Return ``target`` with every row overwritten by the change that matches its key, if any.

    Keys in ``changes`` must be unique unless ``latest_by`` is given, in which case the change with
    the greatest value in that column is applied.
    """
    might_match = bloom_might_contain(changes, key)
    if latest_by:
        changes = first_row_per_key(
            changes.withColumn(_KEY, F.expr(key)), [_KEY], [F.desc(latest_by)]
        )
    updates = changes.select(
        F.expr(key).alias(_KEY), F.struct(*target.columns).alias("_new")
    )
    update_exprs = [
        f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in target.columns
    ]
    joined = skew_aware_join(
        target.filter(might_match).withColumn(_KEY, F.expr(key)), updates, [_KEY]
    )
    return target.filter(~might_match).union(joined.selectExpr(*update_exprs))


def filter_by_keys(target: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose ``key`` column is among the distinct keys in ``keys_df``."""
    candidates = target.filter(bloom_might_contain(keys_df, key))
    return skew_aware_join(candidates, keys_df.select(key), [key], "left_semi").select(
        target.columns
    )


def exclude_by_keys(target: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose ``key`` column is not among the distinct keys in ``keys_df``."""
    might_match = bloom_might_contain(keys_df, key)
    false_positives = skew_aware_join(
        target.filter(might_match), keys_df.select(key), [key], "left_anti"
    )
    return target.filter(~might_match).unionByName(false_positives)
