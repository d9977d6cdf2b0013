"""Skew-resistant lag and running totals over groups of any size.

A plain window sends an entire group to one task. Here, large groups are detected by sampling and
range-partitioned into slices; the window runs per slice and the results are then combined. The
sample only determines the slice boundaries (cuts), so results are exact wherever these fall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint_and_count

SLICE_ROWS_SETTING = "spark.tallyhouse.sliceRows"
SLICE_ROWS = 50_000

# Caps the sample and all broadcasts in this module. Past it, slices grow in size, not in number.
MAX_CUTS = 2**14
_SAMPLES_PER_SLICE = 16


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    unique: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order`` columns, null for the first row.

    Rows must be unique by ``order`` within a group. If a subset of those columns is already
    unique, passing it as ``unique`` makes sampling cheaper.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    # A boundary is the last row of its slice, so it precedes the first row of the next slice.
    previous = F.coalesce(
        F.lag(F.struct(*order)).over(slice_window), F.col("_cut_before")
    )
    return _with_slice_index(rows, keys, order, unique or order).select(
        *rows.columns, previous.alias("previous")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add the ``running_total`` (including the current row) and ``group_total`` of ``weight``.

    Without a weight, each row counts as 1, giving 1-based row numbers. Without keys, all rows form
    a single group. Rows must be unique by ``order`` within a group.
    """
    amount = F.col(weight) if weight else F.lit(1)
    sliced = _with_slice_index(rows, keys, order, order)
    slice_id = F.struct(*keys, "_slice").alias("_slice_id")

    group_window = Window.partitionBy("_cut_group")
    slice_offsets = (
        sliced.filter("_cut_group IS NOT NULL")
        .groupBy("_cut_group", *keys, "_slice")
        .agg(F.sum(amount).alias("_own"))
        .select(
            slice_id,
            (F.sum("_own").over(group_window.orderBy("_slice")) - F.col("_own")).alias(
                "_before"
            ),
            (F.sum("_own").over(group_window) - F.col("_own")).alias("_outside"),
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums = {
        "_so_far": F.sum(amount).over(running_window),
        "_whole": F.sum(amount).over(full_window),
    }
    return (
        sliced.withColumns(slice_sums)
        .select("*", slice_id)
        .join(F.broadcast(slice_offsets), "_slice_id", "left")
        .select(
            *rows.columns,
            (F.col("_so_far") + F.zeroifnull("_before")).alias("running_total"),
            (F.col("_whole") + F.zeroifnull("_outside")).alias("group_total"),
        )
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split distinct rows into groups that fit in one task and groups that don't.

    The second DataFrame has at most ``MAX_CUTS`` groups, and is None if no group is large.
    """
    boundaries, max_boundaries = _cuts(rows, keys, keys, rows.columns)
    if not max_boundaries or boundaries.isEmpty():
        return rows, None
    large_keys = F.broadcast(boundaries.select("_cut_group"))
    condition = _group_key_struct(keys) == F.col("_cut_group")
    return rows.join(large_keys, condition, "left_anti"), rows.join(
        large_keys, condition, "left_semi"
    )


def _group_key_struct(keys: Sequence[str]) -> Column:
    """Combine the keys into a single struct for null-safe joins."""
    return F.struct(*keys) if keys else F.lit(0)


def _cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], unique: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each large group's sorted slice boundaries, and an upper bound on their count."""
    slice_rows = int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    # Sample by hash rather than at random, so a retried task selects the same rows.
    unit_hash = F.xxhash64(*keys, *unique) / 2.0**64 + 0.5
    sample, sample_size = checkpoint_and_count(
        rows.filter(unit_hash <= fraction).select(
            _group_key_struct(keys).alias("_cut_group"),
            F.struct(*order).alias("value"),
            unit_hash.alias("draw"),
        )
    )
    max_samples = MAX_CUTS * _SAMPLES_PER_SLICE
    if sample_size > max_samples:
        downsampled = sample.filter(
            F.col("draw") <= fraction * max_samples / sample_size
        )
        sample, sample_size = checkpoint_and_count(downsampled.limit(max_samples))

    row_number = F.row_number().over(Window.partitionBy("_cut_group").orderBy("value"))
    boundaries = (
        sample.coalesce(1)
        .withColumn("ends_slice", row_number % _SAMPLES_PER_SLICE == 0)
        .filter("ends_slice")
        .groupBy("_cut_group")
        .agg(F.sort_array(F.collect_list("value")).alias("_cuts"))
    )
    return boundaries, sample_size // _SAMPLES_PER_SLICE


def _with_slice_index(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], unique: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the count of the group's boundaries below the row, using binary search."""
    boundaries, max_boundaries = _cuts(rows, keys, order, unique)
    if keys:
        sliced = rows.join(
            F.broadcast(boundaries),
            _group_key_struct(keys) == F.col("_cut_group"),
            "left",
        )
    else:
        sliced = rows.withColumn("_cuts", boundaries.select("_cuts").scalar())
        sliced = sliced.withColumn("_cut_group", F.when(F.col("_cuts").isNotNull(), 0))

    sliced = sliced.withColumns({"_value": F.struct(*order), "_slice": F.lit(0)})
    for step in (
        2**power for power in reversed(range(max(1, max_boundaries).bit_length()))
    ):
        next_index = f"_slice + if(get(_cuts, _slice + {step - 1}) < _value, {step}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(next_index))
    return sliced.select(
        *rows.columns,
        "_cut_group",
        "_slice",
        F.expr("get(_cuts, _slice - 1) AS _cut_before"),
    )
