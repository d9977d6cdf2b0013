"""Rolling sums over trailing time windows."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_micros

_MICROSECOND = timedelta(microseconds=1)

# Target rows sorted per task. They compress so well that sizing by bytes would overload tasks.
TASK_ROWS = 250_000
# A time range covers multiple blocks only if this many full ranges still fit in one task.
_RANGES_PER_TASK = 8


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    windows: Mapping[str, timedelta],
    row_count: int | None = None,
    min_interval: timedelta = _MICROSECOND,
) -> DataFrame:
    """Add ``<value>_<window>`` columns: the sum over the key's rows in (time - window, time].

    ``df`` must have one row per key and timestamp. Time is bucketed into blocks of one window
    length, and each sum is a prefix sum of the current block plus a suffix sum of the previous one.
    Nothing is subtracted, so values outside the window cannot introduce rounding error. Hot keys
    are spread across many tasks, and a dense window costs the same as an empty one.

    Each key's rows are partitioned into time ranges of whole blocks, and only rows that also
    contribute to the next range are shuffled twice. A larger ``min_interval`` between a key's
    timestamps allows longer ranges without overloading a task. It does not affect the sums.

    The number of partitions scales with ``row_count``. Pass an upper bound to skip counting ``df``.
    """
    lengths = {name: duration // _MICROSECOND for name, duration in windows.items()}
    delays = sorted({0, *lengths.values()})
    lcm_length = math.lcm(*lengths.values())
    block_cols = {
        size: f"_block_{size}"
        for size in sorted({lcm_length, *lengths.values()}, reverse=True)
    }
    max_block_rows = len(delays) * math.ceil(
        lcm_length / (min_interval // _MICROSECOND)
    )
    range_length = lcm_length * max(1, TASK_ROWS // (_RANGES_PER_TASK * max_block_rows))
    ts, delay = F.col("_at"), F.col("_delay")

    def floor_time(length: int, timestamp: Column = ts) -> Column:
        return timestamp - F.pmod(timestamp, F.lit(length))

    def block_window(length: int, *order: Column) -> WindowSpec:
        # Listing all blocks, longest first, lets windows whose lengths divide evenly share a sort.
        outer_blocks = [name for size, name in block_cols.items() if size % length == 0]
        inner_blocks = [
            name for name in block_cols.values() if name not in outer_blocks
        ]
        return Window.partitionBy(*keys, "_stretch", *outer_blocks).orderBy(
            *inner_blocks, *order
        )

    def sum_current_block(value_col: str, length: int) -> Column:
        return F.zeroifnull(F.sum(value_col).over(block_window(length, ts)))

    def sum_previous_block(value_col: str, length: int) -> Column:
        shifted_value = F.when(delay == length, F.col(value_col))
        return F.zeroifnull(F.sum(shifted_value).over(block_window(length, ts, delay)))

    row_count = df.count() if row_count is None else row_count
    num_partitions = max(
        math.ceil(row_count * len(delays) / TASK_ROWS),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sum_specs = {
        f"{value_col}_{name}": (value_col, lengths[name])
        for name in windows
        for value_col in value_cols
    }
    micros = epoch_micros(F.col(time_col))
    range_starts = F.sequence(
        floor_time(range_length),
        floor_time(range_length, ts + delays[-1]),
        F.lit(range_length),
    )
    partitioned = (
        df.withColumn("_at", micros)
        .select(*df.columns, F.explode(range_starts).alias("_stretch"))
        .repartition(num_partitions, *keys, "_stretch")
    )
    return (
        partitioned.withColumn("_at", micros)
        .withColumns({name: floor_time(size) for size, name in block_cols.items()})
        .withColumns(
            {name: sum_current_block(*spec) for name, spec in sum_specs.items()}
        )
        # Copy each row one window length later, at the time it expires from that window.
        .withColumn("_delay", F.explode(F.lit(delays)))
        .withColumn("_at", ts + delay)
        .filter(floor_time(range_length) == F.col("_stretch"))
        # In reverse time order, the copies preceding a row are those that have not yet expired.
        .withColumns({name: -floor_time(size) for size, name in block_cols.items()})
        .withColumn("_at", -ts)
        .withColumns(
            {
                name: F.col(name) + sum_previous_block(*spec)
                for name, spec in sum_specs.items()
            }
        )
        .filter(delay == 0)
        .select(*df.columns, *sum_specs)
    )
