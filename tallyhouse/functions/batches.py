"""Mappings between run dates, batch numbers, batch ids and landing file names."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# One batch is loaded per day: batch 1 on FIRST_DAY, up to LAST_BATCH.
FIRST_DAY = date(2026, 5, 7)
LAST_BATCH = 1000

# The feed's naming conventions for batch ids and landing files.
BATCH_ID_FORMAT = "BANK-BATCH-%04d"
BATCH_FILE_FORMAT = "bank_batch_%04d.json"

UNSCHEDULED = "unscheduled"


def batch_file_for_day(day: date) -> str | None:
    """Return the landing file name for ``day``, or None if no batch is scheduled."""
    number = day.toordinal() - FIRST_DAY.toordinal() + 1
    return BATCH_FILE_FORMAT % number if 1 <= number <= LAST_BATCH else None


def filter_scheduled_files(file_names: Iterable[str]) -> list[str]:
    """Return the file names that belong to scheduled batches, in batch order."""
    return sorted(
        {BATCH_FILE_FORMAT % n for n in range(1, LAST_BATCH + 1)}.intersection(
            file_names
        )
    )


def batch_number(run_time: Column) -> Column:
    """Return the batch number for a run date, ignoring the time of day."""
    return F.datediff(run_time.cast("date"), F.lit(FIRST_DAY)) + 1


def is_scheduled(number: Column) -> Column:
    """Check whether a batch number is in the scheduled range; false for null."""
    return F.coalesce(number.between(1, LAST_BATCH), F.lit(False))


def batch_id(number: Column) -> Column:
    """Format a positive batch number as a batch id."""
    return _format_number(BATCH_ID_FORMAT, number)


def batch_file(number: Column) -> Column:
    """Format a positive batch number as a landing file name."""
    return _format_number(BATCH_FILE_FORMAT, number)


def batch_file_for_id(id_col: Column) -> Column:
    """Return the landing file name for an exact scheduled batch id, otherwise ``unscheduled``."""
    number = F.substring(id_col, -4, 4).try_cast("int")
    is_exact_match = is_scheduled(number) & (batch_id(number) == id_col)
    return F.when(is_exact_match, batch_file(number)).otherwise(UNSCHEDULED)


def _format_number(pattern: str, number: Column) -> Column:
    """Fill in a ``%04d`` pattern without ``format_string``, which reparses it for every row."""
    prefix, suffix = pattern.split("%04d")
    digits = number.cast("string")
    padded = F.when(number < 1000, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.concat(F.lit(prefix), padded, F.lit(suffix))
