"""Parse the feed's timestamps and convert between timestamps, dates and date keys.

Timestamps are time-zone-naive (``timestamp_ntz``). Nothing here depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range covered by the calendar dimension.
CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2030, 12, 31)

UNDATED_PARTITION = "undated"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The feed writes transaction times as M/d/yyyy HH:mm and delivery times as yyyy-MM-dd HH:mm:ss.
_TRANSACTION_TIME_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d:\d\d)\z"
_DELIVERY_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_transaction_time(column: str = "transaction_date") -> Column:
    """Strictly parse ``M/d/yyyy HH:mm``, returning null for other formats or invalid values."""
    # ``try_to_timestamp`` would shift times that fall in a DST gap of the session time zone.
    # Strings in other formats match the second alternative, leaving the capture groups empty.
    iso = F.regexp_replace(
        column, rf"(?s)^(?:{_TRANSACTION_TIME_PATTERN}|.*)", "$3-$1-$2 $4"
    )
    return iso.try_cast("timestamp_ntz")


def parse_delivery_time(column: str = "ingested_at") -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for anything else."""
    text = F.col(column)
    return F.when(text.rlike(_DELIVERY_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to local time in ``time_zone``."""
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def date_key(column: Column | str) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    day = F.to_date(column)
    key = F.year(day).cast("long") * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return key.try_cast("int")


def is_key_in_calendar(column: str = "date_key") -> Column:
    """Check whether a date key is in the calendar range. Supports Parquet predicate pushdown."""
    return F.col(column).between(
        int(f"{CALENDAR_START:%Y%m%d}"), int(f"{CALENDAR_END:%Y%m%d}")
    )


def date_from_key(column: str = "date_key") -> Column:
    """Convert a date key to a date, or null if it is invalid or outside the calendar range."""
    year_month_day = f"{column} div 10000, {column} div 100 % 100, {column} % 100"
    day = F.expr(f"try_make_timestamp_ntz({year_month_day}, 0, 0, 0)")
    return F.when(is_key_in_calendar(column), day.cast("date"))


def is_time_in_calendar(timestamp: Column) -> Column:
    """Check whether a date or timestamp is in the calendar range."""
    return timestamp.cast("date").between(CALENDAR_START, CALENDAR_END)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Return the monthly partition value: the first day of the month, or ``undated`` for null."""
    return F.coalesce(month_start(timestamp).cast("string"), F.lit(UNDATED_PARTITION))


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch, with no DST adjustment."""
    elapsed = timestamp - F.expr(_EPOCH)
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("long")
