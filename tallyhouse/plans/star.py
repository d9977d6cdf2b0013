"""Star schema: the date dimension, four hash-keyed dimensions and the transaction fact table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_from_key,
    date_key,
    is_key_in_calendar,
)
from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.schemas import FACT


@dataclass(frozen=True)
class Dimension:
    """A dimension whose surrogate key is the MD5 hash of its '|'-delimited natural key."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    def member_text(self) -> Column:
        """Return the concatenated natural key to hash, or null if any of its columns is null."""
        return F.expr(" || '|' || ".join(self.natural_key))

    def hashed_key(self) -> Column:
        return F.md5(self.member_text())

    def listing(self) -> list[Column]:
        """Return the common ``dimension``, ``member_key``, ``member`` projection of a stored row."""
        return [
            F.lit(self.name).alias("dimension"),
            F.col(self.key).alias("member_key"),
            self.member_text().alias("member"),
        ]

    def members(self, cleaned_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        """Return one dimension row per key, with attributes from its first row by ``order_by``."""
        valid_df = cleaned_df.dropna(subset=list(self.natural_key))
        if self.attributes:
            deduped_df = first_row_per_key(
                valid_df, self.natural_key, [*order_by, *self.attributes]
            )
        else:
            deduped_df = valid_df.select(*self.natural_key).distinct()
        members_df = deduped_df.select(
            self.hashed_key().alias(self.key), *self.natural_key, *self.attributes
        )
        if len(self.natural_key) == 1:
            return members_df
        # Composite keys like ('a|b', 'c') and ('a', 'b|c') collide; keep the one that sorts first.
        return first_row_per_key(members_df, [self.key], self.natural_key)


CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    ("account_id",),
    ("customer_age", "customer_occupation"),
)
TRANSACTION_TYPE = Dimension(
    "dim_transaction_type", "transaction_type_key", ("transaction_type",)
)
LOCATION = Dimension("dim_location", "location_key", ("location",))
JUNK = Dimension("dim_junk", "junk_key", ("channel", "merchant_id"))
DIMENSIONS = (CUSTOMER, TRANSACTION_TYPE, LOCATION, JUNK)

CALENDAR = "dim_date"


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per day, with ISO weeks and weekdays 1 (Sunday) to 7."""
    dates_df = spark.range((end - start).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return dates_df.select(date_key("date").alias("date_key"), "date").withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "day": F.day("date"),
            "day_name": F.date_format("date", "EEEE"),
            "day_of_week": F.dayofweek("date"),
            "week_of_year": F.weekofyear("date"),
            "quarter": F.quarter("date"),
            "is_weekend": F.weekday("date") >= 5,
        }
    )


def fact_rows(cleaned_df: DataFrame) -> DataFrame:
    """Build one fact row per cleaned row. Keys are derived from the row, so no join is needed."""
    keys = {dimension.key: dimension.hashed_key() for dimension in DIMENSIONS}
    return cleaned_df.withColumns(
        keys | {"date_key": date_key("transaction_date")}
    ).select(FACT.names)


def join_calendar(fact_df: DataFrame) -> DataFrame:
    """Keep the fact rows whose date key is in the date dimension and add a ``date`` column."""
    dated_df = fact_df.filter(is_key_in_calendar()).withColumn("date", date_from_key())
    return dated_df.filter("date IS NOT NULL")
