"""Daily transaction volume forecasts per channel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.star import join_calendar
from tallyhouse.schemas import DATE, DOUBLE, TEXT, schema
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import empty_dataframe

FORECAST_SCHEMA = schema(channel=TEXT, forecast_date=DATE, forecast=DOUBLE)

# Two observations of each weekday are needed to separate the trend from weekly seasonality.
MIN_HISTORY = timedelta(days=14)


def forecast_volume(
    fact: DataFrame, junk_dim: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast each channel's volume by least squares, with weekday intercepts and a shared slope.

    The fit has a closed form: each weekday's line passes through its mean day and mean count, and
    the slope is pooled across weekdays. Days without rows count as 0 and only enter through the
    mean days, which are derived from the length of the history.
    """
    with_channel = skew_aware_join(join_calendar(fact), junk_dim, ["junk_key"], "inner")
    daily_counts = checkpoint(with_channel.groupBy("channel", "date").count())
    first_date, last_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    history_days = (last_date - first_date).days + 1 if first_date else 0
    if history_days < MIN_HISTORY.days:
        return empty_dataframe(fact.sparkSession, FORECAST_SCHEMA)

    days_by_weekday = [range(weekday, history_days, 7) for weekday in range(7)]
    mean_days = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum((day - mean_days[day % 7]) ** 2 for day in range(history_days))

    day, count = F.col("day"), F.col("count")
    centered_day = day - F.lit(mean_days)[day % 7]
    mean_counts = [
        F.sum(F.when(day % 7 == weekday, count).otherwise(0)) / len(days)
        for weekday, days in enumerate(days_by_weekday)
    ]
    return (
        daily_counts.withColumn("day", F.datediff("date", F.lit(first_date)))
        .groupBy("channel")
        .agg(
            (F.sum(centered_day * count) / sum_of_squares).alias("slope"),
            F.array(*mean_counts).alias("level"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(history_days), F.lit(history_days + horizon_days - 1))
            ),
        )
        .select(
            "channel",
            F.date_add(F.lit(first_date), day).alias("forecast_date"),
            (F.col("level")[day % 7] + F.col("slope") * centered_day).alias("forecast"),
        )
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's transactions for the four weeks after the published fact table ends.

    The forecast is a linear trend plus weekly seasonality, and isn't clipped at 0. The result is
    empty if there is less than two weeks of history.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return forecast_volume(fact, read_table(spark, data_dir, "dim_junk"))
