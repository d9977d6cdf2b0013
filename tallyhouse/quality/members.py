"""Dimension quality checks: orphan keys, invalid or colliding keys, and spelling variants."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.batches import batch_number, is_scheduled
from tallyhouse.functions.dates import is_key_in_calendar
from tallyhouse.plans.dimensions import read_dimensions
from tallyhouse.plans.star import CALENDAR, DIMENSIONS, JUNK, calendar
from tallyhouse.schemas import CATEGORY_COLUMNS, UNKNOWN
from tallyhouse.sources.snapshot import read_table

_LOW_VOLUME_RATIO = 0.2
_LOW_VOLUME_DEVIATIONS = 4


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null or unmatched foreign keys per dimension, with their fact row counts."""
    join_keys = {dimension.name: dimension.key for dimension in DIMENSIONS} | {
        CALENDAR: "date_key"
    }
    tables = {**dimensions, CALENDAR: calendar(fact.sparkSession)}

    def find_orphans(name: str, key: str) -> DataFrame:
        key_counts = fact.groupBy(key).agg(F.count("*").alias("fact_rows"))
        return key_counts.join(
            tables[name].select(key).distinct(), key, "left_anti"
        ).select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("string").alias("key_value"),
            "fact_rows",
        )

    return reduce(
        DataFrame.union, [find_orphans(name, key) for name, key in join_keys.items()]
    )


def find_invalid_keys(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the dimension keys that break fact joins, each with its first matching ``finding``.

    A 'null_key' or a 'wrong_key' (not the hash of its member) never matches a fact row. A
    'repeated_key' duplicates fact rows in any tool that joins without deduplicating first.
    """
    member_dfs = [dimensions[dim.name].select(dim.listing()) for dim in DIMENSIONS]
    key = F.col("member_key")
    finding = (
        F.when(key.isNull(), "null_key")
        .when(~F.bool_and(key.eqNullSafe(F.md5("member"))), "wrong_key")
        .when(F.count("*") > 1, "repeated_key")
    )
    return (
        reduce(DataFrame.union, member_dfs)
        .groupBy("dimension", "member_key")
        .agg(finding.alias("finding"), F.count("*").alias("stored_rows"))
        .filter("finding IS NOT NULL")
    )


def compute_calendar_coverage(fact: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Return the calendar with daily ``fact_rows``, a ``usual_rows`` baseline and gap flags.

    A missed day is rarely empty, because other batches deliver some of its rows. ``is_gap`` is set
    for one of two reasons. 'no_successful_run': the next morning's batch, which covers the day,
    never succeeded, although the run log had started and a later batch is published. 'low_volume':
    the row count is far below the rolling median from seven days before to seven days after.
    """
    daily_counts = (
        fact.filter(is_key_in_calendar())
        .groupBy("date_key")
        .agg(F.count("*").alias("fact_rows"))
    )
    run_date = F.col("logical_date")
    run_statuses = (
        batch_runs.filter(is_scheduled(batch_number(run_date)))
        .groupBy(F.date_sub(run_date.cast("date"), 1).alias("date"))
        .agg(F.bool_or(F.col("run_state") == "success").alias("succeeded"))
    )
    calendar_days = calendar(fact.sparkSession)

    # Unpartitioned windows are safe here: the input has exactly one row per calendar day.
    asc_window = Window.orderBy("date")
    desc_window = Window.orderBy(F.desc("date"))
    row_count = F.col("fact_rows")
    baseline = F.col("usual_rows")
    has_log_started = F.count("succeeded").over(asc_window) > 0
    has_later_published_batch = F.bool_or(F.col("succeeded") & (row_count > 0)).over(
        desc_window
    )
    # Small counts are noisy, so also require a drop of several Poisson standard deviations.
    is_low_volume = (row_count < _LOW_VOLUME_RATIO * baseline) & (
        baseline - row_count > _LOW_VOLUME_DEVIATIONS * F.sqrt(baseline)
    )
    is_missed_run = (
        F.expr("succeeded IS NOT TRUE") & has_log_started & has_later_published_batch
    )
    gap_reason = F.when(is_missed_run, "no_successful_run").when(
        is_low_volume, "low_volume"
    )
    return (
        calendar_days.join(F.broadcast(daily_counts), "date_key", "left")
        .join(F.broadcast(run_statuses), "date", "left")
        .fillna(0, "fact_rows")
        .withColumn(
            "usual_rows",
            F.percentile(row_count, 0.5).over(asc_window.rowsBetween(-7, 7)),
        )
        .select(
            *calendar_days.columns, row_count, baseline, gap_reason.alias("gap_reason")
        )
        .withColumn("is_gap", F.isnotnull("gap_reason"))
    )


def find_key_collisions(bronze: DataFrame, junk_dim: DataFrame) -> DataFrame:
    """Return the stored or incoming (channel, merchant) pairs whose surrogate keys collide."""
    natural_key = list(JUNK.natural_key)
    pairs = (
        bronze.select(*natural_key, F.lit(False).alias("stored"))
        .union(junk_dim.select(*natural_key, F.lit(True)))
        .fillna(UNKNOWN, natural_key)
        .groupBy(natural_key)
        .agg(
            F.count_if(~F.col("stored")).alias("bronze_rows"),
            F.bool_or("stored").alias("is_stored"),
        )
    )
    # Window partitions stay small: a key has at most one pair per separator in its hash input.
    pairs_per_key = (
        F.count("*").over(Window.partitionBy(JUNK.key)).alias("pairs_with_key")
    )
    return (
        pairs.withColumn(JUNK.key, JUNK.hashed_key())
        .select(*natural_key, JUNK.key, pairs_per_key, "bronze_rows", "is_stored")
        .filter("pairs_with_key > 1")
    )


def normal_form(text: Column) -> Column:
    """Normalize text: apply Unicode NFC, lowercase, trim and collapse repeated spaces."""
    # Spark has no built-in NFC function, so call its bundled ICU library.
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.regexp_replace(F.trim(F.lower(nfc_text)), " +", " ")


def find_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Return category values that differ only in case, spacing or Unicode form, with their mode."""
    group_cols = ["column_name", "normal_form"]
    spellings = (
        bronze.unpivot([], CATEGORY_COLUMNS, "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("normal_form", normal_form(F.col("spelling")))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    preferred = spellings.groupBy(group_cols).agg(
        F.when(F.count("*") > 1, most_frequent).alias("preferred_spelling")
    )
    return spellings.join(
        preferred.filter("preferred_spelling IS NOT NULL"), group_cols
    ).select(
        "column_name", "spelling", "normal_form", "row_count", "preferred_spelling"
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys in the published fact; empty if referential integrity holds.

    An inner join would silently drop these fact rows. Returns one row per dimension and key, with
    null keys grouped together.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return find_orphan_keys(fact, read_dimensions(spark, data_dir))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, incorrect or duplicate dimension keys; empty if all keys are valid."""
    return find_invalid_keys(read_dimensions(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published row count for each calendar day to detect missed loads."""
    fact = read_table(spark, data_dir, "fact_published")
    return compute_calendar_coverage(fact, read_table(spark, data_dir, "batch_runs"))


def junk_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (channel, merchant) pairs that share a junk key and would be aggregated together.

    The key concatenates both values with '|', so ('a|b', 'c') and ('a', 'b|c') collide.
    """
    bronze = read_table(spark, data_dir, "bronze_transactions")
    return find_key_collisions(bronze, read_table(spark, data_dir, JUNK.name))


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze spelling variants that would create redundant dimension members.

    Returns one row per column and spelling, with the most frequent variant as the preferred one.
    """
    return find_spelling_variants(read_table(spark, data_dir, "bronze_transactions"))
