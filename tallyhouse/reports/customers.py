"""Customer reports: demographics, RFM scores, cohort retention and month-end balances."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, is_time_in_calendar
from tallyhouse.functions.numbers import is_finite, round_to_cents, total_amount
from tallyhouse.operators.dedup import max_row_per_key
from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.plans.star import CUSTOMER, join_calendar
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table

TOP_SCORE = 5


def compute_demographic_totals(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Aggregate by ten-year age band and occupation. Ages of 0 or less get a null band."""
    customer_totals = fact.groupBy("customer_key").agg(
        F.count("*").alias("rows"), total_amount().alias("amount")
    )
    age = F.col("customer_age")
    return (
        lookup_dimension(
            customer_totals, customer_dim, [CUSTOMER.key], CUSTOMER.attributes
        )
        .groupBy(
            F.when(age > 0, age - age % 10).alias("age_band"), "customer_occupation"
        )
        .agg(
            F.sum("rows").alias("transactions"),
            F.count("customer_key").alias("customers"),
            F.sum("amount").alias("total_amount"),
            (F.sum("amount") / F.sum("rows")).alias("mean_amount"),
        )
    )


def compute_rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each customer by recency, frequency and amount quintile, from 1 (worst) to 5.

    Ties get the same score. Only distinct values are ranked; customers are then compared with the
    four quintile thresholds, which avoids a join.
    """
    customer_metrics = checkpoint(
        join_calendar(fact)
        .filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.unix_date(F.max("date")).alias("last_day"),
            F.count("*").alias("transactions"),
            round_to_cents(total_amount()).alias("total_amount"),
        )
    )
    score_cols = {
        "last_day": "recency_score",
        "transactions": "frequency_score",
        "total_amount": "amount_score",
    }
    histogram = (
        customer_metrics.unpivot([], list(score_cols), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("customers"))
    )
    score = F.expr(f"1 + {TOP_SCORE} * (running_total - customers) div group_total")
    thresholds_df = (
        with_running_total(histogram, ["measure"], ["value"], "customers")
        .groupBy("measure")
        .agg(
            *[
                F.min(F.when(score > level, F.col("value")))
                for level in range(1, TOP_SCORE)
            ]
        )
    )
    thresholds_by_measure = {
        measure: values for measure, *values in thresholds_df.collect()
    }

    def build_score(measure: str) -> Column:
        thresholds = [
            value
            for value in thresholds_by_measure.get(measure, ())
            if value is not None
        ]
        return sum(
            ((F.col(measure) >= threshold).cast("int") for threshold in thresholds),
            F.lit(1),
        )

    latest_day = customer_metrics.select(F.max("last_day")).scalar()
    return customer_metrics.select(
        "customer_key",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "transactions",
        "total_amount",
        *[build_score(measure).alias(name) for measure, name in score_cols.items()],
    )


def retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first active month."""
    customer_months = (
        join_calendar(fact)
        .filter("customer_key IS NOT NULL")
        .select("customer_key", month_start(F.col("date")).alias("month"))
        .distinct()
    )
    # Groups stay small: each customer here, and each cohort below, has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    active_counts = checkpoint(
        customer_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = active_counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
            "active_in"
        )
    )
    return (
        cohorts.withColumn("last_month", active_counts.select(F.max("month")).scalar())
        .select(
            "*",
            F.posexplode(_month_sequence("cohort_month", "last_month")).alias(
                "since", "month"
            ),
        )
        .selectExpr(
            "cohort_month",
            "since AS months_since",
            "active_in[cohort_month] AS cohort_size",
            "zeroifnull(active_in[month]) AS active_customers",
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_closing_balances(silver: DataFrame) -> DataFrame:
    """Compute each account's month-end balance, forward-filled through the last month of data.

    A balance of 0 means missing and is ignored.
    """
    event_time = F.col("transaction_date")
    balances = silver.filter(
        F.isnotnull("account_id")
        & is_time_in_calendar(event_time)
        & is_finite("account_balance")
        & (F.col("account_balance") != 0)
    ).select(
        "account_id",
        month_start(event_time).alias("month"),
        event_time,
        "transaction_id",
        "account_balance",
    )
    # Deduplicate to at most one row per account and calendar month.
    closing_balances = max_row_per_key(balances, ["account_id", "month"])
    next_active_month = F.lead("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    last_month = balances.select(F.max("month")).scalar()
    return (
        closing_balances.withColumn(
            "until", F.coalesce(F.add_months(next_active_month, -1), last_month)
        )
        .withColumn("shown", F.explode(_month_sequence("month", "until")))
        .select(
            "account_id",
            F.last_day("shown").alias("month_end"),
            F.col("account_balance").alias("closing_balance"),
            event_time.alias("balance_time"),
            (F.col("shown") > F.col("month")).alias("is_carried"),
        )
    )


def age_occupation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals from the published fact by customer age band and occupation.

    Uses the attributes stored in the dimension, which are the first-seen values. Rows without a
    matching customer form a null group.
    """
    fact = read_table(spark, data_dir, "fact_published")
    return compute_demographic_totals(fact, read_table(spark, data_dir, CUSTOMER.name))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores for customers in the published fact.

    Recency is measured from the fact's latest date rather than today, so reruns are deterministic.
    """
    return compute_rfm_scores(read_table(spark, data_dir, "fact_published"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cohort retention for customers in the published fact.

    Each cohort has a row for every month from its first to the fact's last, even if inactive.
    """
    return retention(read_table(spark, data_dir, "fact_published"))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly snapshot of closing balances from the silver history.

    Returns one row per account and month. In months without transactions, the balance is
    forward-filled and flagged with ``is_carried``.
    """
    return compute_closing_balances(read_table(spark, data_dir, "silver_history"))


def _month_sequence(start_col: str, end_col: str) -> Column:
    return F.expr(f"sequence({start_col}, {end_col}, INTERVAL 1 MONTH)")
