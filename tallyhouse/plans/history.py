"""Customer attribute history (SCD Type 2), which the insert-only dimension does not track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_row_per_key, max_row_per_key
from tallyhouse.operators.ordered import with_previous, with_running_total
from tallyhouse.plans.star import CUSTOMER
from tallyhouse.schemas import UNKNOWN
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table

_OBSERVATION_COLUMNS = ["transaction_date", *CUSTOMER.attributes]


def build_customer_versions(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per account and period of unchanged age and occupation.

    Rows with a missing age or occupation are not evidence of a change and are ignored.
    """
    observations = max_row_per_key(
        _get_attribute_observations(silver), ["account_id", "transaction_date"]
    )
    unchanged_condition = " AND ".join(
        f"{name} <=> previous.{name}" for name in CUSTOMER.attributes
    )
    changes = checkpoint(
        with_previous(
            observations,
            ["account_id"],
            _OBSERVATION_COLUMNS,
            unique=["transaction_date"],
        )
        .filter(f"NOT ({unchanged_condition})")
        .drop("previous")
    )

    versions = with_running_total(changes, ["account_id"], ["transaction_date"])
    # Emulate lead(): in descending order, the previous row is the next version, which sets valid_to.
    versions_desc = checkpoint(
        versions.withColumn("countdown", -F.col("running_total"))
    )
    return with_previous(
        versions_desc, ["account_id"], ["countdown", "transaction_date"]
    ).select(
        "account_id",
        F.col("running_total").cast("int").alias("version"),
        *CUSTOMER.attributes,
        F.col("transaction_date").alias("valid_from"),
        F.col("previous.transaction_date").alias("valid_to"),
        F.isnull("previous").alias("is_current"),
    )


def find_stale_attributes(customers: DataFrame, silver: DataFrame) -> DataFrame:
    """Return customers whose stored age or occupation differs from their latest complete transaction."""
    latest = max_row_per_key(
        _get_attribute_observations(silver), ["account_id"]
    ).select(
        CUSTOMER.hashed_key().alias(CUSTOMER.key),
        F.col("customer_age").alias("latest_age"),
        F.col("customer_occupation").alias("latest_occupation"),
        F.col("transaction_date").alias("observed_at"),
    )
    stored = first_row_per_key(customers, [CUSTOMER.key], CUSTOMER.attributes).select(
        CUSTOMER.key,
        F.col("customer_age").alias("stored_age"),
        F.col("customer_occupation").alias("stored_occupation"),
    )
    return stored.join(latest, CUSTOMER.key).filter(
        "stored_age != latest_age OR stored_occupation != latest_occupation"
    )


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's versions and their validity periods, built from the silver history.

    A version is valid from its first observation until the next version begins. The latest version
    has a null ``valid_to`` and is flagged ``is_current``.
    """
    return build_customer_versions(read_table(spark, data_dir, "silver_history"))


def stale_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with stale dimension attributes, to help decide whether to run a full refresh."""
    customers = read_table(spark, data_dir, CUSTOMER.name)
    return find_stale_attributes(
        customers, read_table(spark, data_dir, "silver_history")
    )


def _get_attribute_observations(silver: DataFrame) -> DataFrame:
    return (
        silver.dropna(subset=["account_id", "transaction_date"])
        .filter(
            (F.col("customer_age") != 0) & (F.col("customer_occupation") != UNKNOWN)
        )
        .select("account_id", *_OBSERVATION_COLUMNS)
    )
