"""Per-account risk checks on silver transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite, round_to_cents, total_amount
from tallyhouse.operators.ordered import with_previous
from tallyhouse.operators.quantiles import with_median_and_mad
from tallyhouse.operators.trailing import with_rolling_sums
from tallyhouse.schemas import UNKNOWN
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table

VELOCITY_WINDOWS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}

# Scale factor and recommended threshold for the modified z-score (Iglewicz and Hoaglin).
_MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def find_balance_breaks(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return debits and credits whose balance doesn't reconcile with the previous balance."""
    money_cols = ["transaction_amount", "account_balance"]
    order_cols = ["transaction_date", "transaction_id", "transaction_type", *money_cols]
    transactions = (
        silver.dropna(subset=["account_id", "transaction_id", "transaction_date"])
        .filter(is_finite("transaction_amount") & is_finite("account_balance"))
        .select(
            "account_id",
            "transaction_id",
            "transaction_date",
            "transaction_type",
            *money_cols,
        )
        .distinct()
    )
    txn_type = F.col("transaction_type")
    amount = F.col("transaction_amount")
    prev_balance = F.col("previous.account_balance")
    expected = F.when(txn_type == "Debit", prev_balance - amount).when(
        txn_type == "Credit", prev_balance + amount
    )
    return (
        with_previous(transactions, ["account_id"], order_cols)
        .withColumns({"previous_balance": prev_balance, "expected_balance": expected})
        .filter(F.abs(F.col("account_balance") - F.col("expected_balance")) > tolerance)
        .drop("previous")
    )


def compute_velocity(silver: DataFrame) -> DataFrame:
    """Compute rolling 1h and 24h transaction counts and amounts per account and timestamp."""
    totals = (
        silver.dropna(subset=["account_id", "transaction_date"])
        .distinct()
        .groupBy("account_id", "transaction_date")
        .agg(F.count("*").alias("transactions"), total_amount().alias("amount"))
    )
    value_cols = ["transactions", "amount"]
    # Feed timestamps have minute precision, but imported history may be more precise.
    seconds = F.extract(F.lit("SECOND"), "transaction_date")
    row_count, has_seconds = silver.agg(F.count("*"), F.bool_or(seconds != 0)).first()
    min_gap = timedelta.resolution if has_seconds else timedelta(minutes=1)
    rolling_sums = with_rolling_sums(
        totals,
        ["account_id"],
        "transaction_date",
        value_cols,
        VELOCITY_WINDOWS,
        row_count,
        min_gap,
    )
    amount_cols = [f"amount_{window}" for window in VELOCITY_WINDOWS]
    return rolling_sums.withColumns(
        {name: round_to_cents(F.col(name)) for name in amount_cols}
    ).drop(*value_cols)


def find_amount_outliers(
    silver: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_rows: int = 10
) -> DataFrame:
    """Return amount outliers per account and transaction type, using the modified z-score.

    Groups with fewer than ``min_rows`` amounts or a zero median absolute deviation (MAD) can't be
    scored reliably and are skipped.
    """
    amount = F.col("transaction_amount")
    output_cols = [
        "transaction_id",
        "account_id",
        "transaction_type",
        "transaction_amount",
    ]
    # Computing the medians takes several passes, so replace the other columns with a row hash.
    valid_df = checkpoint(
        silver.filter(
            F.isnotnull("account_id") & is_finite("transaction_amount") & (amount != 0)
        )
        .distinct()
        .select(*output_cols, F.xxhash64(*silver.columns).alias("rest"))
    )
    score = F.try_divide(_MODIFIED_Z_SCALE * (amount - F.col("median")), "spread")
    return (
        with_median_and_mad(
            valid_df, ["account_id", "transaction_type"], "transaction_amount"
        )
        .filter((F.col("group_size") >= min_rows) & (F.abs(score) > threshold))
        .select(
            *output_cols, F.col("median").alias("median_amount"), score.alias("score")
        )
    )


def find_duplicate_charges(
    silver: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return debits at most ``max_gap`` after one with the same account, merchant and amount."""
    key_cols = ["account_id", "merchant_id", "transaction_amount"]
    charges = (
        silver.dropna(subset=["transaction_id", "account_id", "transaction_date"])
        .filter(
            (F.col("transaction_type") == "Debit") & (F.col("merchant_id") != UNKNOWN)
        )
        .filter(is_finite("transaction_amount") & (F.col("transaction_amount") > 0))
        .groupBy(*key_cols, "transaction_id")
        .agg(F.min("transaction_date").alias("transaction_date"))
    )
    order_cols = ["transaction_date", "transaction_id"]
    gap = F.col("transaction_date") - F.col("previous.transaction_date")
    return (
        with_previous(charges, key_cols, order_cols, unique=["transaction_id"])
        .filter(gap <= F.make_dt_interval(secs=F.lit(max_gap.total_seconds())))
        .select(
            *charges.columns,
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            gap.cast("long").alias("gap_seconds"),
        )
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances in the silver history that indicate missing, altered or zero-filled rows.

    A debit should decrease the previous balance by its amount, and a credit should increase it.
    Returns the rows that are off by more than half a cent.
    """
    return find_balance_breaks(read_table(spark, data_dir, "silver_history"))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1h and 24h transaction velocity over the silver history.

    Returns one row per account and timestamp, as input for burst detection rules. The window start
    is exclusive, so a transaction exactly one hour or one day old falls outside that window.
    """
    return compute_velocity(read_table(spark, data_dir, "silver_history"))


def account_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers in the silver history, per account and transaction type.

    The ``score`` is based on medians, so the outliers themselves don't distort the baseline.
    """
    return find_amount_outliers(read_table(spark, data_dir, "silver_history"))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges in the silver history that deduplication cannot detect.

    Each row is a charge made within ten minutes of a matching one, with the earlier charge's ID.
    """
    return find_duplicate_charges(read_table(spark, data_dir, "silver_history"))
