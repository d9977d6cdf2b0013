"""Unsupervised anomaly scoring of transactions against their account's history.

Each feature of a transaction (amount, time of day, location, device, login attempts) gets a
*surprisal*: -log2 of the probability of its value given the account's other transactions. Accounts
with little history are scored mostly against the global distribution. The anomaly score is the sum
of the surprisals in bits, and the feature with the highest surprisal is reported as the reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_transaction_time
from tallyhouse.functions.numbers import is_finite, signed_log
from tallyhouse.operators.dedup import max_row_per_key
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.merge import exclude_by_keys
from tallyhouse.plans.silver import get_latest_versions
from tallyhouse.schemas import UNKNOWN
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_table

CATEGORICAL_FEATURES = ("time", "place", "device")
FEATURES = ("amount", *CATEGORICAL_FEATURES, "logins")

# Weight of the global prior, as an equivalent number of the account's own transactions.
_PRIOR_TRANSACTIONS = 4.0

# Log amounts follow a Student's t distribution, whose heavy tails tolerate occasional outliers.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01

_HOURS_PER_PERIOD = 3


def score_transactions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Score the latest version of every bronze transaction, and every row without an id.

    Account profiles are built from these rows and from silver. A transaction's duplicates and
    earlier versions are excluded from its baseline. Missing values have zero surprisal.
    """
    has_id = F.isnotnull("transaction_id")
    incoming = get_latest_versions(bronze.filter(has_id)).unionByName(
        bronze.filter(~has_id)
    )
    incoming = materialize(
        _extract_features(
            incoming.withColumn("transaction_date", parse_transaction_time())
        )
    )
    history = _extract_features(
        silver.withColumn("device_id", F.lit(None).cast("string"))
    )
    transactions = materialize(_deduplicate_transactions(incoming, history))

    scored = incoming
    cumulative_shares = _compute_cumulative_shares(transactions)
    for feature in CATEGORICAL_FEATURES:
        value_counts = transactions.groupBy("account", feature).agg(
            F.count(feature).alias(f"{feature}_uses")
        )
        repeated_values = value_counts.filter(f"{feature}_uses > 1")
        global_shares = cumulative_shares.filter(F.col("habit") == feature).drop(
            "habit"
        )
        scored = skew_aware_join(
            scored, repeated_values, ["account", feature], keys_from=incoming
        )
        scored = skew_aware_join(
            scored,
            global_shares.toDF(feature, f"{feature}_share"),
            [feature],
            keys_from=incoming,
        )
    scored = skew_aware_join(
        scored, _build_account_profiles(transactions), ["account"], keys_from=incoming
    )

    surprisals = {
        feature: _categorical_surprisal(feature) for feature in CATEGORICAL_FEATURES
    }
    surprisals |= {
        "amount": _amount_surprisal(transactions),
        "logins": _login_surprisal(transactions),
    }
    surprisal_cols = {feature: f"{feature}_surprise" for feature in FEATURES}
    reasons = [
        F.struct(F.col(surprisal_cols[f]).alias("bits"), F.lit(f).alias("trait"))
        for f in FEATURES
    ]
    top_reason = F.greatest(*reasons)
    return scored.withColumns(
        {surprisal_cols[f]: F.zeroifnull(surprisals[f]) for f in FEATURES}
    ).select(
        "transaction_id",
        "account.account_id",
        "transaction_date",
        "transaction_amount",
        F.expr(" + ".join(surprisal_cols.values())).alias("anomaly_score"),
        F.when(top_reason["bits"] > 0, top_reason["trait"]).alias("main_reason"),
        *surprisal_cols.values(),
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its per-feature components for every bronze transaction.

    Higher scores are more anomalous. Sort by ``anomaly_score`` to build a review queue;
    ``main_reason`` names the feature that contributed most.
    """
    bronze = read_table(spark, data_dir, "bronze_transactions")
    return score_transactions(bronze, read_table(spark, data_dir, "silver_history"))


def _extract_features(df: DataFrame) -> DataFrame:
    """Select the scoring features, null where missing. Rows without an account form one group."""

    def null_if_unknown(name: str) -> Column:
        return F.when(~F.col(name).isin("", UNKNOWN), F.col(name))

    amount = F.col("transaction_amount")
    logins = F.col("login_attempts")
    return df.select(
        "transaction_id",
        F.struct("account_id").alias("account"),
        "transaction_date",
        amount,
        F.when(
            is_finite("transaction_amount") & (amount != 0), signed_log(amount)
        ).alias("amount"),
        F.floor(F.hour("transaction_date") / _HOURS_PER_PERIOD)
        .cast("string")
        .alias("time"),
        null_if_unknown("location").alias("place"),
        null_if_unknown("device_id").alias("device"),
        F.when(logins > 0, logins).alias("logins"),
    )


def _deduplicate_transactions(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, dropping earlier versions of incoming transactions."""
    incoming_ids = incoming.select("transaction_id").dropna()
    combined = incoming.unionByName(
        exclude_by_keys(history, incoming_ids, "transaction_id")
    )
    # Silver doesn't store the device, so exclude it from the deduplication key.
    return max_row_per_key(
        combined, [name for name in combined.columns if name != "device"]
    )


def _build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into one fixed-size row of statistics per account."""
    return transactions.groupBy("account").agg(
        *[F.count(feature).alias(f"{feature}_count") for feature in FEATURES],
        F.count_if(F.col("logins") > 1).alias("retries"),
        F.sum("amount").alias("amount_total"),
        F.sum(F.col("amount") ** 2).alias("amount_squares"),
    )


def _amount_surprisal(transactions: DataFrame) -> Column:
    amount = F.col("amount")
    global_mean, global_variance = transactions.agg(
        F.avg(amount), F.var_pop(amount)
    ).first()
    global_mean = global_mean or 0.0
    global_variance = global_variance or 0.0
    # Leave-one-out moments for the account, shrunk towards the global moments.
    weight = F.col("amount_count") - 1 + _PRIOR_TRANSACTIONS
    mean = (F.col("amount_total") - amount + _PRIOR_TRANSACTIONS * global_mean) / weight
    prior_squares = _PRIOR_TRANSACTIONS * (global_variance + global_mean**2)
    variance = (F.col("amount_squares") - amount**2 + prior_squares) / weight - mean**2
    squared_z_score = (amount - mean) ** 2 / F.greatest(variance, F.lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log2(1 + squared_z_score / _DEGREES_OF_FREEDOM)
    )


def _login_surprisal(transactions: DataFrame) -> Column:
    """Score login attempts using the account's retry rate, with P(n | retry) = 1 / (n(n - 1))."""
    attempts = F.col("logins").cast("double")
    total_retries, total_logins = transactions.agg(
        F.count_if(attempts > 1), F.count(attempts)
    ).first()
    other_retries = F.col("retries") - (attempts > 1).cast("int")
    retry_rate = _smoothed_probability(
        other_retries,
        F.col("logins_count") - 1,
        F.lit((total_retries + 1) / (total_logins + 2)),
    )
    probability = F.when(attempts == 1, 1 - retry_rate).otherwise(
        retry_rate / attempts / (attempts - 1)
    )
    return F.abs(F.log2(probability))


def _compute_cumulative_shares(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative frequency ``share`` of each ``value`` of each feature (``habit``).

    This is the share of occurrences whose value is at most as frequent. A value's individual share
    would shrink as the bank grows, until any new device dominated the score.
    """
    value_counts = materialize(
        transactions.unpivot([], list(CATEGORICAL_FEATURES), "habit", "value")
        .dropna()
        .groupBy("habit", "value")
        .count()
    )
    # With n occurrences there are fewer than sqrt(2n) distinct counts, so these windows stay small.
    occurrences = F.sum(F.sum("count"))
    feature_window = Window.partitionBy("habit")
    share = occurrences.over(feature_window.orderBy("count")) / occurrences.over(
        feature_window
    )
    shares = value_counts.groupBy("habit", "count").agg(share.alias("share"))
    return materialize(
        skew_aware_join(value_counts, shares, ["habit", "count"]).drop("count")
    )


def _categorical_surprisal(feature: str) -> Column:
    other_occurrences = F.zeroifnull(F.col(f"{feature}_uses") - 1)
    return F.abs(
        F.log2(
            _smoothed_probability(
                other_occurrences,
                F.col(f"{feature}_count") - 1,
                F.col(f"{feature}_share"),
            )
        )
    )


def _smoothed_probability(
    match_count: Column, total_count: Column, prior: Column
) -> Column:
    """Estimate a probability from the account's other transactions, smoothed with a global prior."""
    return (match_count + _PRIOR_TRANSACTIONS * prior) / (
        total_count + _PRIOR_TRANSACTIONS
    )
