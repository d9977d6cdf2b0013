"""Imputation of occupations that were missing when a customer was added to the dimension.

The model is Gaussian naive Bayes on age, mean log amount and mean log balance. Fitting takes one
aggregation, and missing features are omitted from a customer's score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.dedup import first_row_per_key
from tallyhouse.plans.star import CUSTOMER
from tallyhouse.schemas import UNKNOWN
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.snapshot import read_table

FEATURES = ("age", "log_amount", "log_balance")

MAX_EXAMPLES = 200_000

# Keys are hashes, so splitting on the first hex digit holds out a random 25% of customers.
_TEST_KEY_PATTERN = "^[0-3]"
_MAX_AGE = 120

# Weight of the prior, in customers, that shrinks each occupation's moments towards the global ones.
_PRIOR_CUSTOMERS = 1.0


def build_customer_features(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each customer's stored occupation, dataset split and features (null where unknown)."""

    def mean_log(name: str) -> Column:
        return F.avg(F.when(is_finite(name) & (F.col(name) != 0), F.log1p(F.abs(name))))

    transaction_features = fact.groupBy(CUSTOMER.key).agg(
        mean_log("transaction_amount").alias("log_amount"),
        mean_log("account_balance").alias("log_balance"),
    )
    age, occupation = map(F.col, CUSTOMER.attributes)
    split = (
        F.when(occupation == UNKNOWN, "unknown")
        .when(F.col(CUSTOMER.key).rlike(_TEST_KEY_PATTERN), "test")
        .otherwise("train")
    )
    return (
        first_row_per_key(
            customers.dropna(subset=[CUSTOMER.key]), [CUSTOMER.key], CUSTOMER.attributes
        )
        .select(
            CUSTOMER.key,
            occupation.alias("stored_occupation"),
            split.alias("split"),
            F.when(age.between(1, _MAX_AGE), age.cast("double")).alias("age"),
        )
        .join(transaction_features, CUSTOMER.key, "left")
    )


def fit(training: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Compute the customer count and feature means and variances per occupation, including rare ones.

    Training uses at most ``max_examples`` customers, sampled by hash, which also bounds model size.
    """
    training = checkpoint(
        training.orderBy(F.xxhash64(CUSTOMER.key)).limit(max_examples)
    )
    global_moments = training.agg(
        *[F.array(F.avg(name), F.var_pop(name)) for name in FEATURES]
    ).first()
    moments = []
    for name, (global_mean, global_variance) in zip(FEATURES, global_moments):
        weight = F.count(name) / (F.count(name) + _PRIOR_CUSTOMERS)
        class_mean = F.zeroifnull(F.avg(name))
        class_variance = F.zeroifnull(F.var_pop(name))
        moments += [
            (weight * class_mean + (1 - weight) * (global_mean or 0.0)).alias(
                f"{name}_mean"
            ),
            (weight * class_variance + (1 - weight) * (global_variance or 1.0)).alias(
                f"{name}_variance"
            ),
        ]
    return training.groupBy(F.col("stored_occupation").alias("occupation")).agg(
        F.count("*").alias("customers"), *moments
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_occupation``: the most likely class, or null if the model is empty."""

    def score_occupation(occupation: Column) -> Column:
        score = F.log(occupation["customers"])
        for name in FEATURES:
            mean = occupation[f"{name}_mean"]
            variance = occupation[f"{name}_variance"]
            score -= (
                F.zeroifnull((F.col(name) - mean) ** 2 / variance + F.log(variance)) / 2
            )
        return F.struct(
            score.alias("score"), occupation["occupation"].alias("occupation")
        )

    occupations = model.agg(F.collect_list(F.struct("*"))).scalar()
    prediction = F.array_max(F.transform("occupations", score_occupation))["occupation"]
    return features.withColumn("occupations", occupations).select(
        *features.columns, prediction.alias("predicted_occupation")
    )


def occupation_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an occupation for every stored customer, fitting on the training split only.

    Use the predictions in the 'unknown' ``split`` for imputation and those in 'test' for evaluation.
    """
    customers = read_table(spark, data_dir, CUSTOMER.name)
    fact = read_table(spark, data_dir, "fact_published")
    features = checkpoint(build_customer_features(customers, fact))
    return predict(features, fit(features.filter("split = 'train'"))).drop(*FEATURES)
