"""Customer segmentation by transaction count, mean amount and mean balance."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_zero, signed_log
from tallyhouse.sources.scratch import checkpoint_and_count
from tallyhouse.sources.snapshot import read_table

FEATURES = ("transactions", "mean_amount", "mean_balance")

# A higher share of within-cluster variance may indicate a local minimum, so the fit is retried.
_TARGET_VARIANCE_SHARE = 0.5
_MAX_FIT_ATTEMPTS = 8


def segment_customers(fact: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's features and k-means segment, clustering on standardised log features."""
    customers, num_customers = checkpoint_and_count(
        fact.filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("transactions"),
            F.avg(finite_or_zero("transaction_amount")).alias("mean_amount"),
            F.avg(finite_or_zero("account_balance")).alias("mean_balance"),
        )
    )
    log_features = [signed_log(F.col(name)) for name in FEATURES]
    moments = customers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, moments)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    points = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_kmeans(
        points, num_segments, total_variance=num_customers * len(scaled_features)
    )
    return model.transform(points).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the published fact table into five segments.

    Returns one row per customer. Segment ids are arbitrary labels and may change when the data
    changes.
    """
    return segment_customers(read_table(spark, data_dir, "fact_published"))


def _fit_kmeans(
    points: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= _TARGET_VARIANCE_SHARE * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
