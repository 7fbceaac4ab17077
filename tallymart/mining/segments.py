"""Customer segmentation by order frequency, product variety and order quantity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from tallymart.functions.nulls import all_not_null
from tallymart.runtime.scratch import materialize

_FEATURE_COLUMNS = ("order_days", "product_count", "mean_quantity")
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_customer_features(log: DataFrame) -> DataFrame:
    """Compute each customer's distinct order date and product counts and mean quantity per line."""
    purchases = log.filter(all_not_null("crm", "order_date", "product_code")).filter(
        "quantity > 0"
    )
    return purchases.groupBy("crm").agg(
        count_distinct("order_date").alias("order_days"),
        count_distinct("product_code").alias("product_count"),
        avg("quantity").alias("mean_quantity"),
    )


def _standardised_features(customers: DataFrame) -> list[Column]:
    """Log-transform features and scale to zero mean and unit variance, dropping constant ones."""
    log_features = [F.log(name) for name in _FEATURE_COLUMNS]
    moments = [
        struct(avg(feature), zeroifnull(stddev_pop(feature)))
        for feature in log_features
    ]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(
            log_features, customers.agg(*moments).first(), strict=True
        )
        if stddev > _CONSTANT_FEATURE_TOLERANCE
    ]


def customer_segments(
    log: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the output of ``build_customer_features`` with a zero-based k-means ``segment``."""
    customers = materialize(build_customer_features(log))
    features = _standardised_features(customers)
    if not features:
        return customers.withColumn("segment", lit(0))
    assembled = customers.withColumn("features", array_to_vector(array(*features)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")
