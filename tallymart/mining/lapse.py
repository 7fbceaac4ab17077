"""Customer lapse (churn) prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    isnotnull,
    least,
    lit,
    log1p,
    when,
)

from tallymart.functions.nulls import all_not_null
from tallymart.runtime.scratch import materialize

_YEAR_DAYS = 365
_FEATURE_COLUMNS = (
    "recency_days",
    "tenure_days",
    "recent_order_days",
    "yearly_order_days",
)
# Round off noise from floating-point summation order so that results are reproducible.
_PROBABILITY_DIGITS = 6


def _build_features(log: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build customer features and labels as of the cutoff and one horizon earlier (``days_back``)."""
    age = col("age")
    observed_age = when(age >= 0, age)
    return (
        log.filter(all_not_null("crm", "order_date"))
        .select("crm", "order_date")
        .distinct()
        .withColumn("days_back", explode(lit([0, horizon_days])))
        .withColumn("age", datediff(lit(cutoff), "order_date") - col("days_back"))
        .groupBy("crm", "days_back")
        .agg(
            F.min(observed_age).alias("recency_days"),
            least(F.max(observed_age), lit(_YEAR_DAYS)).alias("tenure_days"),
            count_if(observed_age < horizon_days).alias("recent_order_days"),
            count_if(observed_age < _YEAR_DAYS).alias("yearly_order_days"),
            (~bool_or(age.between(-horizon_days, -1))).alias("lapsed"),
        )
        .filter(isnotnull("recency_days"))
    )


def _fit_lapse_model(history: DataFrame) -> Column:
    """Fit the model and return it as a column expression, or a smoothed rate if all labels match."""
    num_examples, num_lapsed = history.agg(count("*"), count_if("lapsed")).first()
    if num_lapsed in (0, num_examples):
        return lit((num_lapsed + 1) / (num_examples + 2))
    features = [log1p(name) for name in _FEATURE_COLUMNS]
    training = history.select(
        array_to_vector(array(*features)).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = [
        feature * weight for feature, weight in zip(features, weights, strict=True)
    ]
    return F.round(
        1 / (1 + exp(-sum(terms, lit(model.intercept)))), _PROBABILITY_DIGITS
    )


def predict_lapse(log: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Predict each customer's probability of no orders after ``cutoff`` through ``horizon_end``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are all
    known by the cutoff. The returned ``lapsed`` is the actual outcome and is never trained on.
    """
    snapshots = materialize(_build_features(log, cutoff, (horizon_end - cutoff).days))
    probability = _fit_lapse_model(snapshots.filter(col("days_back") > 0))
    return snapshots.filter(col("days_back") == 0).select(
        "crm", "recency_days", probability.alias("lapse_probability"), "lapsed"
    )
