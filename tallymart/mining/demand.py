"""Product demand models: weekly forecasts and price elasticity."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    when,
)

from tallymart.functions.amounts import sum_or_zero
from tallymart.functions.nulls import all_not_null
from tallymart.runtime.scratch import materialize

HORIZON_WEEKS = 4
BASELINE_WEEKS = 13
LOOKBACK_WEEKS = (4, BASELINE_WEEKS, 26, 52)
BACKTESTS = 6
_WEIGHT_STEPS = 4


def _weight_grid() -> list[list[float]]:
    """Return all lookback weightings in steps of 0.25, with the baseline-only weighting first."""
    steps = product(range(_WEIGHT_STEPS + 1), repeat=len(LOOKBACK_WEEKS))
    grid = [
        [part / _WEIGHT_STEPS for part in s] for s in steps if sum(s) == _WEIGHT_STEPS
    ]
    return sorted(
        grid, key=lambda weights: -weights[LOOKBACK_WEEKS.index(BASELINE_WEEKS)]
    )


def _weighted_forecast(weights: Column | list[float]) -> Column:
    return sum(
        col(f"mean_{weeks}") * weights[i] for i, weeks in enumerate(LOOKBACK_WEEKS)
    )


def _build_features(log: DataFrame, first_week: date) -> DataFrame:
    """Compute trailing weekly means and subsequent actuals per product and ``origin`` week."""
    week, origin = col("week"), col("origin")

    def sum_units_between(start: int, end: int) -> Column:
        return sum_or_zero(when((week - origin).between(start, end), col("units")))

    trailing_means = [
        greatest(sum_units_between(-weeks, -1) / weeks, lit(0.0)).alias(f"mean_{weeks}")
        for weeks in LOOKBACK_WEEKS
    ]
    actuals = array(
        *[sum_units_between(offset, offset) for offset in range(HORIZON_WEEKS)]
    )
    origins = [-HORIZON_WEEKS * period for period in range(BACKTESTS + 1)]
    return (
        log.filter(all_not_null("product_code", "order_date", "quantity"))
        .withColumn("week", floor(datediff("order_date", lit(first_week)) / 7))
        .groupBy("product_code", week)
        .agg(F.sum("quantity").alias("units"))
        .withColumn("origin", explode(lit(origins)))
        .groupBy("product_code", origin)
        .agg(*trailing_means, actuals.alias("actuals"), F.min(week).alias("first_sold"))
        .filter(col("first_sold") < origin)
    )


def forecast_demand(log: DataFrame, first_week: date) -> DataFrame:
    """Forecast each product's units for the four weeks from ``first_week``, alongside actuals.

    Most products have sales too sparse for a per-product model, so all share a global one: a
    weighted mean of their trailing averages. A grid search picks the weights that minimize
    absolute error over six four-week backtests, all of which end before ``first_week``.
    """
    features = materialize(_build_features(log, first_week)).select(
        "*", posexplode("actuals").alias("ahead", "actual_units")
    )
    grid = _weight_grid()
    backtests = features.filter(col("origin") < 0).select(
        "*", posexplode(lit(grid)).alias("blend", "weights")
    )
    error = F.sum(F.abs(_weighted_forecast(col("weights")) - col("actual_units")))
    best = (
        backtests.groupBy("blend")
        .agg(error.alias("error"))
        .orderBy("error", "blend")
        .first()
    )
    return features.filter(col("origin") == 0).select(
        "product_code",
        date_add(lit(first_week), 7 * col("ahead")).alias("week_start"),
        _weighted_forecast(grid[best["blend"] if best else 0]).alias("forecast_units"),
        col(f"mean_{BASELINE_WEEKS}").alias("baseline_units"),
        "actual_units",
    )


def price_elasticity(log: DataFrame, min_lines: int = 20) -> DataFrame:
    """Regress log quantity on log price (OLS) for each product whose price varied by at least 1%."""

    def snap_to_zero(estimate: Column) -> Column:
        return when(F.abs(estimate) < 1e-9, 0.0).otherwise(estimate)

    log_quantity = F.log("quantity")
    log_price = F.log("price")
    return (
        log.filter(
            isnotnull("product_code") & (col("quantity") > 0) & (col("price") > 0)
        )
        .groupBy("product_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("price").alias("price_count"),
            snap_to_zero(regr_slope(log_quantity, log_price)).alias("elasticity"),
            snap_to_zero(regr_intercept(log_quantity, log_price)).alias("intercept"),
            (F.max("price") * 100 >= F.min("price") * 101).alias("price_moved"),
        )
        .filter((col("line_count") >= min_lines) & col("price_moved"))
        .drop("price_moved")
    )
