"""Product reports: growth, best sellers, rolling demand for restocking and ABC classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    weekofyear,
    when,
    year,
)

from tallymart.functions.amounts import money_sum, safe_ratio, sum_or_zero
from tallymart.functions.clock import month_start
from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import group_sum, ordered_scan, sum_before
from tallymart.runtime.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage
# of the products ranked above it.
CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}


def compute_weekly_growth(log_df: DataFrame) -> DataFrame:
    """Compute sales and week-over-week growth per product and ISO week."""
    week = col("week_start")
    amount = col("total_amount")
    weekly_df = (
        log_df.filter(all_not_null("product_code", "order_date"))
        .groupBy("product_code", trunc("order_date", "week").alias("week_start"))
        .agg(
            sum_or_zero("quantity").alias("total_quantity"),
            money_sum("total_price").alias("total_amount"),
        )
    )
    product_window = Window.partitionBy("product_code").orderBy(week)
    is_consecutive = datediff(week, lag(week).over(product_window)) == 7
    previous_amount = when(is_consecutive, lag(amount).over(product_window)).otherwise(
        0
    )
    thursday = date_add(week, 3)
    return weekly_df.select(
        "product_code",
        week,
        year(thursday).alias("iso_year"),
        weekofyear(week).alias("iso_week"),
        "total_quantity",
        amount,
        previous_amount.alias("previous_amount"),
    ).withColumn(
        "growth", safe_ratio(amount - col("previous_amount"), col("previous_amount"))
    )


def get_top_products_by_location(log_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per location and month, with their revenue share."""
    keys = ["location", "month_start"]
    amount = col("total_amount")
    sales_df = (
        log_df.filter(all_not_null("location", "order_date", "product_code"))
        .withColumn("month_start", month_start(col("order_date")))
        .groupBy(*keys, "product_code")
        .agg(money_sum("total_price").alias("total_amount"))
    )
    # Rank separately from the totals so each task can apply the top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(amount.desc(), "product_code")
    )
    top_products_df = sales_df.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    totals_df = sales_df.groupBy(*keys).agg(F.sum(amount).alias("market_amount"))
    return top_products_df.join(totals_df, keys).select(
        *keys,
        "sales_rank",
        "product_code",
        amount,
        safe_ratio(amount, col("market_amount")).alias("amount_share"),
    )


def compute_rolling_demand(log_df: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day units per product for each sale date and the next six days.

    Days without sales are filled in by exploding a date sequence, avoiding a calendar table join.
    """
    day = col("day")
    product_window = Window.partitionBy("product_code").orderBy(day)

    def rolling_sum(window_days: int) -> Column:
        return F.sum("units_day").over(product_window.rangeBetween(1 - window_days, 0))

    sales_df = (
        log_df.filter(all_not_null("product_code", "order_date", "quantity"))
        .groupBy("product_code", unix_date("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("days_covered", least(lead(day).over(product_window) - day, lit(7)))
        .withColumn("days_after", explode(sequence(lit(0), col("days_covered") - 1)))
    )
    daily_df = sales_df.select(
        "product_code",
        (day + col("days_after")).alias("day"),
        when(col("days_after") == 0, col("units")).otherwise(0).alias("units_day"),
    )
    return daily_df.select(
        "product_code",
        date_from_unix_date(day).alias("demand_date"),
        "units_day",
        rolling_sum(7).alias("units_7d"),
        rolling_sum(28).alias("units_28d"),
    )


def compute_abc_classes(log_df: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    amount = col("total_amount")
    prior_sum = col("amount_before")
    total = col("grand_total")
    revenue_df = (
        log_df.filter(isnotnull("product_code"))
        .groupBy("product_code")
        .agg(money_sum("total_price").alias("total_amount"))
        .filter(amount > 0)
    )
    ranked_df = ordered_scan(
        materialize(revenue_df).withColumn("descending", -amount),
        by=[],
        order_by=["descending", "product_code"],
        products_before=sum_before(lit(1)),
        amount_before=sum_before(amount),
        grand_total=group_sum(amount),
    )
    classes = [
        when(prior_sum * 100 < total * limit, name)
        for name, limit in CLASS_LIMITS.items()
    ]
    return ranked_df.select(
        "product_code",
        amount,
        (col("products_before") + 1).alias("sales_rank"),
        safe_ratio(prior_sum + amount, total).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )
