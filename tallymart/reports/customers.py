"""Customer reports: credit exposure, RFM (recency, frequency, monetary) scores and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    last,
    lit,
    max_by,
    months_between,
    unix_date,
    when,
)

from tallymart.functions.amounts import money_sum, safe_ratio
from tallymart.functions.clock import month_start
from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import group_sum, ordered_scan, sum_before
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize
from tallymart.schemas import MONEY_TOTAL

SCORE_LEVELS = 5


def compute_credit_exposure(log_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Compare rolling ``window_days`` spend with the credit limit per customer and order date."""
    seq_with_limit = when(isnotnull("credit_limit"), col("line_seq"))
    daily_df = (
        log_df.filter(all_not_null("crm", "order_date"))
        .groupBy("crm", "order_date")
        .agg(
            money_sum("total_price").alias("day_amount"),
            max_by("credit_limit", seq_with_limit).alias("day_limit"),
        )
        .withColumn("day", unix_date("order_date"))
    )
    customer_window = Window.partitionBy("crm").orderBy("day")
    exposure = F.sum("day_amount").over(
        customer_window.rangeBetween(1 - window_days, 0)
    )
    return daily_df.select(
        "crm",
        "order_date",
        "day_amount",
        exposure.cast(MONEY_TOTAL).alias("exposure"),
        last("day_limit", ignorenulls=True).over(customer_window).alias("credit_limit"),
    ).withColumn("over_limit", col("exposure") > col("credit_limit"))


def compute_rfm_scores(log_df: DataFrame, report_date: date) -> DataFrame:
    """Compute RFM scores from 1 to 5, based on the share of customers ranked strictly lower.

    Ties get the same score. All three metrics are ranked in one scan over counts per distinct
    value, which avoids sorting the many customers who share a value.
    """
    rfm_df = materialize(
        log_df.filter(isnotnull("crm") & (col("order_date") <= report_date))
        .groupBy("crm")
        .agg(
            datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("order_days"),
            money_sum("total_price").alias("total_amount"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_days"),
        "spend_score": col("total_amount"),
    }
    metrics_df = rfm_df.withColumns(metrics).unpivot(
        rfm_df.columns, list(metrics), "name", "merit"
    )
    ranked_df = ordered_scan(
        materialize(metrics_df.groupBy("name", "merit").count()),
        by=["name"],
        order_by=["merit"],
        worse=sum_before(col("count")),
        everyone=group_sum(col("count")),
    )
    score = 1 + call_function("div", SCORE_LEVELS * col("worse"), "everyone")
    scores_df = ranked_df.select("name", "merit", score.cast("int").alias("score"))
    score_cols = [
        F.max(when(col("name") == name, col("score"))).alias(name) for name in metrics
    ]
    return (
        lookup_join(metrics_df, scores_df, ["name", "merit"])
        .groupBy(*rfm_df.columns)
        .agg(*score_cols)
    )


def compute_cohorts(log_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity_df = (
        log_df.filter(all_not_null("crm", "order_date"))
        .groupBy("crm", month_start(col("order_date")).alias("month"))
        .agg(F.sum("total_price").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("crm")))
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            money_sum("amount").alias("total_amount"),
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_ratio(col("active_customers"), col("cohort_size")).alias("retention"),
        "total_amount",
    )
