"""Product recommendations based on the purchases of similar customers.

Each customer belongs to a few cohorts (the ``circle`` column): one per favourite product, plus a
global cohort. A product's score for a customer is its highest purchase rate across their cohorts,
i.e. the share of members who bought it. There is no pairwise comparison of customers or products,
so the cost is linear in the number of purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    try_divide,
    when,
)

from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import ordered_scan, sum_before
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize

NUM_FAVOURITES = 3
# Pseudo-count of average members used to smooth cohort purchase rates towards the global rate.
_PRIOR_MEMBERS = 3
_GLOBAL_COHORT = "everyone"
_PAGE_SIZE = 1_000


def _top_n_per_customer(df: DataFrame, n: int) -> DataFrame:
    score_window = Window.partitionBy("crm").orderBy(desc("score"), "product_code")
    return df.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= n
    )


def _assign_cohorts(purchases: DataFrame) -> DataFrame:
    """Assign customers to cohorts. Favourites are products they buy often and others rarely do."""
    affinity = col("lines") * log1p(1 / col("overall_share"))
    favourites = _top_n_per_customer(
        purchases.withColumn("score", affinity), NUM_FAVOURITES
    )
    product_cohort = concat(lit("fans of "), "product_code")
    cohorts = array_compact(
        array(product_cohort, when(col("rank") == 1, _GLOBAL_COHORT))
    )
    return favourites.select("crm", explode(cohorts).alias("circle"))


def _rank_cohort_products(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rank each cohort's products by descending ``score``, with the zero-based rank in ``place``."""
    buyer_counts = materialize(
        lookup_join(purchases, memberships, ["crm"])
        .groupBy("circle", "product_code", "overall_share")
        .agg(count("*").alias("buyers"))
    )
    cohort_sizes = memberships.groupBy("circle").agg(count("*").alias("members"))
    score = (col("buyers") + _PRIOR_MEMBERS * col("overall_share")) / (
        col("members") + _PRIOR_MEMBERS
    )
    scored = lookup_join(buyer_counts, cohort_sizes, ["circle"]).withColumn(
        "score", score
    )
    product_scores = materialize(scored.select("circle", "product_code", "score"))
    return ordered_scan(
        product_scores.withColumn("descending", -col("score")),
        by=["circle"],
        order_by=["descending", "product_code"],
        place=sum_before(lit(1)),
    )


def _explode_candidate_ranks(memberships: DataFrame, max_rank: Column) -> DataFrame:
    """Generate one row per membership and rank, paging to spread high-volume buyers across tasks."""
    page = col("page")
    page_starts = sequence(lit(0), max_rank, lit(_PAGE_SIZE))
    pages = memberships.withColumn("page", explode(page_starts))
    ranks = sequence(page, least(page + _PAGE_SIZE - 1, max_rank))
    return pages.repartition("crm", page).select(
        "crm", "circle", explode(ranks).alias("place")
    )


def recommend_products(log: DataFrame, cutoff: date, top_k: int = 5) -> DataFrame:
    """Recommend the ``top_k`` products that each customer had not purchased by ``cutoff``.

    For a customer who has purchased n products, the best new ones are within the first
    n + ``top_k`` entries of each cohort's ranking, so limiting candidates to those is exact.
    """
    is_eligible = all_not_null("crm", "product_code") & (col("order_date") <= cutoff)
    purchases = materialize(
        log.filter(is_eligible & (col("quantity") > 0))
        .groupBy("crm", "product_code")
        .agg(count("*").alias("lines"))
    )
    customers = purchases.groupBy("crm").agg(count("*").alias("products_bought"))
    overall_share = try_divide(count("*"), lit(customers.count())).alias(
        "overall_share"
    )
    shares = purchases.groupBy("product_code").agg(overall_share)
    with_shares = materialize(lookup_join(purchases, shares, ["product_code"]))
    memberships = materialize(_assign_cohorts(with_shares).join(customers, "crm"))

    candidate_ranks = _explode_candidate_ranks(
        memberships, col("products_bought") + top_k - 1
    )
    candidates = (
        lookup_join(
            candidate_ranks,
            _rank_cohort_products(with_shares, memberships),
            ["circle", "place"],
            "inner",
        )
        .groupBy("crm", "product_code")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["crm", "product_code"], "left_anti")
    )
    return _top_n_per_customer(candidates, top_k).select(
        "crm", col("rank").alias("suggestion_rank"), "product_code", "score"
    )
