"""Tests that models outperform simple baselines on held-out sales without leaking post-cutoff data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tallymart.mining import demand, lapse, queries, recommend, segments
from tallymart.sources.files import read_table
from tests.tables import (
    assert_rows,
    connect_duckdb,
    create_df,
    line,
    logged,
    collect_sorted_rows,
)

CUTOFF = date(2024, 10, 31)
HORIZON_END = date(2025, 1, 31)
FIRST_WEEK = date(2024, 12, 30)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request, no_broadcast):
    return request.getfixturevalue(request.param)


def test_forecast_baselines_and_actuals_match_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """SELECT product_code, DATE '2024-12-30' + 7 * ahead,
                  greatest(sum(quantity) FILTER (day BETWEEN -91 AND -1), 0) / 13,
                  coalesce(sum(quantity) FILTER (day - 7 * ahead BETWEEN 0 AND 6), 0)
           FROM (SELECT product_code, quantity, order_date - DATE '2024-12-30' AS day,
                        unnest([0, 1, 2, 3]) AS ahead FROM transaction_log)
           WHERE COLUMNS(*) IS NOT NULL GROUP BY product_code, ahead HAVING min(day) < 0"""
    )
    forecast_df = queries.forecast_product_demand(spark, data_dir)
    assert_rows(forecast_df.drop("forecast_units"), expected.fetchall())
    assert all(
        0 <= units < np.inf
        for (units,) in collect_sorted_rows(forecast_df.select("forecast_units"))
    )


def test_forecast_outperforms_baseline(spark, large_dir):
    forecast_pdf = queries.forecast_product_demand(spark, large_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.25
    )


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_lapse_recency_and_labels_match_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """SELECT crm,
                  DATE '2024-10-31' - max(order_date) FILTER (order_date <= '2024-10-31') AS age,
                  NOT bool_or(order_date BETWEEN '2024-11-01' AND '2025-01-31')
           FROM transaction_log WHERE crm IS NOT NULL GROUP BY crm HAVING age IS NOT NULL"""
    )
    predictions_df = queries.predict_customer_lapse(spark, data_dir)
    assert_rows(predictions_df.drop("lapse_probability"), expected.fetchall())
    assert all(
        0 <= p <= 1
        for (p,) in collect_sorted_rows(predictions_df.select("lapse_probability"))
    )


def test_lapse_model_outperforms_recency_baseline(spark, large_dir):
    customers_pdf = queries.predict_customer_lapse(spark, large_dir).toPandas()
    recency_auc = area_under_curve(customers_pdf.recency_days, customers_pdf.lapsed)
    assert (
        area_under_curve(customers_pdf.lapse_probability, customers_pdf.lapsed)
        > recency_auc
    )
    assert customers_pdf.lapse_probability.mean() == pytest.approx(
        customers_pdf.lapsed.mean(), abs=0.1
    )


def get_purchases_by_customer(data_dir, comparison_op):
    purchases = connect_duckdb(data_dir).sql(
        f"""SELECT crm, list(DISTINCT product_code) FROM transaction_log
            WHERE crm IS NOT NULL AND product_code IS NOT NULL AND quantity > 0
              AND order_date {comparison_op} DATE '2024-10-31' GROUP BY crm"""
    )
    return {crm: set(codes) for crm, codes in purchases.fetchall()}


def get_recommendations_by_customer(spark, data_dir):
    by_customer = defaultdict(list)
    for crm, *recommendation in sorted(
        collect_sorted_rows(queries.recommend_products(spark, data_dir))
    ):
        by_customer[crm].append(recommendation)
    return by_customer


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, data_dir):
    history = get_purchases_by_customer(data_dir, "<=")
    recommended = get_recommendations_by_customer(spark, data_dir)
    assert set(recommended) <= set(history)
    products = set().union(*history.values())
    for crm, purchased in history.items():
        expected_count = min(5, len(products - purchased))
        assert [rank for rank, _, _ in recommended[crm]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({code for _, code, _ in recommended[crm]} & (products - purchased))
            == expected_count
        )
        scores = [score for *_, score in recommended[crm]]
        assert scores == sorted(scores, reverse=True)


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    codes = [f"P{n:04}" for n in range(2_500)]
    lines = [line(crm="all", product_code=code) for code in codes]
    lines += [line(crm="most", product_code=code) for code in codes[:-3]]
    recommended_df = recommend.recommend_products(
        create_df(spark, "transaction_log", logged(lines)), CUTOFF
    )
    assert_rows(
        recommended_df.select("crm", "product_code"),
        [("most", code) for code in codes[-3:]],
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history = get_purchases_by_customer(large_dir, "<=")
    holdout = get_purchases_by_customer(large_dir, ">")
    buyer_counts = Counter(code for purchased in history.values() for code in purchased)
    popularity_ranking = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )
    recommended = get_recommendations_by_customer(spark, large_dir)
    hits = baseline_hits = 0
    for crm in history.keys() & holdout.keys():
        best_sellers = islice(
            (code for code in popularity_ranking if code not in history[crm]), 5
        )
        baseline_hits += len(holdout[crm].intersection(best_sellers))
        hits += len(holdout[crm] & {code for _, code, _ in recommended[crm]})
    assert hits >= 1.5 * baseline_hits


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    customers_pdf = queries.customer_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    log_features = np.log(
        customers_pdf[["order_days", "product_count", "mean_quantity"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), customers_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (scaled_features.values**2).sum()


def test_segment_features_match_reference_sql(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(
        """SELECT crm, count(DISTINCT order_date), count(DISTINCT product_code), avg(quantity)
           FROM transaction_log
           WHERE COLUMNS(['crm', 'order_date', 'product_code']) IS NOT NULL AND quantity > 0
           GROUP BY crm"""
    )
    assert_rows(
        queries.customer_segments(spark, odd_dir).drop("segment"), expected.fetchall()
    )


def test_identical_customers_share_one_segment(spark):
    log_df = create_df(
        spark, "transaction_log", logged([line(crm="C1"), line(crm="C2")])
    )
    assert_rows(segments.customer_segments(log_df).select("segment"), [(0,), (0,)])


@pytest.mark.parametrize(
    ("model", "last_known_day"),
    [
        (
            lambda log_df: demand.forecast_demand(log_df, FIRST_WEEK),
            FIRST_WEEK - timedelta(days=1),
        ),
        (lambda log_df: lapse.predict_lapse(log_df, CUTOFF, HORIZON_END), CUTOFF),
        (lambda log_df: recommend.recommend_products(log_df, CUTOFF), CUTOFF),
    ],
    ids=["forecast", "lapse", "suggestions"],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_dir, model, last_known_day
):
    log_df = read_table(spark, small_dir, "transaction_log")
    label_columns = ("actual_units", "lapsed")
    expected_df = model(log_df.where(log_df.order_date <= last_known_day)).drop(
        *label_columns
    )
    assert_rows(model(log_df).drop(*label_columns), collect_sorted_rows(expected_df))
