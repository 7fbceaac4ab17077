"""Basket mining tests against brute force, with and without baskets too wide for pair expansion."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallymart.expected import expected_sql
from tallymart.mining import baskets, centrality, queries
from tests.tables import (
    assert_rows,
    connect_duckdb,
    create_df,
    line,
    logged,
    collect_sorted_rows,
)


def create_transaction_log(spark, contents):
    lines = [
        line(invoice_number=str(basket_id), product_code=code)
        for basket_id, basket in enumerate(contents)
        for code in basket
    ]
    return create_df(spark, "transaction_log", logged(lines + lines[:20]))


@pytest.fixture(params=[3, 100], ids=["many wide", "none wide"])
def contents(request, monkeypatch, no_broadcast):
    """Return random baskets of up to nine products, an isolated product and an isolated pair."""
    monkeypatch.setattr(baskets, "WIDE_BASKET", request.param)
    rng = random.Random(5)
    codes = [f"P{n:02}" for n in range(14)]
    random_baskets = [
        sorted(rng.sample(codes, rng.choice([1, 2, 3, 5, 9]))) for _ in range(40)
    ]
    return [*random_baskets, ["alone"], ["X", "Y"]]


def compute_exact_ranks(contents):
    codes = sorted({code for basket in contents for code in basket})
    incidence = np.array(
        [[code in basket for code in codes] for basket in contents], float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    num_products = len(codes)
    row_sums = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / num_products
    )
    scores = np.linalg.solve(
        np.eye(num_products) - 0.85 * transitions.T,
        np.full(num_products, 0.15 / num_products),
    )
    return dict(
        zip(codes, zip((weights > 0).sum(axis=1), scores, strict=True), strict=True)
    )


def assert_matches_exact_ranks(ranks_df, contents):
    expected = compute_exact_ranks(contents)
    rows = collect_sorted_rows(ranks_df)
    assert sorted(code for code, *_ in rows) == sorted(expected)
    assert sum(score for *_, score in rows) == pytest.approx(1)
    for code, neighbour_count, score in rows:
        assert neighbour_count == expected[code][0]
        assert score == pytest.approx(expected[code][1], rel=0.001)


def test_pair_counts_match_brute_force(spark, contents):
    counts = Counter(pair for basket in contents for pair in combinations(basket, 2))
    pairs_df = baskets.pair_affinity(create_transaction_log(spark, contents))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_rows(pairs_df.select("product_a", "product_b", "pair_baskets"), expected)


def test_frequent_itemsets_match_brute_force(spark, contents):
    counts = Counter(
        itemset
        for basket in contents
        for size in range(2, 10)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), len(itemset), count)
        for itemset, count in counts.items()
        if count >= 4
    ]
    assert max(size for _, size, _ in expected) >= 4
    assert_rows(
        baskets.frequent_itemsets(create_transaction_log(spark, contents), 4), expected
    )


def test_pagerank_matches_exact_solution(spark, contents):
    assert_matches_exact_ranks(
        centrality.copurchase_rank(create_transaction_log(spark, contents)), contents
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_pagerank_matches_exact_solution_on_full_logs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = connect_duckdb(data_dir).sql(expected_sql("basket_members"))
    contents = [
        codes
        for (codes,) in members.aggregate("list(product_code)", "basket").fetchall()
    ]
    assert_matches_exact_ranks(
        queries.product_copurchase_rank(spark, data_dir), contents
    )


def test_co_occurrences_avoid_pair_expansion_for_wide_baskets(spark):
    codes = [f"P{n:04}" for n in range(3_000)]
    members_df = baskets.basket_members(
        create_transaction_log(spark, [codes, codes, codes[:2]])
    )
    pairs_df = baskets.co_occurrences(members_df, min_baskets=3)
    assert_rows(pairs_df.select("product_code", "partner"), [("P0000", "P0001")] * 3)


def test_neighbour_counts_avoid_pair_expansion_for_wide_baskets(spark):
    codes = [f"P{n:05}" for n in range(30_000)]
    contents = [codes[:20_000], codes[10_000:], [codes[0], codes[-1]], codes[1:3]]
    ranks_df = centrality.copurchase_rank(
        create_transaction_log(spark, contents), tolerance=0.5
    )
    expected = [(19_999, 19_998), (20_000, 2), (29_999, 10_000)]
    assert_rows(ranks_df.groupBy("neighbour_count").count(), expected)
