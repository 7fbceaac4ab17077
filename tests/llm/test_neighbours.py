"""Test nearest neighbour search against brute force."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallymart.llm.neighbours import Quantised, nearest_neighbours
from tests.llm.corpora import sort_rows, table

RNG = np.random.default_rng(0)
VECTORS = (RNG.normal(size=(300, 16)) * RNG.lognormal(size=(300, 1))).astype(np.float32)
VECTORS[::3] = VECTORS[0]
VECTORS[1::6] = VECTORS[1] + RNG.normal(size=(50, 16)) * 1e-4
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    *([invalid] + [9.0] * 15 for invalid in (None, math.nan, -math.inf)),
]
VALID_VECTORS = {
    **dict(enumerate(VECTORS.tolist())),
    400: [1.0, 2.0],
    401: [-3.0, 0.5],
    410: [5.0],
}
ROWS = [
    *VALID_VECTORS.items(),
    (10, VALID_VECTORS[10]),
    *((500 + 10 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
    (None, VALID_VECTORS[0]),
]


def brute_force_top_k(k):
    for query_id, query in VALID_VECTORS.items():
        candidates = [
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in VALID_VECTORS.items()
            if query_id % 10 == 0 and vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("block_values", [2**20, 200])
def test_neighbours_match_brute_force(spark, block_values):
    vectors_df = table(
        spark, ROWS, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "query_block"], lit("clutter"))
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 20, block_values
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force_top_k(20))


def test_error_bounds_hold_and_are_tight_enough_to_prune():
    vectors = VECTORS.astype(np.float64)
    quantised = Quantised.of(np.arange(len(vectors)), vectors)
    estimates, error_bounds = quantised.products(quantised)
    assert quantised.codes.dtype == np.int8
    assert (np.abs(estimates - vectors @ vectors.T) <= error_bounds).all()
    assert (error_bounds < 0.03 * np.outer(quantised.norms, quantised.norms)).all()
