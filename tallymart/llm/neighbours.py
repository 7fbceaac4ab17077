"""Exact nearest-neighbour search by inner product, using a blocked join of queries and corpus.

Each pair of query and corpus blocks is one task. The task multiplies 8-bit quantised vectors tile
by tile and bounds the quantisation error of every product. Only candidates that could still be in
a query's top k are rescored with the original vectors, so no true neighbour is lost. The results
from all corpus blocks are then combined with a heap merge per query.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymart.llm.batches import (
    Batches,
    Columns,
    add_package_to_worker_path,
    map_batches,
    run_start_mask,
)
from tallymart.runtime.scratch import materialize
from tallymart.runtime.session import get_shuffle_partitions

_QUERIES_PER_TILE = 256
_VECTORS_PER_TILE = 4096
_VALUES_PER_BATCH = 2**20
_MAX_QUANTISED_VALUE = 127
_TASK_KEYS = ["dimensions", "query_block", "corpus_block"]


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20, values_per_block: int = 2**20
) -> DataFrame:
    """Find each query's top ``k`` corpus vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``, which is summed in double precision in component order. Ties are
    broken by the smaller id. Queries with fewer than ``k`` candidates return all of them.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated
    by id, keeping the lexicographically largest vector. Each block holds about
    ``values_per_block`` components, which bounds task memory without affecting the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    add_package_to_worker_path(corpus.sparkSession)
    queries = materialize(_clean_vectors(queries))
    corpus = materialize(_clean_vectors(corpus))
    block_counts = {
        "query_block": _block_count(queries, values_per_block),
        "corpus_block": _block_count(corpus, values_per_block),
    }

    def replicate_and_group(vectors: DataFrame, block_col: str, other_col: str):
        replicated = vectors.withColumns(
            {
                "dimensions": size("embedding"),
                block_col: pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast(
                    "int"
                ),
            }
        ).withColumn(
            other_col, explode(sequence(lit(0), lit(block_counts[other_col] - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(vectors.sparkSession), *_TASK_KEYS
        ).groupBy(*_TASK_KEYS)

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k)

    top_k_by_block = (
        replicate_and_group(queries, "query_block", "corpus_block")
        .cogroup(replicate_and_group(corpus, "corpus_block", "query_block"))
        .applyInArrow(
            search, "query_id long, vec_ids array<long>, scores array<double>"
        )
    )
    return map_batches(
        top_k_by_block.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_top_k, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _block_count(vectors: DataFrame, values_per_block: int) -> int:
    num_values = vectors.agg(F.sum(size("embedding"))).first()[0]
    return math.ceil((num_values or 1) / values_per_block)


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as ``scales`` times 8-bit ``codes``, with L2 error bounds ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        """Quantise vectors to int8 with a per-vector scale."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_VALUE
        codes = np.rint(scaled)
        scales = max_abs / _MAX_QUANTISED_VALUE
        norms = np.linalg.norm(scaled, axis=1) * scales
        # The second term accounts for rounding error in floating-point sums.
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        return cls(ids, vectors, codes.astype(np.int8), scales, norms, errors)

    def products(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return approximate pairwise inner products and their Cauchy-Schwarz error bounds.

        Integer matrix multiplication is slow in NumPy, so the codes are cast to a float type wide
        enough to represent every sum exactly.
        """
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        estimates = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * other.scales
        estimates *= self.scales[:, None]
        norms_and_errors = np.column_stack([self.norms, self.errors])
        return estimates, norms_and_errors @ np.vstack(
            [other.errors, other.norms + other.errors]
        )


def _matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.reshape(len(block), -1).astype(np.float64)


def _build_tiles(
    ids: np.ndarray, vectors: np.ndarray, tile_size: int
) -> list[Quantised]:
    split_indices = range(tile_size, len(ids), tile_size)
    return list(
        map(
            Quantised.of, np.split(ids, split_indices), np.split(vectors, split_indices)
        )
    )


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices of each group. ``order`` must sort by group first."""
    is_start = run_start_mask(groups[order])
    return order[
        np.arange(len(order)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1] < k
    ]


def _search_block(query_block: pa.Table, corpus_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches within one corpus block, by descending score."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(corpus_block):
        ids, vectors = _matrix(corpus_block)
        # Duplicate vectors tie, so only their k smallest ids can rank. Keep one extra in case the
        # query's own id is among them.
        _, group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        eligible = _top_k_per_group(group_ids, np.lexsort([ids, group_ids]), k + 1)
        corpus_tiles = _build_tiles(ids[eligible], vectors[eligible], _VECTORS_PER_TILE)
        query_tiles = _build_tiles(*_matrix(query_block), _QUERIES_PER_TILE)
        results += [
            _search_tiles(query_tile, corpus_tiles, k) for query_tile in query_tiles
        ]
    query_ids, vec_ids, scores = (np.concatenate(column) for column in zip(*results))
    offsets = np.append(
        np.flatnonzero(run_start_mask(query_ids)), len(query_ids)
    ).astype(np.int32)
    return pa.table(
        {
            "query_id": query_ids[offsets[:-1]],
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids),
            "scores": pa.ListArray.from_arrays(offsets, scores),
        }
    )


def _search_tiles(
    queries: Quantised, tiles: list[Quantised], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.empty(0, np.intp)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    # Track each query's k largest lower bounds; the smallest of them is the pruning threshold.
    top_k_bounds = np.full((len(queries.ids), k), -np.inf)
    for tile in tiles:
        estimates, errors = queries.products(tile)
        is_not_self = queries.ids[:, None] != tile.ids
        lower_bounds = np.where(is_not_self, estimates - errors, -np.inf)
        top_k_bounds = np.partition(
            np.hstack([top_k_bounds, lower_bounds]), -k, axis=1
        )[:, -k:]
        row_idx, col_idx = np.nonzero(
            is_not_self & (estimates + errors >= top_k_bounds[:, :1])
        )
        rows = np.append(rows, row_idx)
        ids = np.append(ids, tile.ids[col_idx])
        scores = np.append(
            scores, _exact_inner_products(queries, row_idx, tile, col_idx)
        )
        top_k = _top_k_per_group(rows, np.lexsort([ids, -scores, rows]), k)
        rows = rows[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return queries.ids[rows], ids, scores


def _exact_inner_products(
    queries: Quantised, rows: np.ndarray, tile: Quantised, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    batch_size = math.ceil(_VALUES_PER_BATCH / tile.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = queries.vectors[rows[batch]] * tile.vectors[columns[batch]]
        scores[batch] = terms.cumsum(axis=1)[:, -1]
    return scores


def _merge_top_k(k: int, batches: Batches) -> Iterator[Columns]:
    """Merge each query's sorted per-block results, keeping only a running top ``k``."""

    def iter_block_results() -> Iterator[tuple[int, list[int], list[float]]]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        for query_id, block_results in groupby(iter_block_results(), itemgetter(0)):
            top_k: list[tuple[float, int]] = []
            for _, vec_ids, scores in block_results:
                candidates = [
                    (-score, vec_id) for score, vec_id in zip(scores, vec_ids)
                ]
                top_k = list(islice(heapq.merge(top_k, candidates), k))
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1):
                yield query_id, rank, vec_id, -negated_score

    rows = iter_ranked_rows()
    while output_batch := list(islice(rows, 10_000)):
        yield dict(
            zip(("query_id", "rank", "vec_id", "score"), map(list, zip(*output_batch)))
        )
