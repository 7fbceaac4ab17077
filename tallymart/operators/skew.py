"""Balance work across tasks when join keys or input files are skewed."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallymart.runtime.session import get_shuffle_partitions

# Hot keys are detected by sampling, which affects only task balance, never the join result.
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 500
# Salt buckets are hash-partitioned, so each task needs many of them for the load to even out.
_PIECES_PER_TASK = 64


def repartition_if_needed(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition to the default parallelism if the input would leave cores idle.

    A topic has few partitions regardless of size, and decoding costs far more than a shuffle.
    Batch input with enough partitions is returned unchanged. Streams are always repartitioned
    because their partition count is not available.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = rows.isStreaming or rows.rdd.getNumPartitions() < parallelism
    return rows.repartition(parallelism, *by) if needs_repartition else rows


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table. For scans, it is based on file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_broadcastable(table: DataFrame) -> bool:
    """Check whether the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


class SkewAwareLookup:
    """Joins a potentially skewed DataFrame to lookup tables with few rows per key.

    Tables within Spark's broadcast threshold are joined directly: there is no shuffle, so skew
    does not matter. For larger tables, one sampling pass detects the hot keys. Their rows are
    salted across tasks, and only the lookup rows for those keys are replicated. All joins on a
    ``SkewAwareLookup`` instance share that pass. The salt is a hash of the row, so a retried task
    sends each row to the same partition. Exact duplicate rows share a salt and are left to
    Spark's adaptive skew join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    @cached_property
    def _salts(self) -> Column | None:
        """Number of salt buckets per key, based on sampled frequency; None if no key is hot."""
        key_hash = xxhash64(*self._keys)
        sample = self._rows.select(key_hash.alias("key")).sample(
            SAMPLE_FRACTION, seed=0
        )
        key_counts = sample.rollup("key").count().orderBy(desc("count"), "key")
        top_counts = dict(key_counts.take(MAX_HOT_KEYS + 1))
        num_buckets = _PIECES_PER_TASK * get_shuffle_partitions(self._rows.sparkSession)
        bucket_size = max(top_counts.pop(None, 0) / num_buckets, 1)
        salt_counts = {
            key: math.ceil(count / bucket_size)
            for key, count in top_counts.items()
            if count > bucket_size
        }
        if not salt_counts:
            return None
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        return when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)

    def join(
        self, table: DataFrame, how: str = "left", rows: DataFrame | None = None
    ) -> DataFrame:
        """Join the original DataFrame, or ``rows`` derived from it, to ``table``.

        Supports inner, left, semi and anti joins.
        """
        rows = self._rows if rows is None else rows
        if rows.select(*self._keys).dtypes != table.select(*self._keys).dtypes:
            raise TypeError(
                f"{self._keys} must have equal types on both sides to be salted alike"
            )
        if _is_broadcastable(table) or self._salts is None:
            return rows.join(table, self._keys, how)
        salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), self._salts))
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a single lookup table using ``SkewAwareLookup``."""
    return SkewAwareLookup(rows, keys).join(table, how)


def join_lookup_tables(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Left join several lookup tables, using each keyword argument's name as the join key.

    Hot keys are always detected on the original ``rows``, so sampling never executes these joins.
    """
    joined = rows
    for join_key, table in tables.items():
        joined = SkewAwareLookup(rows, [join_key]).join(table, rows=joined)
    return joined
