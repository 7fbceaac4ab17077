"""Tests for skew-resistant operators against simple reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tallymart.operators.as_of import as_of_join
from tallymart.operators.components import connected_components
from tallymart.operators.keyed import latest_by_key
from tallymart.operators.ordered import (
    next_value,
    group_sum,
    ordered_scan,
    previous,
    sum_before,
)
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize
from tests.tables import assert_rows, collect_sorted_rows

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about 50% of rows on one hot key, 10% null keys and mostly null values."""
    rng = random.Random(2)

    def generate_key():
        return rng.choices(["hot", None, f"k{rng.randrange(900)}"], [5, 1, 4])[0]

    def generate_value():
        return rng.randrange(-9, 9) if rng.random() < 0.01 else None

    rows = [
        (generate_key(), position, generate_value())
        for position in rng.sample(range(10**9), NUM_ROWS)
    ]
    return materialize(
        spark.createDataFrame(rows, "key string, position bigint, value int")
    )


@pytest.fixture
def largest_task_share(set_conf, no_broadcast):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def get_max_partition_share(df):
        rows = collect_sorted_rows(df.withColumn("task", spark_partition_id()))
        partition_sizes = Counter(partition_id for *_, partition_id in rows)
        return max(partition_sizes.values()) / partition_sizes.total()

    return get_max_partition_share


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "global"])
def test_ordered_scan_matches_window_functions(skewed, by):
    value = col("value")
    position = col("position")
    window = Window.partitionBy(*by).orderBy(position)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("before"),
        F.sum(value).over(Window.partitionBy(*by)).alias("total"),
        last(value, ignorenulls=True).over(preceding_window).alias("last"),
        lead(position).over(window).alias("next"),
    )
    result_df = ordered_scan(
        skewed,
        by,
        ["position"],
        before=sum_before(value),
        total=group_sum(value),
        last=previous(value),
        next=next_value(position),
    )
    assert_rows(result_df, collect_sorted_rows(expected_df))


def test_ordered_scan_spreads_hot_key_across_partitions(skewed, largest_task_share):
    result_df = ordered_scan(skewed, ["key"], ["position"], before=sum_before(lit(1)))
    assert largest_task_share(result_df) < 0.3


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, skewed, how):
    entries = [("hot", 1), ("hot", 2), ("k7", 3), ("absent", 4), (None, 5)]
    lookup_df = spark.createDataFrame(entries, "key string, entry int")
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        collect_sorted_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    ids_df = spark.range(3)
    with pytest.raises(TypeError, match="equal types"):
        lookup_join(ids_df, ids_df.select(col("id").cast("int")), ["id"])


def test_lookup_join_spreads_hot_key_across_partitions(skewed, largest_task_share):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.45
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 0.2


def test_aqe_skew_join_spreads_duplicate_rows_across_partitions(
    spark, set_conf, largest_task_share
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    duplicates_df = spark.range(400_000, numPartitions=8).select(
        least("id", lit(20)).alias("key")
    )
    assert (
        largest_task_share(
            lookup_join(duplicates_df, spark.range(30).toDF("key"), ["key"])
        )
        < 0.3
    )


def test_latest_by_key_keeps_entire_row_and_breaks_ties(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, "y"),
        ("b", 1, "x"),
        (None, None, "z"),
    ]
    updates_df = spark.createDataFrame(rows, "key string, position int, value string")
    latest_df = latest_by_key(updates_df, ["key"], ["position"], writes=count("*"))
    assert_rows(latest_df, [("a", 2, None, 2), ("b", 1, "y", 2), (None, None, "z", 1)])


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    entries = [
        ("a", 10, 1, "first"),
        ("a", 10, 2, "tie"),
        ("a", 20, 0, "next"),
        (None, 1, 3, "x"),
    ]
    history_df = spark.createDataFrame(
        entries, "key string, at int, seq int, label string"
    )
    events = [
        ("a", 9),
        ("a", 10),
        ("a", 10),
        ("a", 99),
        ("a", None),
        ("b", 15),
        (None, 15),
    ]
    events_df = spark.createDataFrame(events, "key string, at int")
    joined_df = as_of_join(events_df, history_df, ["key"], "at", "seq").drop("seq")
    expected_labels = [None, "tie", "tie", "next", None, None, None]
    assert_rows(
        joined_df,
        [(*row, label) for row, label in zip(events, expected_labels, strict=True)],
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(1_000, 1_300), 300)
    components = [list(range(300)), shuffled_nodes, [2_000, 2_001, 2_002, 2_000]]
    edges = [
        edge for nodes in components for edge in zip(nodes, nodes[1:], strict=False)
    ]
    edges += [(3_500, leaf) for leaf in range(3_000, 3_500)] + [(9_000, 9_000)]
    components.append(range(3_000, 3_501))
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
