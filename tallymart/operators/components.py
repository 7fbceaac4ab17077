"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and the number of iterations is polylogarithmic even for long chains.
Edges are stored as (``node``, ``parent``), where the parent has the smaller ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import IterationCheckpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(checkpoint.advance(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has degree 1."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("has_parent")
    )
    return degrees.filter("has_parent AND edges > 1").isEmpty()
