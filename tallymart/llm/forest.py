"""Random forest classifier trained with Spark MLlib and scored as a native SQL expression."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallymart.operators.once import with_column_no_inline

_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODES_SCHEMA = (
    "array<struct<feature: int, bound: double, below: int, above: int, vote: double>>"
)


class Node(NamedTuple):
    """A tree node. A split holds its child indices; a leaf points to itself and votes 0 or 1."""

    feature: int
    bound: float
    below: int
    above: int
    vote: float


@dataclass(frozen=True)
class Forest:
    """A flat list of all tree nodes, with root indices in ``roots`` and a maximum ``depth``."""

    features: Sequence[str]
    nodes: list[Node]
    roots: list[int]
    depth: int

    def with_votes(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the fraction of trees that predict 1.

        The trees are encoded as one literal and traversed by a fixed-size expression, so the query
        plan does not grow with the forest.
        """
        nodes = from_json(
            lit(json.dumps([node._asdict() for node in self.nodes])), _NODES_SCHEMA
        )

        def select_child(node_index: Column, _: Column) -> Column:
            node = get(nodes, node_index)
            is_below = get(output_col, node["feature"]) <= node["bound"]
            return when(is_below, node["below"]).otherwise(node["above"])

        def add_vote(total: Column, root: Column) -> Column:
            leaf_index = aggregate(
                sequence(lit(1), lit(self.depth)), root, select_child
            )
            return total + get(nodes, leaf_index)["vote"]

        vote_fraction = aggregate(lit(self.roots), lit(0.0), add_vote) / len(self.roots)
        return with_column_no_inline(
            df, output_col, _feature_array(self.features)
        ).withColumn(output_col, vote_fraction)


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_rows: int,
    num_trees: int = 25,
    max_depth: int = 10,
) -> Forest:
    """Train on a sample of up to ``max_rows`` rows. Requires non-null features and a boolean label."""
    feature_values = _feature_array(feature_cols)
    sampled_df = df.orderBy(xxhash64(*df.columns)).limit(max_rows)
    training_df = sampled_df.select(
        array_to_vector(feature_values).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0).fit(
        training_df
    )
    parsed_nodes = iter(_SPLIT_OR_LEAF.findall(model.toDebugString))
    nodes = []
    return Forest(
        feature_cols,
        nodes,
        [_add_subtree(parsed_nodes, nodes) for _ in range(num_trees)],
        max_depth,
    )


def _feature_array(feature_cols: Sequence[str]) -> Column:
    return array(*(col(name).cast("double") for name in feature_cols))


def _add_subtree(
    parsed_nodes: Iterator[tuple[str, str, str]], nodes: list[Node]
) -> int:
    """Append the next subtree from a preorder iterator to ``nodes`` and return its root index."""
    feature, threshold, prediction = next(parsed_nodes)
    if prediction:
        nodes.append(Node(0, 0.0, len(nodes), len(nodes), float(prediction)))
    else:
        left = _add_subtree(parsed_nodes, nodes)
        right = _add_subtree(parsed_nodes, nodes)
        nodes.append(Node(int(feature), float(threshold), left, right, 0.0))
    return len(nodes) - 1
