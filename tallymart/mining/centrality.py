"""Product centrality in the co-purchase graph, computed with weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.mining.baskets import (
    BASKET_KEYS,
    basket_members,
    split_by_basket_size,
    split_widest_baskets,
    join_partners,
    join_wide_partners,
)
from tallymart.operators.keyed import sum_by_key
from tallymart.operators.skew import SkewAwareLookup, join_lookup_tables, lookup_join
from tallymart.runtime.scratch import IterationCheckpoint, materialize


class _CopurchaseGraph:
    """A product graph with edges weighted by the number of shared baskets.

    Narrow baskets are aggregated into weighted edges. Wide baskets are not expanded into pairs:
    a product's inflow from one is the basket total minus its own contribution.
    """

    def __init__(self, items: DataFrame):
        narrow, self._wide = split_by_basket_size(items)
        edges = join_partners(narrow).groupBy("product_code", "partner").count()
        self._links = materialize(edges)
        self._links_by_product = SkewAwareLookup(self._links, ["product_code"])
        self._has_wide = not self._wide.isEmpty()
        self._wide_by_product = SkewAwareLookup(self._wide, ["product_code"])
        self._wide_by_basket = SkewAwareLookup(self._wide, BASKET_KEYS)

    def flows(self, contributions: DataFrame) -> DataFrame:
        """Return unaggregated inflows when every product contributes ``offer`` per shared basket."""
        contribution = col("offer")
        inflows = self._links_by_product.join(contributions).select(
            "partner", contribution * col("count")
        )
        if self._has_wide:
            sent = self._wide_by_product.join(contributions)
            basket_totals = sent.groupBy(*BASKET_KEYS).agg(
                F.sum(contribution).alias("offer")
            )
            received = self._wide_by_basket.join(basket_totals).select(
                "product_code", contribution
            )
            inflows = inflows.union(received).union(
                sent.select("product_code", -contribution)
            )
        return inflows.toDF("product_code", "inflow")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct neighbours of each product, omitting isolated products."""
        edges = self._links.drop("count")
        if self._has_wide:
            counts = self._neighbours_with_wide(edges)
        else:
            counts = edges.select("product_code", lit(1).cast("bigint"))
        return sum_by_key(
            counts.toDF("product_code", "neighbour_count"), ["product_code"]
        )

    def _neighbours_with_wide(self, edges: DataFrame) -> DataFrame:
        """Return partial neighbour counts per product, avoiding a full self-join of wide baskets.

        Products in the same set of wide baskets form a group with the same neighbours in those
        baskets, so only each group's representative (``head``) is processed. Its widest basket is
        counted by width. Its other baskets contribute only the sizes of groups absent from the
        widest one. A narrow-basket edge counts only if its target is not already covered.
        """
        groups = materialize(_group_by_basket_set(self._wide))
        group_sizes = groups.groupBy(col("head").alias("partner")).count()
        representatives = lookup_join(
            self._wide, groups.filter("product_code = head"), ["product_code"], "semi"
        )
        representatives = materialize(representatives)
        basket_partners = representatives.withColumnRenamed("product_code", "partner")
        widest, remaining = split_widest_baskets(representatives, 1)

        def exclude_widest_pairs(pairs: DataFrame) -> DataFrame:
            probes = lookup_join(materialize(pairs), widest, ["product_code"])
            return lookup_join(
                probes, basket_partners, [*BASKET_KEYS, "partner"], "left_anti"
            ).select(*pairs.columns)

        group_pairs = (
            join_wide_partners(remaining, representatives)
            .select(*edges.columns)
            .distinct()
        )
        extra_pairs = materialize(exclude_widest_pairs(group_pairs))
        partial_counts = lookup_join(extra_pairs, group_sizes, ["partner"]).select(
            "product_code", "count"
        )
        partial_counts = partial_counts.union(
            widest.select("product_code", col("width") - 1)
        )
        counts_by_group = sum_by_key(partial_counts.toDF("head", "count"), ["head"])
        wide_counts = lookup_join(groups, counts_by_group, ["head"]).select(
            "product_code", "count"
        )

        group_edges = join_lookup_tables(
            edges.toDF("owner", "other"),
            owner=groups.toDF("owner", "product_code"),
            other=groups.toDF("other", "partner"),
        )
        uncounted_edges = lookup_join(
            exclude_widest_pairs(group_edges), extra_pairs, edges.columns, "left_anti"
        )
        return wide_counts.union(uncounted_edges.select("owner", lit(1)))


def _group_by_basket_set(wide: DataFrame) -> DataFrame:
    """Map each ``product_code`` to the minimum code (``head``) with the same set of wide baskets.

    Basket sets are fingerprinted with two sums of 64-bit hashes to avoid collecting them.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), *BASKET_KEYS).cast("decimal(20,0)"))
        for seed in range(2)
    ]
    fingerprints = wide.groupBy("product_code").agg(struct(*hash_sums).alias("baskets"))
    representatives = fingerprints.groupBy("baskets").agg(
        F.min("product_code").alias("head")
    )
    return lookup_join(fingerprints, representatives, ["baskets"]).select(
        "product_code", "head"
    )


def copurchase_rank(
    log: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's weighted PageRank score in the co-purchase graph.

    Ranks are iterated unnormalized, as ``visits = 1 + damping * inflow``, so their total is known
    in advance. Iteration stops once every score's relative error is within ``tolerance``. The
    last iteration's deltas give two bounds on that error: the maximum delta and, because edges
    are symmetric, a bound based on the delta per unit of edge weight.
    """
    items = basket_members(log)
    graph = _CopurchaseGraph(items)
    checkpoint = IterationCheckpoint()
    rank, weight = col("visits"), col("weight")
    state = checkpoint.advance(
        items.groupBy("product_code")
        .agg(F.sum(col("width") - 1).alias("weight"))
        .withColumn("visits", when(weight > 0, 1 / (1 - damping)).otherwise(1.0))
    )
    total_rank = state.agg(F.sum(rank)).first()[0]

    new_rank = 1 + damping * zeroifnull("inflow")
    delta = col("change")
    weighted_bound = (
        F.max(try_divide(delta, weight)) * F.max(weight / rank) / (1 - damping)
    )
    error = 1.0 if total_rank else 0.0
    while error > tolerance:
        contributions = state.select(
            "product_code", try_divide(rank, weight).alias("offer")
        )
        with_inflows = state.unionByName(
            graph.flows(contributions), allowMissingColumns=True
        )
        state = checkpoint.advance(
            sum_by_key(with_inflows, ["product_code"])
            .withColumns({"change": F.abs(new_rank - rank), "visits": new_rank})
            .drop("inflow")
        )
        error = state.agg(least(F.max(delta), weighted_bound)).first()[0]

    return state.join(graph.neighbour_counts(), "product_code", "left").select(
        "product_code",
        zeroifnull("neighbour_count").alias("neighbour_count"),
        (rank / total_rank).alias("score"),
    )
