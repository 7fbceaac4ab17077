"""Market basket analysis of products that are invoiced together.

Baskets are stored as one row per product, never as arrays. Self-joining a narrow basket yields a
bounded number of rows per item, but the cost is quadratic in the width for very wide baskets.
Each product's widest baskets are therefore excluded from the self-join and only probed for
candidate pairs found in its other baskets. No frequent pair is lost: see ``co_occurrences``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tallymart.functions.nulls import all_not_null
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.skew import SkewAwareLookup, join_lookup_tables, lookup_join
from tallymart.runtime.scratch import IterationCheckpoint, materialize
from tallymart.runtime.session import get_shuffle_partitions

BASKET_KEYS = ("invoice_number", "crm", "order_date")

# Baskets with more distinct products than this are wide. Affects performance only, not results.
WIDE_BASKET = 128


def basket_members(log: DataFrame) -> DataFrame:
    """Return one row per basket and purchased product, with the basket size as ``width``."""
    purchases = with_invoice_numbers(log).filter(
        all_not_null(*BASKET_KEYS, "product_code") & (col("quantity") > 0)
    )
    items = purchases.select(*BASKET_KEYS, "product_code").distinct()
    widths = items.groupBy(*BASKET_KEYS).agg(count("*").alias("width"))
    return materialize(SkewAwareLookup(purchases, BASKET_KEYS).join(widths, rows=items))


def split_by_basket_size(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split items into those in narrow baskets and those in wide baskets."""
    is_wide = col("width") > WIDE_BASKET
    return items.filter(~is_wide), items.filter(is_wide)


def _as_partners(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return items.select(*keys, col("product_code").alias("partner"))


def join_partners(narrow: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Self-join narrow baskets to pair each product with every other one as its ``partner``."""
    keys = [*scope, *BASKET_KEYS]
    return narrow.join(_as_partners(narrow, keys), keys).filter(
        "product_code != partner"
    )


def join_wide_partners(
    rows: DataFrame, wide: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Pair products as in ``join_partners``, for the wide-basket ``rows`` not deferred to probing.

    This join has a high fan-out that Spark cannot infer from the input size, so each basket's
    rows are salted into blocks and distributed across all shuffle partitions.
    """
    keys = [*scope, *BASKET_KEYS]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / WIDE_BASKET).alias("blocks")
    )

    def repartition_by_block(df: DataFrame, block: Column) -> DataFrame:
        salted = (
            lookup_join(df, block_counts, keys, "inner")
            .withColumn("block", block)
            .drop("blocks")
        )
        return salted.repartition(num_partitions, *keys, "block")

    hashed_block = pmod(F.hash("product_code"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    pairs = repartition_by_block(rows, hashed_block).join(
        repartition_by_block(_as_partners(wide, keys), all_blocks), [*keys, "block"]
    )
    return pairs.filter("product_code != partner").drop("block")


def split_widest_baskets(
    wide: DataFrame, n: int, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of each product's ``n`` widest baskets and the remainder."""
    product_keys = [*scope, "product_code"]
    width_window = Window.partitionBy(*product_keys).orderBy(
        desc("width"), *BASKET_KEYS
    )
    ranked = wide.withColumn("rank", row_number().over(width_window))
    widest = materialize(ranked.filter(col("rank") <= n).drop("rank"))
    return widest, materialize(
        wide.join(widest, [*product_keys, *BASKET_KEYS], "left_anti")
    )


def co_occurrences(
    items: DataFrame, min_baskets: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per basket for each frequent pair (``product_code`` < ``partner``).

    A frequent pair occurs in at least ``min_baskets`` baskets. Infrequent pairs may also appear,
    possibly with rows missing. Up to ``min_baskets - 1`` wide baskets per product are deferred.
    These alone cannot make a pair frequent, so every frequent pair also occurs in one of the
    product's other baskets, and the deferred baskets are probed only for those candidates.
    """
    is_ordered = col("product_code") < col("partner")
    narrow, wide = split_by_basket_size(items)
    pairs = join_partners(narrow, scope).filter(is_ordered)
    if wide.isEmpty():
        return pairs

    product_keys = [*scope, "product_code"]
    deferred, remaining = split_widest_baskets(wide, min_baskets - 1, scope)
    pairs = pairs.unionByName(
        join_wide_partners(remaining, wide, scope).filter(is_ordered)
    )
    candidates = materialize(pairs.select(*product_keys, "partner").distinct())
    wide_partners = wide.withColumnRenamed("product_code", "partner")
    probes = lookup_join(candidates, deferred, product_keys, "inner")
    return pairs.unionByName(
        lookup_join(
            probes, wide_partners, [*scope, *BASKET_KEYS, "partner"], "left_semi"
        )
    )


def pair_affinity(log: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    items = basket_members(log)
    total_baskets = items.select(*BASKET_KEYS).distinct().count()
    supports = items.groupBy("product_code").count().filter(col("count") >= min_baskets)
    supports = materialize(supports)
    checkpoint = IterationCheckpoint()
    frequent_items = checkpoint.advance(
        lookup_join(items, supports, ["product_code"], "left_semi")
    )
    pairs = (
        co_occurrences(frequent_items, min_baskets)
        .groupBy(
            col("product_code").alias("product_a"), col("partner").alias("product_b")
        )
        .agg(count("*").alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )
    pairs = join_lookup_tables(
        checkpoint.advance(pairs),
        product_a=supports.toDF("product_a", "baskets_a"),
        product_b=supports.toDF("product_b", "baskets_b"),
    )
    support_ab = col("pair_baskets").cast("double")
    support_a = col("baskets_a").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        (support_ab / support_a).alias("confidence"),
        (support_ab * total_baskets / (support_a * col("baskets_b"))).alias("lift"),
    )


def frequent_itemsets(log: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_baskets`` baskets.

    Itemsets grow by one product per iteration. Two frequent itemsets that share a prefix
    (``stem``) and differ in their last product form a candidate, so each iteration searches for
    pairs in the baskets containing that prefix. Only rows of frequent itemsets carry forward.
    """
    items = basket_members(log)
    is_frequent = col("count") >= min_baskets
    frequent_products = items.groupBy("product_code").count().filter(is_frequent)
    items = lookup_join(items, frequent_products, ["product_code"], "left_semi")
    items = items.withColumn("stem", array().cast("array<string>"))
    itemset_keys = ["stem", "product_code"]
    levels = []
    checkpoint = IterationCheckpoint()
    while True:
        candidates = co_occurrences(
            checkpoint.advance(items), min_baskets, ["stem"]
        ).select(
            array_append("stem", col("product_code")).alias("stem"),
            col("partner").alias("product_code"),
            *BASKET_KEYS,
            "width",
        )
        candidates = checkpoint.advance(candidates)
        frequent = materialize(
            candidates.groupBy(*itemset_keys).count().filter(is_frequent)
        )
        levels.append(frequent)
        if frequent.groupBy("stem").count().filter(col("count") > 1).isEmpty():
            break
        items = lookup_join(candidates, frequent, itemset_keys, "left_semi")
    checkpoint.close()
    products = array_append("stem", col("product_code"))
    return reduce(DataFrame.union, levels).select(
        products.alias("products"),
        size(products).alias("set_size"),
        col("count").alias("basket_count"),
    )
