"""Finding benchmark items inside documents by SimHash, in built-in expressions only.

1. Every item is fingerprinted by the SimHash of its windows: long ones, which fit its shortest
   matching part, and short ones of a single shingle, of which every match has one intact.
   Documents are fingerprinted by windows of the same sizes, at every word.
2. Fingerprints are cut into blocks (multi-index hashing: Norouzi, Punjani and Fleet, 2012). Two
   that lie within the Hamming radius differ in at most one bit of some block, and the index lists
   each block with every such flip, so an equi-join finds them all, in one row for each block.
3. A hit lays the whole item over the document. Frequent words bring unrelated windows close, so
   most hits are false; they go at once if the stretch has none of the item's *telltale* words.
4. The exact weighted share of the item's shingles decides, in every stretch around the hit.

The index is broadcast, so the corpus is only scanned: nothing but the remaining hits is shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lag,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tallymart.operators.once import with_column_no_inline
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize, create_temporary_folder

# Odd, so that no bit is ever tied. Each size in use costs a lookup at every position.
WINDOW_SIZES = (3, 5, 9, 13, 19, 27, 39)
_SHINGLE_WORDS = 5
_WEIGHT_UNITS = 1000
# An item that needs more has all its hits verified, so this never changes the result.
MOST_TELLTALES = 32


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 9,
    max_index_rows: int = 1_000_000,
) -> DataFrame:
    """``doc_id``, ``item_id``, best ``similarity`` and its ``start`` word, for each item found.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits in any case.
    Similarity is the weight of the item's five-word shingles within a stretch of the item's
    length, over the weight of them all. A shingle weighs its inverse frequency among the items,
    so a template that many items share counts for little.

    Every stretch that reaches the ``threshold`` is found, however it was edited, because it holds
    an intact shingle. A place is also examined if a long window there lies within ``radius`` bits,
    or a third of that for an item whose shortest matching part spares fewer than five words.
    An index of over ``max_index_rows`` rows is used in parts, each with its own scan.

    Null texts, items under five words and documents without an id match nothing. Repeated rows
    count once, and rows that share an id are reported together.
    """
    if not (0 < threshold <= 1 and 0 <= radius < 32):
        raise ValueError("need a threshold in (0, 1] and a radius from 0 to 31")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", _word_hashes().alias("words")
    )
    with create_temporary_folder(documents.sparkSession) as scratch:
        items = materialize(_prepare_benchmark_items(benchmark), scratch)
        weighted = materialize(_weighted_shingles(items), scratch)
        items = materialize(
            _add_window_params(items, weighted, threshold, radius), scratch
        )
        sizes = sorted({_SHINGLE_WORDS, *items.agg(collect_set("size")).first()[0]})

        index = materialize(_build_index(items, sizes, radius), scratch)
        parts = max(math.ceil(index.count() / max_index_rows), 1)
        part = pmod(xxhash64("item", "offset"), lit(parts))
        probes = _build_probes(texts, sizes, radius)
        telltales = _select_prefilter_words(weighted, threshold)
        hits = [
            materialize(
                _find_candidate_passages(probes, index.filter(part == each), telltales),
                scratch,
            )
            for each in range(parts)
        ]
        return materialize(
            _verify_candidates(reduce(DataFrame.union, hits), weighted, threshold)
        )


def summarize_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``contaminated``, ``n_items`` and the best ``similarity`` or 0."""
    best = F.max("similarity").alias("best")
    found = matches.groupBy("doc_id").agg(F.count("*").alias("n"), best)
    flagged = documents.select("doc_id").join(found, "doc_id", "left")
    return flagged.select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose id is in none of the ``benchmark_matches``."""
    return documents.join(matches.select("doc_id"), "doc_id", "anti")


def _word_hashes() -> Column:
    """The hashes of a text's words. Upper case also unites spellings such as ß and SS."""
    words = regexp_extract_all(upper("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _word_shingles(words: str) -> Column:
    """The words of each shingle, in order and with repeats."""
    starts = sequence(lit(1), greatest(F.size(words) - _SHINGLE_WORDS + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, _SHINGLE_WORDS))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The distinct items that have a shingle."""
    items = with_column_no_inline(
        benchmark.select("item_id", "text"), "words", _word_hashes()
    )
    items = (
        items.filter(F.size("words") >= _SHINGLE_WORDS)
        .select("item_id", "words")
        .distinct()
    )
    return items.withColumns(
        {"item": xxhash64("item_id", "words"), "length": F.size("words")}
    )


def _add_window_params(
    items: DataFrame, weighted: DataFrame, threshold: float, radius: int
) -> DataFrame:
    """Add the ``size`` and ``radius`` of each item's long windows, which fit its ``least_part``.

    That is the number of words in the shortest run of shingles whose weight reaches the threshold.
    A shingle repeated within a run counts each time, which can only shorten the windows.
    """
    of_item = Window.partitionBy("item")
    needed = ceil(F.sum("weight").over(of_item) * threshold - 1e-9).alias("needed")
    grams = items.select(
        "item", posexplode(_word_shingles("words")).alias("place", "gram")
    )
    placed = grams.join(
        weighted.select("item", "gram", "weight", needed), ["item", "gram"]
    )
    summed = placed.withColumn("level", F.sum("weight").over(of_item.orderBy("place")))

    # A run ends at the first shingle whose running weight has reached the run's goal.
    goal = greatest(col("level") - col("weight") + col("needed"), "level")
    opening = struct(goal.alias("level"), lit(True).alias("opens"))
    closing = struct("level", lit(False).alias("opens"))
    marks = summed.select("item", "place", inline(array(opening, closing)))
    downwards = of_item.orderBy(desc("level"))
    end = F.min(when(~col("opens"), col("place"))).over(downwards)
    runs = marks.withColumn("run", end - col("place") + _SHINGLE_WORDS).filter("opens")
    least = runs.groupBy("item").agg(F.min("run").alias("least_part"))

    fitting = F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= col("least_part"))
    has_room = col("length") - col("least_part") >= _SHINGLE_WORDS
    return items.join(least, "item").withColumns(
        {
            "size": array_max(fitting),
            "radius": when(has_room, radius).otherwise(radius // 3),
        }
    )


def add_window_fingerprints(starts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add a row for each of the odd ``sizes``, with the SimHash of ``words`` from ``start`` on.

    The new columns are ``size_class``, the position in ``sizes``, and ``fingerprint``. All 64
    bits are counted at once: plane i holds bit i of the 64 counts, and two words at a time go
    through a full adder into the planes. Each window continues the count of the one before.
    """

    def word(position: int) -> Column:
        return coalesce(get("words", col("start") + position), lit(0))

    kept = starts.columns
    rows = starts.withColumn("plane_0", word(0))
    planes = [col("plane_0")]
    for size in range(3, max(sizes) + 1, 2):
        a, b = word(size - 2), word(size - 1)
        sums = [planes[0].bitwiseXOR(a.bitwiseXOR(b))]
        carry = a.bitwiseAND(b).bitwiseOR(planes[0].bitwiseAND(a.bitwiseXOR(b)))
        for plane in planes[1:]:
            sums.append(plane.bitwiseXOR(carry))
            carry = plane.bitwiseAND(carry)
        named = {
            f"plane_{i}": sum_
            for i, sum_ in zip(range(size.bit_length()), [*sums, carry])
        }
        rows = rows.withColumns(named)
        planes = list(map(col, named))
        if size in sizes:
            rows = rows.withColumn(
                f"of_{size}", _bits_with_min_count(planes, (size + 1) // 2)
            )
    fingerprints = posexplode(array(*(f"of_{size}" for size in sizes)))
    return rows.select(*kept, fingerprints.alias("size_class", "fingerprint"))


def _bits_with_min_count(planes: list[Column], count: int) -> Column:
    """The bits whose count in the planes reaches ``count``."""
    reached = lit(-1).cast("long")
    for i, plane in enumerate(planes):
        reached = (
            plane.bitwiseAND(reached) if count >> i & 1 else plane.bitwiseOR(reached)
        )
    return reached


def _block_layout(radius: int) -> tuple[int, int]:
    """How many blocks leave one with at most one differing bit, and the bits of the widest."""
    blocks = max(radius // 2 + 1, 2)
    return blocks, math.ceil(64 / blocks)


def probe_keys(windows: DataFrame, radius: int) -> DataFrame:
    """A row for each block of the fingerprint, with a ``key`` of size class, block and bits."""
    blocks, widest = _block_layout(radius)
    bounds = pairwise(64 * block // blocks for block in range(blocks + 1))
    layout = [
        expr(
            f"struct({block} AS block, {first} AS shift, {2 ** (end - first) - 1}L AS mask)"
        )
        for block, (first, end) in enumerate(bounds)
    ]
    table = (col("size_class") * blocks + col("block")).cast("long")
    bits = expr("shiftrightunsigned(fingerprint, shift) & mask")
    key = shiftleft(table, widest).bitwiseOR(bits)
    by_block = windows.select("*", inline(array(*layout)))
    return by_block.select(*windows.columns, key.alias("key"))


def index_keys(windows: DataFrame, radius: int) -> DataFrame:
    """The ``probe_keys``, each as it is and with every single bit flipped."""
    flips = [
        lit(2**bit // 2).cast("long") for bit in range(_block_layout(radius)[1] + 1)
    ]
    keyed = probe_keys(windows, radius).withColumn("flip", explode(array(*flips)))
    return keyed.select(
        *windows.columns, col("key").bitwiseXOR(col("flip")).alias("key")
    )


def _build_index(items: DataFrame, sizes: Sequence[int], radius: int) -> DataFrame:
    """Every window of every item, in the item's own size and in a shingle's, under its keys."""
    offsets = sequence(lit(0), col("length") - _SHINGLE_WORDS)
    windows = add_window_fingerprints(
        items.withColumn("start", explode(offsets)), sizes
    )
    size = lit(list(sizes))[col("size_class")]
    windows = windows.filter(col("start") + size <= col("length")).drop("words")
    own = windows.filter(size == col("size"))
    # Fewer differing bits than there are blocks leave one block as it is, so no flip is needed.
    is_narrow = col("radius") < _block_layout(radius)[0]
    near = index_keys(own.filter(~is_narrow), radius).union(
        probe_keys(own.filter(is_narrow), radius)
    )
    # An intact shingle agrees in every block, so one of its keys is enough.
    short = probe_keys(
        windows.filter(size == _SHINGLE_WORDS).withColumn("radius", lit(0)), radius
    )
    intact = short.groupBy(*windows.columns).agg(F.max("key").alias("key"))
    return near.unionByName(intact).select(
        "key",
        "size_class",
        col("fingerprint").alias("item_fingerprint"),
        "item",
        "length",
        "radius",
        col("start").alias("offset"),
    )


def _build_probes(texts: DataFrame, sizes: Sequence[int], radius: int) -> DataFrame:
    last = greatest(F.size("words") - min(sizes), lit(0))
    starts = texts.withColumn("start", explode(sequence(lit(0), last)))
    return probe_keys(add_window_fingerprints(starts, sizes), radius)


def _weighted_shingles(items: DataFrame) -> DataFrame:
    """Each item's distinct shingles, with their words as ``gram`` and their ``weight``."""
    gram = explode(_word_shingles("words")).alias("gram")
    grams = items.select("item", "item_id", "length", gram).distinct()
    shingles = grams.withColumn("shingle", xxhash64("gram"))
    # Whole numbers add up alike in any order.
    weight = ceil(log1p(items.count() / F.count("*")) * _WEIGHT_UNITS).alias("weight")
    return lookup_join(
        shingles, shingles.groupBy("shingle").agg(weight), ["shingle"], "inner"
    )


def _select_prefilter_words(weighted: DataFrame, threshold: float) -> DataFrame:
    """For each item, a few rare words of which every stretch that reaches the threshold has one.

    A stretch lacks every shingle whose rarest word it lacks. Shingles are taken by the rarity of
    that word until they weigh more than a match may lack.
    """
    words = weighted.select("item", "shingle", "weight", explode("gram").alias("word"))
    counted = lookup_join(words, words.groupBy("word").count(), ["word"], "inner")
    rarest = F.min(struct("count", "word")).alias("rarest")
    shingles = counted.groupBy("item", "shingle", "weight").agg(rarest)

    of_item = Window.partitionBy("item")
    not_taken = F.sum("weight").over(of_item.orderBy(desc("rarest")))
    reachable = shingles.withColumn(
        "reachable", not_taken / F.sum("weight").over(of_item)
    )
    taken = reachable.filter(col("reachable") >= threshold).groupBy("item")
    telltales = taken.agg(collect_set("rarest.word").alias("telltales"))
    return telltales.filter(F.size("telltales") <= MOST_TELLTALES)


def _group_index_by_key(index: DataFrame) -> DataFrame:
    """One row per ``key``, with its distinct fingerprints as ``bucket`` and their widest radius."""
    bucket = collect_set("item_fingerprint").alias("bucket")
    return index.groupBy("key").agg(bucket, F.max("radius").alias("reach"))


def _join_within_radius(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Each probe with the item windows that share its key and have it within their radius.

    Nearly all that share a key are too far. A probe therefore fetches one row of bare
    fingerprints, and only for the near ones the windows that they stand for.
    """
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    met = probes.join(broadcast(_group_index_by_key(index)), "key")
    near = met.withColumn("item_fingerprint", explode("bucket")).filter(
        distance <= col("reach")
    )
    windows = broadcast(index.drop("key").distinct())
    return near.join(windows, ["size_class", "item_fingerprint"]).filter(
        distance <= col("radius")
    )


def _find_candidate_passages(
    probes: DataFrame, index: DataFrame, telltales: DataFrame
) -> DataFrame:
    """The distinct places that near fingerprints lay an item over, and that may match it.

    Moved, added or dropped words shift the best stretch, so each place comes as a ``passage``,
    from the document's word ``first`` on, that has the item's length to spare on either side.
    """
    start = greatest(col("start") - col("offset"), lit(0))
    near = _join_within_radius(probes, index).withColumn(
        "stretch", F.slice("words", start + 1, col("length"))
    )
    # A row per word, or one null, for each item: ``arrays_overlap`` would build a set per hit.
    of_index = index.select("item").distinct().join(telltales, "item", "left")
    rare = of_index.select(
        col("item").alias("owner"), explode_outer("telltales").alias("word")
    )
    may_match = col("word").isNull() | array_contains("stretch", col("word"))
    hopeful = near.join(
        broadcast(rare), (col("item") == col("owner")) & may_match, "semi"
    )
    first = greatest(start - col("length"), lit(0))
    passage = F.slice("words", first + 1, 3 * col("length")).alias("passage")
    return hopeful.select("doc_id", "item", first.alias("first"), passage).distinct()


def _verify_candidates(
    hits: DataFrame, weighted: DataFrame, threshold: float
) -> DataFrame:
    """The earliest best stretch of each document and item, where it reaches the threshold.

    As a stretch slides over a passage, a shingle adds its weight on entering and takes it away on
    leaving. A repeated one enters only once its previous occurrence has left.
    """
    total = F.sum("weight").over(Window.partitionBy("item")).alias("total")
    weights = weighted.select("item", "shingle", "item_id", "length", "weight", total)
    last = greatest(F.size("passage") - _SHINGLE_WORDS, lit(0))
    hits = hits.withColumn("hit", xxhash64("item", "first", "passage"))
    shingles = hits.withColumn("offset", explode(sequence(lit(0), last))).select(
        "doc_id",
        "item",
        "hit",
        (col("first") + col("offset")).alias("place"),
        xxhash64(F.slice("passage", col("offset") + 1, _SHINGLE_WORDS)).alias(
            "shingle"
        ),
    )
    shared = lookup_join(shingles, weights, ["item", "shingle"], "inner")

    of_hit = Window.partitionBy("doc_id", "hit")
    previous = lag("place").over(of_hit.orderBy("shingle", "place"))
    is_repeat = lag("shingle").over(of_hit.orderBy("shingle", "place")) == col(
        "shingle"
    )
    in_reach = col("place") + _SHINGLE_WORDS - col("length")
    enters = greatest(in_reach, when(is_repeat, previous + 1).otherwise(0))
    entering = struct(col("enters").alias("start"), col("weight").alias("change"))
    leaving = struct(
        (col("place") + 1).alias("start"), (-col("weight")).alias("change")
    )
    changes = shared.withColumn("enters", enters).select(
        "*", inline(array(entering, leaving))
    )
    similarity = F.sum("change").over(of_hit.orderBy("start")) / col("total")
    stretches = changes.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )

    stretch = struct("similarity", (-col("start")).alias("early"))
    best = stretches.groupBy("doc_id", "item_id").agg(F.max(stretch).alias("best"))
    return best.select(
        "doc_id", "item_id", "best.similarity", (-col("best.early")).alias("start")
    )
