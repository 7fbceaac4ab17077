"""Find the most frequent customers and products in the stream using a fixed-size sketch.

Uses the mergeable Misra-Gries sketch from Agarwal et al., "Mergeable Summaries" (2012). With k
counters, it never overestimates and underestimates by at most 1/k of the total line count,
regardless of how the lines are batched.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType

from tallymart.operators.keyed import sum_by_key
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.sales_lines import foreach_accepted_batch

DIMENSIONS = ("crm", "product_code")
HEAVY_HITTER_THRESHOLD = 0.01
NUM_COUNTERS = 800

# The counter with a null member holds the exact total line count.
_COUNTER_SCHEMA = build_schema(
    dimension=StringType(), member=StringType(), lines=LongType()
)


def _build_unit_counters(lines: DataFrame) -> DataFrame:
    counters = [
        struct(lit(dimension).alias("dimension"), member.alias("member"))
        for dimension in DIMENSIONS
        for member in (col(dimension), lit(None))
    ]
    return lines.select(inline(array(*counters)), lit(1).alias("lines"))


def _prune_counters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Keep each dimension's total and top-k counters, decrementing the counters by the k-th count.

    The rank limit is applied within each task before the shuffle, so no task sees all members.
    """
    dimension_window = Window.partitionBy("dimension")
    rank = row_number().over(dimension_window.orderBy(desc("lines"), "member"))
    top_counters = counts.withColumn("rank", rank).filter(
        col("rank") <= num_counters + 1
    )
    kth_count = F.max(when(col("rank") == num_counters + 1, col("lines"))).over(
        dimension_window
    )
    decrement = when(isnotnull("member"), kth_count)
    return top_counters.withColumn("lines", col("lines") - zeroifnull(decrement))


def track_heavy_hitters(
    records: DataFrame,
    path: str,
    run: StreamRun,
    threshold: float = HEAVY_HITTER_THRESHOLD,
    num_counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Consume the topic and return every member whose share of lines is at least ``threshold``.

    The result may include false positives up to ``1 / num_counters`` below the threshold.
    """
    if threshold * num_counters <= 1:
        raise ValueError(
            f"{num_counters} counters cannot resolve a share of {threshold}"
        )
    sketch = BatchTable(records.sparkSession, path, _COUNTER_SCHEMA)

    def update_sketch(lines: DataFrame, batch_id: int) -> None:
        counts = sum_by_key(
            _build_unit_counters(lines).union(sketch.read()), ["dimension", "member"]
        )
        sketch.replace(_prune_counters(counts, num_counters), batch_id)

    foreach_accepted_batch(records, run, update_sketch)
    total = F.max("lines").over(Window.partitionBy("dimension"))
    estimates = sketch.read().select(
        "dimension",
        "member",
        col("lines").alias("line_estimate"),
        total.alias("total_lines"),
    )
    is_candidate = col("line_estimate") >= (threshold - 1 / num_counters) * col(
        "total_lines"
    )
    return estimates.filter(isnotnull("member") & is_candidate)
