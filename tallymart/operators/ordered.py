"""Running sums and neighbouring values over groups of any size.

A window function sorts a whole group in one task, which fails for a global order or for a
customer who has a third of all lines. ``ordered_scan`` cuts the sort order into slices of even
size instead, evaluates the window inside each slice, and hands the few groups that cross a cut
the summary of their other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from tallymart.operators.once import with_column_no_inline
from tallymart.runtime.session import get_shuffle_partitions

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 16_384
_SLICES_PER_TASK = 4
_SAMPLE_PER_SLICE = 32
_EXACT_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Measure:
    """A window function that can be evaluated in two levels: over rows, then over slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> Measure:
    """The sum of ``value`` over the group's earlier rows; 0 if there is none."""
    return Measure(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda inside, carried: zeroifnull(inside) + zeroifnull(carried),
    )


def group_sum(value: Column) -> Measure:
    """The sum of ``value`` over the whole group."""
    return Measure(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda inside, carried: coalesce(carried, inside),
    )


def previous(value: Column) -> Measure:
    """The last ``value`` that is not null among the group's earlier rows."""
    return Measure(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> Measure:
    """The ``value``, which must never be null, of the group's next row."""
    return Measure(
        value,
        over=lambda column, window: lead(column).over(window),
        summarise=min_by,
        combine=coalesce,
    )


def ordered_scan(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a column per measure, taking each group ``by`` in ascending ``order_by``.

    ``by`` may be empty, and ``order_by`` should tell a group's rows apart. The input is read up
    to four times, mostly for a few columns, so materialize it first if it is costly to compute.
    """
    sort_key = struct(*by, *order_by)
    cuts = _Cuts.sampled(rows.select(sort_key.alias("key")), by)
    grouped = rows.withColumn("_group", _get_group_key(sort_key, by))

    in_slice = Window.partitionBy("_slice", *by).orderBy(*order_by)
    inside = cuts.with_slice(grouped, sort_key).withColumns(
        {name: m.over(m.value, in_slice) for name, m in measures.items()}
    )

    position = struct(*order_by)
    over_slices = Window.partitionBy("_group").orderBy("_slice")
    carried = (
        cuts.with_slice(
            grouped.filter(xxhash64("_group").isin(cuts.group_hashes)), sort_key
        )
        .groupBy("_slice", "_group")
        .agg(
            *[
                m.summarise(m.value, position).alias(f"_{name}")
                for name, m in measures.items()
            ]
        )
        .withColumns(
            {f"_{n}": m.over(col(f"_{n}"), over_slices) for n, m in measures.items()}
        )
    )
    # A group with k cuts spans at most k + 1 slices, so this is at most 2 * MAX_SLICES rows.
    return inside.join(broadcast(carried), ["_slice", "_group"], "left").select(
        *rows.columns,
        *[
            m.combine(col(name), col(f"_{name}")).alias(name)
            for name, m in measures.items()
        ],
    )


def _get_group_key(key: Column, by: Sequence[str]) -> Column:
    """The group of a sort key as one struct, in which nulls compare as equal."""
    return struct(lit(True).alias("_any"), *[key[name].alias(name) for name in by])


@dataclass(frozen=True)
class _Cuts:
    """Fewer than ``MAX_SLICES`` sort keys, ascending and as JSON, and the groups they fall in."""

    key_type: DataType
    keys: list[str]
    group_hashes: set[int]

    @classmethod
    def sampled(cls, keys: DataFrame, by: Sequence[str]) -> "_Cuts":
        """Cuts that make even slices. Any others would give the same result, only more slowly."""
        total = keys.count()
        tasks = get_shuffle_partitions(keys.sparkSession)
        slices = min(max(_SLICES_PER_TASK * tasks, total // ROWS_PER_SLICE), MAX_SLICES)
        sample = keys.sample(
            min(1.0, slices * _SAMPLE_PER_SLICE / max(total, 1)), seed=0
        ).agg(
            sort_array(collect_list("key")).alias("keys"),
            (floor(count("*") / slices) + 1).alias("stride"),
        )
        picked = F.filter("keys", lambda _, index: (index + 1) % col("stride") == 0)
        key_type = keys.schema["key"].dataType
        text = to_json("key", _EXACT_TIMESTAMPS)
        group_hash = xxhash64(
            _get_group_key(from_json(text, key_type, _EXACT_TIMESTAMPS), by)
        )
        cuts = (
            sample.select(explode(picked).alias("key"))
            .select(text, group_hash)
            .take(slices)
        )
        return cls(key_type, [key for key, _ in cuts], {group for _, group in cuts})

    def with_slice(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add ``_slice``, the number of cuts below the row's key.

        This is a binary search with its steps written out, which keeps it in generated code.
        Each step compares with one level of the search tree and settles one bit of the number.
        """
        found = lit(0)
        for bit in reversed(range(len(self.keys).bit_length())):
            level_text = "[" + ",".join(self.keys[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
            level = from_json(
                lit(level_text), ArrayType(self.key_type), _EXACT_TIMESTAMPS
            )
            rows = rows.withColumn("_node", found)
            found = 2 * col("_node") + when(get(level, "_node") < key, 1).otherwise(0)
        return with_column_no_inline(rows, "_slice", found).drop("_node")
