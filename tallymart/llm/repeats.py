"""Group identical windows across a corpus and remove the duplicated ones.

A window is a fixed number of consecutive bytes or words of one text. Its *anchor* is the minimum
hash among its shorter n-grams (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows
have the same anchor at the same offset, and adjacent windows usually share an anchor. A text thus
splits into a few *runs* of windows, each assigned to the *bucket* of its anchor, and each bucket
can be searched independently without missing a duplicate. Only runs whose anchor recurs are
shuffled with their text, as *pieces*.

A run identifies its text by ``doc_id`` and ``text_hash``. It contains ``windows`` windows starting
at unit ``start``, and its anchor is ``lead`` units after ``start``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from tallymart.llm.batches import (
    Batches,
    Columns,
    split_by_size,
    blocks,
    split_at_offsets,
    group_blocks,
    map_batches,
    sizes_to_offsets,
    run_start_mask,
)
from tallymart.llm.units import Units, ngram_hashes
from tallymart.operators.skew import lookup_join
from tallymart.runtime.folders import TemporaryFolder
from tallymart.runtime.scratch import materialize
from tallymart.runtime.session import get_shuffle_partitions

TEXT_KEY = ["doc_id", "text_hash"]
RUN_SCHEMA = "doc_id long, text_hash int, start int, windows int, bucket long, lead int"
MATCH_SCHEMA = "doc_id long, text_hash int, start int, windows int"

_POSITION_BITS = 17
_WINDOWS_PER_BATCH = 2**16
_PIECE_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, anchored on n-grams of ``anchor`` units."""

    units: type[Units]
    length: int
    anchor: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.length <= _WINDOWS_PER_BATCH:
            raise ValueError(f"need 1 <= anchor <= window <= {_WINDOWS_PER_BATCH}")

    def runs(self, block: pa.RecordBatch, units: Units) -> Iterator[Columns]:
        """Yield a block's runs in bounded batches. ``at`` is the index of each run's first unit."""
        keys = {name: block[name].to_numpy() for name in TEXT_KEY}
        for base in range(0, len(units.values) - self.length + 1, _WINDOWS_PER_BATCH):
            values = units.values[base : base + _WINDOWS_PER_BATCH + self.length - 1]
            hashes = ngram_hashes(values, self.anchor)
            anchors = _leftmost_minima(hashes, self.length - self.anchor + 1)
            starts = np.flatnonzero(run_start_mask(anchors))
            ends = np.append(starts[1:], len(anchors))
            anchors = anchors[starts]
            rows = np.searchsorted(units.offsets, base + anchors, "right") - 1
            starts = np.maximum(base + starts, units.offsets[rows])
            ends = np.minimum(base + ends, units.offsets[rows + 1] - self.length + 1)
            runs = {name: key[rows] for name, key in keys.items()} | {
                "at": starts,
                "start": starts - units.offsets[rows],
                "windows": ends - starts,
                "bucket": hashes[anchors].view(np.int64),
                "lead": base + anchors - starts,
            }
            yield select_rows(runs, starts < ends)

    def pieces(
        self, units: Units, unit_starts: np.ndarray, windows: np.ndarray
    ) -> pa.Array:
        """Return the text covered by each run."""
        starts, ends = units.byte_range(
            unit_starts, unit_starts + windows + self.length - 1
        )
        data = memoryview(units.data)
        joined = b"".join(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return split_at_offsets(
            np.frombuffer(joined, np.uint8), sizes_to_offsets(ends - starts)
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of every ``width`` consecutive hashes, by their high bits."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def select_rows(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select rows from NumPy columns by boolean mask or by position."""
    return {name: values[indexer] for name, values in columns.items()}


def numeric_columns(block: pa.RecordBatch) -> Columns:
    """Return a block's integer columns as NumPy arrays, omitting the text."""
    names = [field.name for field in block.schema if pa.types.is_integer(field.type)]
    return {name: block[name].to_numpy() for name in names}


def add_text_key(documents: DataFrame) -> DataFrame:
    """Key each text by id and text hash, to distinguish different texts that share an id."""
    doc_id = col("doc_id").cast("long")
    return documents.select(doc_id, F.hash("text").alias("text_hash"), "text")


def extract_pieces(texts: DataFrame, runs: DataFrame, windows: Windows) -> DataFrame:
    """Add each run's text as ``piece``. A text is shuffled once, however many runs it has."""
    fields = [name for name in runs.columns if name not in TEXT_KEY]
    runs_by_text = runs.groupBy(*TEXT_KEY).agg(
        collect_set(struct(*fields)).alias("runs")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*runs.dtypes, ("piece", "binary")]
    )
    return map_batches(
        texts.join(runs_by_text, TEXT_KEY),
        partial(_extract_piece_batches, windows),
        schema,
    )


def _extract_piece_batches(windows: Windows, batches: Batches) -> Iterator[Columns]:
    for block in blocks(batches):
        units = windows.units(block["text"])
        rows = block["runs"].value_parent_indices().to_numpy()
        runs = numeric_columns(
            pa.RecordBatch.from_struct_array(block["runs"].flatten())
        )
        runs |= {name: block[name].to_numpy()[rows] for name in TEXT_KEY}
        runs["at"] = units.offsets[rows] + runs["start"]
        runs = select_rows(runs, np.argsort(runs["at"]))
        starts, ends = units.byte_range(runs["at"], runs["at"] + windows.length)
        for start, end in split_by_size(
            sizes_to_offsets(ends - starts), _PIECE_BYTES_PER_BATCH
        ):
            chunk = select_rows(runs, slice(start, end))
            yield chunk | {
                "piece": windows.pieces(units, chunk["at"], chunk["windows"])
            }


def search_buckets(
    pieces: DataFrame,
    search: Callable[[pa.RecordBatch], Iterable[Columns]],
    split: Callable[[DataFrame], DataFrame],
    max_bucket: int,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Search all buckets and return the matched window ranges as ``MATCH_SCHEMA`` rows.

    ``pieces`` must include their bucket's ``size``. ``search`` processes blocks of complete
    buckets within a task. Buckets with more than ``max_bucket`` pieces are never sent to a single
    task: ``split`` processes them across the cluster and returns matched ranges (with a null
    ``piece``) and pieces reassigned to smaller buckets. This repeats until every bucket fits.
    """
    pieces = materialize(pieces, scratch)
    within_limit = col("size") <= max_bucket
    searchable_dfs = [pieces.filter(within_limit)]
    match_dfs = []
    oversized = pieces.filter(~within_limit).drop("size")
    has_oversized = not oversized.isEmpty()
    while has_oversized:
        split_df = materialize(split(oversized), scratch)
        match_dfs.append(
            split_df.filter("piece IS NULL").select(*TEXT_KEY, "start", "windows")
        )
        split_df = split_df.filter("piece IS NOT NULL")
        sizes = split_df.groupBy("bucket").agg(count("*").alias("size"))
        oversized_keys = materialize(
            sizes.filter(~within_limit).select("bucket").hint("rebalance"), scratch
        )
        has_oversized = not oversized_keys.isEmpty()
        if has_oversized:
            oversized = lookup_join(split_df, oversized_keys, ["bucket"], "semi")
            split_df = lookup_join(split_df, oversized_keys, ["bucket"], "anti")
        searchable_dfs.append(split_df)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for block in group_blocks(batches, ["bucket"], "piece"):
            yield from search(block)

    columns = pieces.drop("size").columns
    combined = reduce(
        DataFrame.unionByName, [df.select(*columns) for df in searchable_dfs]
    )
    combined = combined.repartition(
        get_shuffle_partitions(pieces.sparkSession), "bucket"
    )
    local_matches = map_batches(
        combined.sortWithinPartitions("bucket"), search_partition, MATCH_SCHEMA
    )
    return reduce(DataFrame.unionByName, match_dfs, local_matches)


def remove_windows(texts: DataFrame, matches: DataFrame, windows: Windows) -> DataFrame:
    """Remove the matched windows from each text.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.
    Spans are merged and sorted, and use zero-based unit offsets with an exclusive ``end``.
    """
    end = col("start") + col("windows") + (windows.length - 1)
    covered = collect_set(struct("start", end.alias("end"))).alias("covered")
    spans_by_text = materialize(matches.groupBy(*TEXT_KEY).agg(covered))
    return map_batches(
        texts.join(spans_by_text, TEXT_KEY, "left"),
        partial(_remove_spans, windows),
        "doc_id long, n_units long, n_removed long,"
        " spans array<struct<start: int, end: int>>, kept binary",
    )


def _remove_spans(windows: Windows, batches: Batches) -> Iterator[Columns]:
    for block in blocks(batches):
        units = windows.units(block["text"])
        rows, starts, ends = _merge_spans(block["covered"])
        span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

        byte_ranges = units.byte_range(
            units.offsets[rows] + starts, units.offsets[rows] + ends
        )
        segment_sizes = np.diff(
            np.column_stack(byte_ranges).ravel(), prepend=0, append=len(units.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        kept_offsets = (
            units.byte_offsets
            - sizes_to_offsets(byte_ranges[1] - byte_ranges[0])[span_offsets]
        )
        yield {
            "doc_id": block["doc_id"],
            "n_units": np.diff(units.offsets),
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": split_at_offsets(units.data[keep_mask], kept_offsets),
        }


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans and return row indices, starts and ends."""
    row_prefix = spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_prefix | bounds.to_numpy()) for bounds in spans.flatten().flatten()
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)
