"""Helpers for processing Arrow batches with NumPy, in blocks that limit per-task memory usage."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**19

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array | list]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so they can import it without installation."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the column dicts it yields to ``schema``."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_texts(
    text_col: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF."""
    add_package_to_worker_path(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return func(texts)

    return arrow_udf(apply, return_type)(text_col)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at ascending offsets into an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any key differs from the previous."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def split_by_size(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of total size up to ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a text array into slices of about ``block_bytes`` bytes."""
    for start, end in split_by_size(_byte_offsets(texts), block_bytes):
        yield texts[start:end]


def blocks(batches: Batches, text_col: str = "text") -> Batches:
    """Split record batches into slices containing about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        for start, end in split_by_size(_byte_offsets(batch[text_col]), BLOCK_BYTES):
            yield batch[start:end]


def group_blocks(batches: Batches, keys: Sequence[str], text_col: str) -> Batches:
    """Split batches like ``blocks``, keeping groups intact. Rows must be sorted by numeric ``keys``.

    This lets many small groups share one vectorised call. The caller must bound the group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        group_starts = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        for start, end in split_by_size(
            _byte_offsets(batch[text_col])[group_starts], BLOCK_BYTES
        ):
            yield batch[group_starts[start] : group_starts[end]]
        pending_group = batch[group_starts[-1] :] if len(group_starts) else None
    if pending_group is not None:
        yield pending_group
