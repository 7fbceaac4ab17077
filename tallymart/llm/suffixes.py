"""Remove long duplicated byte strings using a depth-limited suffix sort.

Two suffixes share their first ``threshold`` bytes if and only if a sort to that depth leaves them
in the same group, so no full suffix array is needed. The sort is a most-significant-digit radix
sort. Its leading digit is the suffix's anchor (see ``repeats``), which Spark uses as the partition
key; the remaining digits are eight bytes each and are sorted within tasks. A suffix is pruned as
soon as its group is a singleton, which for most happens before any text is shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallymart.llm.batches import (
    Batches,
    Columns,
    blocks,
    flatten_to_bytes,
    map_batches,
    run_start_mask,
    concat_ranges,
)
from tallymart.llm.repeats import (
    RUN_SCHEMA,
    TEXT_KEY,
    Windows,
    select_rows,
    extract_pieces,
    add_text_key,
    numeric_columns,
    remove_windows,
    search_buckets,
)
from tallymart.llm.units import Bytes, eight_byte_digits
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize, create_temporary_folder


def remove_repeated_bytes(
    documents: DataFrame, threshold: int = 200, max_bucket: int = 4000
) -> DataFrame:
    """Remove every byte covered by a ``threshold``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single text; matches never cross text boundaries. The result is exact and does
    not depend on ``max_bucket``, the maximum number of pieces of one bucket sent to a single task.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed
    ``spans`` (zero-based, end exclusive) and the ``kept`` bytes, which are binary because a span
    may split a multibyte character. Null text is treated as empty. Identical rows count as
    duplicates too. Rows with a null id are excluded from matching and keep their full text.
    """
    windows = Windows(Bytes, threshold, anchor=math.ceil(threshold / 3))
    texts = add_text_key(documents)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    with create_temporary_folder(documents.sparkSession) as scratch:
        scanned = materialize(
            map_batches(texts_with_id, partial(_scan, windows), RUN_SCHEMA), scratch
        )
        runs = scanned.filter("bucket IS NOT NULL")
        shared_buckets = (
            runs.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        pieces = extract_pieces(
            texts_with_id,
            lookup_join(runs, shared_buckets, ["bucket"], "inner"),
            windows,
        )
        search = partial(_find_repeated_windows, threshold)
        split = partial(_split_buckets, windows)
        matches = search_buckets(pieces, search, split, max_bucket, scratch)
        matches = matches.unionByName(
            scanned.filter("bucket IS NULL").select(*matches.columns)
        )
        return remove_windows(texts, matches, windows).withColumnRenamed(
            "n_units", "n_bytes"
        )


def _scan(windows: Windows, batches: Batches) -> Iterator[Columns]:
    """Yield each text's runs, plus known duplicate ranges marked with a null bucket.

    Nearby runs with identical pieces, as in periodic or heavily duplicated text, are deduplicated
    before the shuffle, and only one representative is passed on.
    """
    for block in blocks(batches):
        units = Bytes(block["text"])
        for runs in windows.runs(block, units):
            _, bucket_indices, sizes = np.unique(
                runs["bucket"], return_inverse=True, return_counts=True
            )
            candidates = np.flatnonzero(sizes[bucket_indices] > 1)
            pieces = windows.pieces(
                units, runs["at"][candidates], runs["windows"][candidates]
            )
            piece_ids = pc.dictionary_encode(pieces).indices.to_numpy()
            _, first_indices, counts = np.unique(
                piece_ids, return_index=True, return_counts=True
            )
            keep_mask = sizes[bucket_indices] == 1
            keep_mask[candidates[first_indices]] = True
            yield select_rows(runs, keep_mask)

            duplicates = select_rows(runs, candidates[counts[piece_ids] > 1])
            cumulative_gaps = (
                duplicates["at"]
                + duplicates["windows"]
                - np.cumsum(duplicates["windows"])
            )
            range_starts = np.flatnonzero(run_start_mask(cumulative_gaps))
            yield select_rows(duplicates, range_starts) | {
                "windows": np.add.reduceat(duplicates["windows"], range_starts),
                "bucket": pa.nulls(len(range_starts)),
            }


def _find_repeated_windows(threshold: int, block: pa.RecordBatch) -> Iterator[Columns]:
    """The ranges of windows that occur twice within a block of whole buckets."""
    runs = numeric_columns(block)
    data, offsets = flatten_to_bytes(block["piece"])
    suffixes = concat_ranges(offsets[:-1], runs["windows"])
    # Matching suffixes have the same bucket and the same distance to its anchor.
    anchors = (
        np.cumsum(run_start_mask(runs["bucket"])) * threshold
        + offsets[:-1]
        + runs["lead"]
    )
    leading_digits = np.repeat(anchors, runs["windows"]) - suffixes
    duplicates = np.sort(
        find_duplicate_suffixes(data, suffixes, leading_digits, threshold)
    )

    rows = np.searchsorted(offsets, duplicates, "right") - 1
    range_starts = np.flatnonzero(
        run_start_mask(rows, duplicates - np.arange(len(duplicates)))
    )
    matches = select_rows(runs, rows[range_starts])
    matches["start"] = (
        matches["start"] + duplicates[range_starts] - offsets[rows[range_starts]]
    )
    yield matches | {"windows": np.diff(range_starts, append=len(duplicates))}


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their leading digit and first ``depth`` bytes with another.

    Each pass sorts the groups by their next digit, splits them where it differs and drops
    singletons. Groups whose members all share the digit, as true duplicates do, skip the sort.
    """
    digits = eight_byte_digits(data)
    order = np.argsort(leading_digits)
    suffixes, is_group_start = _drop_singleton_groups(
        suffixes[order], run_start_mask(leading_digits[order])
    )
    for offset in range(0, depth, 8):
        digit = digits[offset:][suffixes]
        if depth - offset < 8:
            digit &= np.uint64(256 ** (depth - offset) - 1)
        mismatches = np.flatnonzero(run_start_mask(digit) & ~is_group_start)
        if not len(mismatches):
            continue
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        mixed_groups = np.searchsorted(bounds, mismatches) - 1
        mixed_groups = mixed_groups[run_start_mask(mixed_groups)]
        sizes = bounds[mixed_groups + 1] - bounds[mixed_groups]
        indices = concat_ranges(bounds[mixed_groups], sizes)
        order = indices[
            np.lexsort([digit[indices].byteswap(), np.repeat(mixed_groups, sizes)])
        ]
        suffixes[indices] = suffixes[order]
        is_group_start[indices] |= run_start_mask(digit[order])
        suffixes, is_group_start = _drop_singleton_groups(suffixes, is_group_start)
    return suffixes


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[keep_mask], is_group_start[keep_mask]


def _split_buckets(windows: Windows, pieces: DataFrame) -> DataFrame:
    """Run one distributed radix pass for buckets that are too large for a single task.

    Identical pieces are reported as full matches, and one representative is kept. Each run is
    then split by its windows' distance to the anchor, and the bytes shared by all windows in a
    distance bin become the next digit. The first pass leaves groups of about the square root of a
    run's window count; the second leaves single windows, whose buckets hold only identical pieces.
    """
    run = struct(*TEXT_KEY, "start", "windows", "lead")
    distinct = pieces.groupBy("bucket", "piece").agg(
        F.count("*").alias("copies"), F.min(run).alias("run")
    )
    duplicates = lookup_join(
        pieces, distinct.filter("copies > 1"), ["bucket", "piece"], "semi"
    )

    is_first_pass = "nearest" not in pieces.columns
    width = math.isqrt(windows.length - windows.anchor + 1) if is_first_pass else 1
    lead, bin_start = col("lead"), col("nearest")
    last_lead = lead - col("windows") + 1
    bin_starts = sequence(last_lead - last_lead % width, lead, lit(width))
    first_lead = least(lead, bin_start + width - 1)
    count = first_lead - greatest(last_lead, bin_start) + 1
    offset = lead - first_lead
    shared_bytes = substring(
        "piece", lead - bin_start + 1, lit(windows.length - width + 1)
    )
    split_df = distinct.select("piece", "run.*").withColumn(
        "nearest", explode(bin_starts)
    )
    split_df = split_df.select(
        *TEXT_KEY,
        (col("start") + offset).alias("start"),
        count.alias("windows"),
        xxhash64(bin_start, shared_bytes).alias("bucket"),
        first_lead.alias("lead"),
        substring("piece", offset + 1, count + windows.length - 1).alias("piece"),
        bin_start,
    )
    return split_df.unionByName(
        duplicates.select(*TEXT_KEY, "start", "windows"), allowMissingColumns=True
    )
