"""Deduplicate long passages across documents with seed-and-extend matching.

Documents are joined on their winnowed anchors (see ``repeats``), which serve as seeds. Each
occurrence of a seed is aligned with the earliest one, and the match is extended word by word in
both directions. Windows inside the match need no further comparison. A window that extends past it
can only equal windows that diverge at the same position with the same word, so that word is added
to the seed and the process repeats with the longer seed. This finds every duplicate without
comparing later occurrences pairwise.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from tallymart.llm.batches import (
    Batches,
    Columns,
    blocks,
    map_batches,
    run_start_mask,
    concat_ranges,
)
from tallymart.llm.repeats import (
    RUN_SCHEMA,
    Windows,
    select_rows,
    extract_pieces,
    add_text_key,
    numeric_columns,
    remove_windows,
    search_buckets,
)
from tallymart.llm.units import Words, mix64
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize, create_temporary_folder

# In periodic text, one row represents ``repeats`` identical runs spaced ``period`` words apart.
_SEED_SCHEMA = f"{RUN_SCHEMA}, period int, repeats int"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, max_bucket: int = 4000
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. The first document to
    contain a passage keeps all its occurrences. The result is exact and does not depend on
    ``max_bucket``, the maximum number of occurrences of one seed sent to a single task.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged removed
    ``spans`` (zero-based word offsets, end exclusive) and the remaining ``text``, with all other
    whitespace preserved. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other. Rows with a null id are excluded from matching and keep their full text.
    """
    windows = Windows(Words, min_words, anchor=math.ceil(min_words / 3))
    texts = add_text_key(documents)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    with create_temporary_folder(documents.sparkSession) as scratch:
        runs = materialize(
            map_batches(texts_with_id, partial(_generate_seeds, windows), _SEED_SCHEMA),
            scratch,
        )
        bucket_stats = runs.groupBy("bucket").agg(
            count("*").alias("size"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        runs = lookup_join(
            runs,
            bucket_stats.filter("is_shared").drop("is_shared"),
            ["bucket"],
            "inner",
        )
        search = partial(_extend_within_buckets, windows)
        split = partial(_extend_by_join, windows)
        matches = search_buckets(
            extract_pieces(texts_with_id, runs, windows),
            search,
            split,
            max_bucket,
            scratch,
        )
        return remove_windows(texts, matches, windows).select(
            "doc_id",
            col("n_units").alias("n_words"),
            "n_removed",
            "spans",
            col("kept").cast("string").alias("text"),
        )


def _generate_seeds(windows: Windows, batches: Batches) -> Iterator[Columns]:
    """Yield each text's runs, collapsing consecutive duplicates as they have the same matches."""
    for block in blocks(batches):
        words = Words(block["text"])
        for runs in windows.runs(block, words):
            text_start = runs["at"] - runs["start"]
            is_new = run_start_mask(text_start, runs["bucket"], runs["windows"])
            candidates = select_rows(runs, ~is_new)
            pieces = windows.pieces(words, candidates["at"], candidates["windows"])
            prev_pieces = windows.pieces(
                words, candidates["at"] - candidates["windows"], candidates["windows"]
            )
            is_new[~is_new] = pc.not_equal(pieces, prev_pieces).to_numpy(
                zero_copy_only=False
            )
            group_starts = np.flatnonzero(is_new)
            repeats = np.diff(group_starts, append=len(is_new))
            yield select_rows(runs, group_starts) | {
                "period": runs["windows"][group_starts],
                "repeats": repeats,
            }


def _expand_repeated_runs(matches: Columns) -> Columns:
    """Expand matched ranges to every repeat of a collapsed run, merging contiguous ranges."""
    is_full_run = matches["windows"] == matches["period"]
    copies = np.where(is_full_run, 1, matches["repeats"])
    matches = matches | {
        "windows": matches["windows"] * np.where(is_full_run, matches["repeats"], 1)
    }
    matches = select_rows(matches, np.repeat(np.arange(len(copies)), copies))
    return matches | {
        "start": matches["start"]
        + matches["period"] * concat_ranges(0 * copies, copies)
    }


class _Alignment:
    """A matrix of word ids with one row per piece and all anchors aligned in the same column."""

    def __init__(self, windows: Windows, pieces: pa.Array, anchor_offsets: np.ndarray):
        self.words = Words(pieces)
        self._length = windows.length
        self._anchor = windows.length - windows.anchor + 1
        # The first and last columns are sentinels that terminate every match.
        width = self._anchor + windows.length + 1
        self._first_columns = self._anchor - anchor_offsets
        self._matrix = np.full((len(anchor_offsets), width), -1, np.int32)
        starts = np.arange(len(anchor_offsets)) * width + self._first_columns
        self._matrix.ravel()[
            concat_ranges(starts, np.diff(self.words.offsets))
        ] = self.words.ids()

    def extend(
        self, runs: Columns, reference_rows: np.ndarray
    ) -> tuple[Columns, Columns]:
        """Compare each run's matrix ``row`` with its reference row, from the anchor outwards.

        Returns the windows inside each match (possibly none) and the runs of unmatched windows,
        reassigned to the buckets of their extended seeds.
        """
        mismatches = self._matrix[runs["row"]] != self._matrix[reference_rows]
        mismatches[:, [0, -1]] = True
        left = self._anchor - 1 - mismatches[:, self._anchor - 1 :: -1].argmax(axis=1)
        right = self._anchor + mismatches[:, self._anchor :].argmax(axis=1)
        run_start = self._anchor - runs["lead"]
        run_end = run_start + runs["windows"]
        match_start = np.clip(left + 1, run_start, run_end)
        match_end = np.clip(right - self._length + 1, match_start, run_end)

        def slice_runs(lower: np.ndarray, upper: np.ndarray) -> Columns:
            start = runs["start"] + lower - run_start
            lead = self._anchor - lower
            return runs | {"start": start, "lead": lead, "windows": upper - lower}

        before = self._reseeded(slice_runs(run_start, match_start), left)
        after = self._reseeded(slice_runs(match_end, run_end), right)
        unmatched = {name: np.concatenate([before[name], after[name]]) for name in runs}
        return slice_runs(match_start, match_end), unmatched

    def _reseeded(self, runs: Columns, columns: np.ndarray) -> Columns:
        """Return the non-empty runs, with each seed extended by the word at ``columns``."""
        has_windows = runs["windows"] > 0
        runs = select_rows(runs, has_windows)
        columns = columns[has_windows]
        word_indices = (
            self.words.offsets[runs["row"]] + columns - self._first_columns[runs["row"]]
        )
        seeds = mix64(runs["bucket"].view(np.uint64) + columns.astype(np.uint64))
        return runs | {
            "bucket": (seeds + self.words.values[word_indices]).view(np.int64)
        }


def _extend_within_buckets(
    windows: Windows, block: pa.RecordBatch
) -> Iterator[Columns]:
    """The windows that an earlier document has too, within a block of whole buckets."""
    runs = numeric_columns(block) | {"row": np.arange(len(block))}
    alignment = _Alignment(windows, block["piece"], runs["lead"])
    while len(runs["row"]):
        runs = select_rows(runs, np.lexsort([runs["doc_id"], runs["bucket"]]))
        is_bucket_start = run_start_mask(runs["bucket"])
        earliest = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
        is_later = runs["doc_id"] > runs["doc_id"][earliest]
        matched, runs = alignment.extend(runs, runs["row"][earliest])
        yield _expand_repeated_runs(
            select_rows(matched, is_later & (matched["windows"] > 0))
        )


def _extend_by_join(windows: Windows, pieces: DataFrame) -> DataFrame:
    """Run one distributed extension pass for seeds that are too frequent for a single task.

    The reference is a pseudorandom occurrence in the earliest document, so seeds in periodic text
    are refined by bisection rather than one word at a time.
    """
    occurrence = struct(
        *(col(c).alias(f"first_{c}") for c in ("doc_id", "lead", "piece"))
    )
    sort_key = struct("doc_id", xxhash64("bucket", "piece"))
    earliest = pieces.groupBy("bucket").agg(
        min_by(occurrence, sort_key).alias("earliest")
    )
    paired = lookup_join(
        pieces, earliest.select("bucket", "earliest.*"), ["bucket"], "inner"
    )
    return map_batches(
        paired, partial(_extend_pairs, windows), f"{_SEED_SCHEMA}, piece binary"
    )


def _extend_pairs(windows: Windows, batches: Batches) -> Iterator[Columns]:
    for block in blocks(batches, "piece"):
        runs = numeric_columns(block) | {"row": np.arange(len(block))}
        alignment = _Alignment(
            windows,
            pa.concat_arrays([block["piece"], block["first_piece"]]),
            np.concatenate([runs["lead"], runs["first_lead"]]),
        )
        matched, unmatched = alignment.extend(runs, runs["row"] + len(block))
        is_later = runs["doc_id"] > runs["first_doc_id"]
        duplicates = _expand_repeated_runs(
            select_rows(matched, is_later & (matched["windows"] > 0))
        )
        yield duplicates | {"piece": pa.nulls(len(duplicates["row"]))}
        base_offsets = (alignment.words.offsets[: len(block)] - runs["start"])[
            unmatched["row"]
        ]
        pieces = windows.pieces(
            alignment.words, base_offsets + unmatched["start"], unmatched["windows"]
        )
        yield unmatched | {"piece": pieces}
