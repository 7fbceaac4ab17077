"""Test byte-level and passage-level substring deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymart.llm.substrings import remove_repeated_passages
from tallymart.llm.suffixes import find_duplicate_suffixes, remove_repeated_bytes
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    true_runs,
)

PASSAGE = generate_text("passage", 90, "south")
LONG_TEXT = generate_text("long", 80_000)
ROWS = [
    *(
        (i, f"{generate_text(i, 40 + i)} {PASSAGE} {generate_text(-i, i)}")
        for i in range(30)
    ),
    *(
        (100 + i, replace_random_words(generate_text("copied", 300), i, i % 4))
        for i in range(30)
    ),
    *[(200, generate_text(200, 70))] * 2,
    (201, f"{generate_text(201, 60)} {PASSAGE}"),
    (201, generate_text(202, 90)),
    (203, f"{generate_text(203, 60)} then {generate_text(203, 60)}"),
    (204, "la " * 500),
    (205, "la\t\n" * 70 + "lo " + "la " * 49),
    (206, "a" * 201),
    (207, "b" * 200),
    (208, generate_text(208, 49) + " one"),
    (209, generate_text(208, 49) + " two"),
    (210, "  " + generate_text(208, 49).replace(" ", "\r\n") + " one\x0b"),
    (211, PASSAGE.replace(" ", " ")),
    (212, LONG_TEXT),
    (-(2**62), LONG_TEXT[60_000:70_000] + LONG_TEXT[-150_000:-100_000]),
    (216, " ".join(["do re mi fa so la ti"] * 7 + ["do re mi"])),
    (217, "do re mi fa so la ti " * 40),
    (213, None),
    (214, ""),
    (215, " \n "),
    (None, PASSAGE),
]


def two_letter_rows(separator):
    """Generate random texts over a two-letter alphabet, so windows repeat in varied patterns."""
    rng = random.Random(0)
    return [
        (i, separator.join(rng.choices("aé", k=rng.randrange(90)))) for i in range(60)
    ]


def brute_force_dedup_bytes(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts_with_id = [data for doc_id, data in texts if doc_id is not None]
    window_counts = Counter(
        data[i : i + size]
        for data in texts_with_id
        for i in range(len(data) - size + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = [False] * len(data)
        for i in range(len(data) - size + 1):
            if doc_id is not None and window_counts[data[i : i + size]] > 1:
                duplicate_mask[i : i + size] = [True] * size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), true_runs(
            duplicate_mask
        ), deduplicated


def split(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_dedup_passages(rows, size):
    first_doc_ids = {}
    for doc_id, words in sorted((i, split(text)) for i, text in rows if i is not None):
        for i in range(len(words) - size + 1):
            first_doc_ids.setdefault(words[i : i + size], doc_id)
    for doc_id, text in rows:
        words = split(text)
        duplicate_mask = [False] * len(words)
        for i in range(len(words) - size + 1):
            if doc_id is not None and first_doc_ids[words[i : i + size]] < doc_id:
                duplicate_mask[i : i + size] = [True] * size
        deduplicated = tuple(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(words), sum(duplicate_mask), true_runs(
            duplicate_mask
        ), deduplicated


def plain(result_df, parse_content):
    rows = result_df.collect()
    return sort_rows(
        (*row[:3], [*map(tuple, row.spans)], parse_content(row[4])) for row in rows
    )


@pytest.mark.parametrize(
    ("rows", "size", "max_bucket"),
    [(ROWS, 200, 4000), (ROWS, 200, 3), (two_letter_rows(""), 17, 40), ([], 200, 4000)],
    ids=["whole buckets", "split buckets", "chance repeats", "empty table"],
)
def test_byte_deduplication_matches_brute_force(spark, rows, size, max_bucket):
    result_df = remove_repeated_bytes(create_corpus(spark, rows), size, max_bucket)
    assert plain(result_df, bytes) == sort_rows(brute_force_dedup_bytes(rows, size))


@pytest.mark.parametrize(
    ("rows", "size", "max_bucket"),
    [(ROWS, 50, 4000), (ROWS, 50, 12), (two_letter_rows(" "), 11, 100), ([], 50, 4000)],
    ids=["whole buckets", "split buckets", "chance repeats", "empty table"],
)
def test_passage_deduplication_matches_brute_force(spark, rows, size, max_bucket):
    result_df = remove_repeated_passages(create_corpus(spark, rows), size, max_bucket)
    assert plain(result_df, split) == sort_rows(brute_force_dedup_passages(rows, size))


def test_handles_salted_joins_and_buckets_spanning_arrow_batches(
    spark, set_conf, no_broadcast
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    result_df = remove_repeated_passages(create_corpus(spark, ROWS[:60]), max_bucket=25)
    assert plain(result_df, split) == sort_rows(
        brute_force_dedup_passages(ROWS[:60], 50)
    )


@pytest.mark.parametrize("depth", [1, 7, 8, 13, 24])
def test_radix_grouping_finds_duplicate_windows(depth):
    data = (np.random.default_rng(depth).random(3000) < 0.1).astype(np.uint8)
    starts = np.arange(len(data) - depth + 1)
    window_counts = Counter(data[i : i + depth].tobytes() for i in starts)
    expected = [i for i in starts if window_counts[data[i : i + depth].tobytes()] > 1]
    assert (
        sorted(find_duplicate_suffixes(data, starts, np.zeros_like(starts), depth))
        == expected
    )
