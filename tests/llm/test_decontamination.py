"""Test benchmark matching against brute force, and fingerprints against per-bit counts."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallymart.llm import decontamination
from tallymart.llm.decontamination import (
    WINDOW_SIZES,
    find_benchmark_matches,
    summarize_contamination,
    index_keys,
    probe_keys,
    add_window_fingerprints,
    drop_contaminated,
)
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    words,
)

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}
TEMPLATE = generate_text("template", 60, "south")
ITEMS = [
    *((n, generate_text(f"item {n}", n, "south")) for n in (5, 8, 14, 23, 40, 59, 200)),
    *((300 + i, f"{TEMPLATE} {generate_text(i, 10, 'east')}") for i in range(8)),
    (40, generate_text("item 40", 40, "south")),
    (400, "too short"),
    (401, None),
]


def embed_passage(doc_id, passage):
    return (
        doc_id,
        f"{generate_text(doc_id, doc_id % 7)} {passage} {generate_text(-doc_id, doc_id % 3)}",
    )


def replace_word(num_words, position):
    tokens = words(f"item {num_words}", num_words, "south")
    return " ".join([*tokens[:position], "other", *tokens[position + 1 :]])


ROWS = [
    *(
        embed_passage(10 * i + shift, ITEMS[i][1])
        for i in range(8)
        for shift in range(4)
    ),
    embed_passage(100, ITEMS[3][1].upper().replace(" ", "!!\n")),
    embed_passage(101, generate_text("item 59", 48, "south")),
    embed_passage(102, generate_text("item 59", 47, "south")),
    embed_passage(103, " ".join(words("item 40", 40, "south")[5:])),
    embed_passage(104, replace_word(59, 30)),
    embed_passage(105, replace_word(200, 90)),
    embed_passage(106, replace_word(14, 7)),
    embed_passage(107, " ".join(reversed(words("item 40", 40, "south")))),
    embed_passage(108, TEMPLATE),
    *[embed_passage(109, f"{generate_text(0, 50_000)} {ITEMS[2][1]}")] * 2,
    *(
        (200 + i, text)
        for i, text in enumerate(
            [None, "", "too short", generate_text(1, 500, "south")]
        )
    ),
    (None, ITEMS[4][1]),
]


def shingles(text):
    tokens = re.findall(r"\w+", (text or "").upper())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def brute_force_similarities(rows=ROWS[:-1], items=ITEMS):
    items = {item_id: shingles(text) for item_id, text in items if shingles(text)}
    item_frequency = Counter(
        shingle for item in items.values() for shingle in set(item)
    )
    idf = {shingle: math.log1p(len(items) / n) for shingle, n in item_frequency.items()}
    similarities = {}
    for doc_id, text in rows:
        text = shingles(text)
        starts = [start for start, shingle in enumerate(text) if shingle in idf]
        for item_id, item in items.items():
            overlaps = (
                set(item) & set(text[start : start + len(item)]) for start in starts
            )
            max_weight = max(
                (sum(map(idf.get, overlap)) for overlap in overlaps), default=0
            )
            if (similarity := max_weight / sum(map(idf.get, set(item)))) > 0.8 - 1e-9:
                similarities[doc_id, item_id] = pytest.approx(similarity, abs=1e-3)
    return similarities


@pytest.mark.parametrize("max_index_rows", [1_000_000, 20_000])
def test_matches_equal_brute_force(spark, max_index_rows):
    docs_df = create_corpus(spark, ROWS)
    benchmark_df = table(spark, ITEMS, ITEM_SCHEMA)
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, max_index_rows=max_index_rows
    )
    expected = brute_force_similarities()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches_df.collect()
    } == expected

    clean_ids = {doc_id for doc_id, _ in ROWS} - {doc_id for doc_id, _ in expected}
    assert clean_ids == {102, 106, 107, 108, 200, 201, 202, 203, None}
    assert {
        row.doc_id for row in drop_contaminated(docs_df, matches_df).collect()
    } == clean_ids
    summary = summarize_contamination(docs_df, matches_df).collect()
    assert (
        len(summary) == len(ROWS)
        and {r.doc_id for r in summary if not r.contaminated} == clean_ids
    )


def compute_similarities(spark, rows, items):
    matches_df = find_benchmark_matches(
        create_corpus(spark, rows), table(spark, items, ITEM_SCHEMA)
    )
    return {(row.doc_id, row.item_id): row.similarity for row in matches_df.collect()}


def test_similarities_with_multiword_edits_match_brute_force(spark):
    items = [
        (n, generate_text(f"item {n}", n, "south")) for n in (29, 36, 44, 50, 59, 120)
    ]
    items.append(
        (
            1,
            " ".join(
                [generate_text("refrain", 12, "south")] * 3 + words(1, 30, "south")
            ),
        )
    )
    # Synthetic copies, deliberately corrupted for this test.
    copies = []
    for _, text in items:
        tokens = text.split()
        for position in range(len(tokens) // 2 - 4, len(tokens) // 2 + 4):
            head = tokens[:position]
            tail = tokens[position:]
            noise = words(position, 4, "east")
            copies += [
                head + noise + tail[4:],
                head + noise + tail,
                head + tail[3:],
                tail + head,
            ]
    rows = [embed_passage(doc_id, " ".join(copy)) for doc_id, copy in enumerate(copies)]
    actual = compute_similarities(spark, rows, items)
    expected = brute_force_similarities(rows, items)
    assert len(rows) > len(actual) == len(expected) > len(rows) / 2
    assert actual == expected


def test_detects_question_without_its_template(spark):
    questions = [generate_text(f"question {i}", 32, "east") for i in range(1000)]
    instruction = generate_text("instruction", 20, "south")
    items = [(i, f"{instruction} {question}") for i, question in enumerate(questions)]
    rows = [
        *(embed_passage(i, questions[i]) for i in range(40)),
        embed_passage(40, instruction),
    ]
    actual = compute_similarities(spark, rows, items)
    assert len(actual) == 40
    assert actual == brute_force_similarities(rows, items)


def test_window_size_fits_high_weight_span(spark):
    rows = [
        (
            i,
            f"{generate_text('instruction', 20, 'south')} {generate_text(i, 32, 'east')}",
        )
        for i in range(200)
    ]
    rows += [(-n, generate_text(f"item {n}", n)) for n in (5, 23, 52)]
    items_df = decontamination._prepare_benchmark_items(table(spark, rows, ITEM_SCHEMA))
    params_df = decontamination._add_window_params(
        items_df, decontamination._weighted_shingles(items_df), 0.8, 9
    )
    windows = {
        row.item_id: (row.least_part, row.size, row.radius)
        for row in params_df.collect()
    }
    assert [windows[-n] for n in (5, 23, 52)] == [(5, 5, 3), (20, 19, 3), (43, 39, 9)]
    assert {windows[i][1:] for i in range(200)} == {(27, 9)}


def test_word_prefilter_preserves_matches_for_any_edit_position(spark, monkeypatch):
    items = [(n, generate_text(f"item {n}", n, "south")) for n in (29, 59, 200, 1000)]
    edited_texts = [
        replace_word(n, position) for n in (29, 59) for position in range(n)
    ]
    edited_texts += [
        replace_random_words(text, seed, n // 25)
        for n, text in items
        for seed in range(5)
    ]
    docs_df = create_corpus(
        spark, [embed_passage(doc_id, text) for doc_id, text in enumerate(edited_texts)]
    )
    benchmark_df = table(spark, items, ITEM_SCHEMA)

    prefiltered = find_benchmark_matches(docs_df, benchmark_df).collect()
    monkeypatch.setattr(decontamination, "MOST_TELLTALES", 0)
    assert sort_rows(prefiltered) == sort_rows(
        find_benchmark_matches(docs_df, benchmark_df).collect()
    )
    assert {row.item_id for row in prefiltered} == {29, 59, 200, 1000}
    assert min(row.similarity for row in prefiltered) == 0.8


def test_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(45)]
    fields = {"words": pa.list_(pa.int64()), "start": pa.int32()}
    starts_df = table(spark, [(hashes, 0), (hashes, 6)], fields)
    for row in add_window_fingerprints(starts_df, WINDOW_SIZES).collect():
        window = hashes[row.start :][: WINDOW_SIZES[row.size_class]]
        for bit in range(64):
            ones = sum(word_hash >> bit & 1 for word_hash in window)
            assert row.fingerprint >> bit & 1 == (2 * ones > len(window))


@pytest.mark.parametrize("radius", [3, 9])
def test_fingerprints_within_hamming_radius_share_join_key(spark, radius):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), radius)) for fp in originals
    ]

    def create_windows(fingerprints):
        fields = {
            "pair": pa.int32(),
            "size_class": pa.int32(),
            "fingerprint": pa.int64(),
        }
        return table(
            spark, [(i, 1, fp - 2**63) for i, fp in enumerate(fingerprints)], fields
        )

    index_df = index_keys(create_windows(originals), radius)
    probes_df = probe_keys(create_windows(perturbed), radius)
    assert (
        index_df.join(probes_df, ["pair", "key"]).select("pair").distinct().count()
        == 500
    )


def build_item_index(spark, rows):
    items_df = decontamination._prepare_benchmark_items(table(spark, rows, ITEM_SCHEMA))
    shingles_df = decontamination._weighted_shingles(items_df)
    items_df = decontamination._add_window_params(
        items_df, shingles_df, 0.8, 9
    ).localCheckpoint()
    sizes = sorted({5, *(row.size for row in items_df.collect())})
    return decontamination._build_index(items_df, sizes, 9).localCheckpoint(), sizes


def test_small_radius_windows_are_indexed_without_bit_flips(spark):
    index_df, _ = build_item_index(spark, [(23, generate_text("item 23", 23))])
    key_counts = Counter((row.radius, row.offset) for row in index_df.collect())
    assert {(radius, count) for (radius, _), count in key_counts.items()} == {
        (0, 1),
        (3, 5),
    }


def test_grouped_index_finds_all_windows_within_radius(spark):
    index_df, sizes = build_item_index(
        spark, [(n, generate_text(f"item {n}", n, "south")) for n in (23, 29, 59)]
    )
    rows = index_df.collect()
    assert (
        decontamination._group_index_by_key(index_df).count()
        == len({row.key for row in rows})
        < len(rows)
    )

    # Synthetic copies, deliberately corrupted for this test.
    copies = [
        replace_word(n, position) for n in (23, 29, 59) for position in range(0, n, 4)
    ]
    docs_df = create_corpus(
        spark, [embed_passage(doc_id, text) for doc_id, text in enumerate(copies)]
    )
    hashed_df = docs_df.select("doc_id", decontamination._word_hashes().alias("words"))
    probes_df = decontamination._build_probes(hashed_df, sizes, 9).drop("words")
    windows = index_df.drop("key").distinct().collect()
    expected = {
        (
            probe.doc_id,
            probe.start,
            probe.size_class,
            window.item,
            window.offset,
        ): distance
        for probe in probes_df.drop("key").distinct().collect()
        for window in windows
        if probe.size_class == window.size_class
        for distance in [
            ((probe.fingerprint ^ window.item_fingerprint) % 2**64).bit_count()
        ]
        if distance <= window.radius
    }
    joined_df = decontamination._join_within_radius(probes_df, index_df)
    actual = joined_df.select(
        "doc_id", "start", "size_class", "item", "offset"
    ).collect()
    assert set(map(tuple, actual)) == set(expected)
    assert {0, 9} <= set(expected.values())
