"""Test the Jaccard join against brute force, and its pruning rule against the Beta posterior."""

import numpy as np
import pytest

from tallymart.llm import jaccard
from tallymart.llm.jaccard import (
    NUM_MINHASHES,
    SimilarityConfig,
    jaccard_classes,
    prune_candidate_pairs,
    deduplicate_by_jaccard,
)
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    words,
)

CHAIN = words("chain", 200)
ROWS = [
    *(
        (i, replace_random_words(generate_text("group", 150), i, i % 5))
        for i in range(70)
    ),
    *((100 + i, " ".join(CHAIN[8 * i : 8 * i + 100])) for i in range(8)),
    *(
        (200 + i, generate_text(i, 60) + " " + generate_text("footer", 30))
        for i in range(20)
    ),
    # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 9 is below it.
    (300, generate_text("edge", 14)),
    (301, generate_text("edge", 12)),
    (302, generate_text("below", 13)),
    (303, generate_text("below", 11)),
    (304, "two words"),
    (305, "Two\n WORDS"),
    (306, "two"),
    (307, generate_text("long", 100_000)),
    (-(2**62), replace_random_words(generate_text("long", 100_000), 0, 500)),
    *[(308, generate_text("group", 150))] * 2,
    *((310 + i, text) for i, text in enumerate([None, None, "", "", " \n"])),
    (None, generate_text("group", 150)),
]


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").lower().split()
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + 5]) for i in starts}
    shingles.pop(None, None)

    def is_near_duplicate(a, b):
        overlap = len(shingles[a] & shingles[b])
        return (
            a != b
            and overlap
            and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
        )

    neighbours = {a: [b for b in shingles if is_near_duplicate(a, b)] for a in shingles}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        cluster_ids = {
            a: min(cluster_ids[b] for b in [a, *neighbours[a]]) for a in shingles
        }
    return sort_rows((a, cluster_ids[a], len(neighbours[a])) for a in shingles)


@pytest.mark.parametrize("block_texts", [400, 6])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    result_df = jaccard_classes(create_corpus(spark, ROWS), block_texts=block_texts)
    assert sort_rows(result_df.collect()) == brute_force_clusters(ROWS)


def crowd(first_id, seed, num_docs, max_edits):
    text = generate_text(seed, 300)
    return [
        (first_id + i, replace_random_words(text, i, 1 + i % max_edits))
        for i in range(num_docs)
    ]


def test_cliques_and_their_neighbours_match_brute_force(spark):
    rows = [
        *crowd(0, "loose", 90, 8),
        *crowd(100, "tight", 40, 2),
        *crowd(200, "tight", 15, 2),
    ]
    result_df = jaccard_classes(create_corpus(spark, rows + rows[:9]), block_texts=8)
    assert sort_rows(result_df.collect()) == brute_force_clusters(rows)


def test_near_duplicate_clique_skips_pairwise_comparison(spark, monkeypatch):
    input_counts, original_links = [], jaccard._links

    def spy_links(assignments_df, config):
        input_counts.append(assignments_df.count())
        return original_links(assignments_df, config)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    result_df = jaccard_classes(create_corpus(spark, crowd(0, "close", 3000, 2)))
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, 0, 2999) for doc_id in range(3000)
    )
    assert input_counts == [0]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (2, generate_text(0, 99)),
        *[(1, generate_text(0, 100))] * 2,
        (3, None),
        (4, "this"),
        (4, "that"),
    ]
    docs_df = create_corpus(spark, rows)
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id, row.place) for row in deduplicated_df.collect()) == [
        (doc_id, "clutter") for doc_id in (1, 3, 4)
    ]


def test_minimum_match_counts_follow_beta_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)
    for num_compared, min_matches in config.least_matches.items():
        tail_probs = []
        for matches in (min_matches - 1, min_matches):
            density = grid**matches * (1 - grid) ** (num_compared - matches)
            tail_probs.append(density[grid >= config.threshold].sum() / density.sum())
        assert tail_probs[0] < config.tolerance <= tail_probs[1]


@pytest.mark.parametrize(("agreement", "survivors"), [(0.8, 2000), (0.45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    agreement, survivors
):
    mismatches = np.random.default_rng(0).random((2000, NUM_MINHASHES)) >= agreement
    signatures = np.vstack([np.zeros(NUM_MINHASHES, bool), mismatches])
    left, _ = prune_candidate_pairs(
        signatures, np.zeros(2000, int), np.arange(1, 2001), SimilarityConfig()
    )
    assert len(left) == survivors


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="so low"):
        SimilarityConfig(threshold=0.05)
