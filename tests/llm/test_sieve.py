"""Tests that the Bloom filter has no false negatives, even when saturated."""

import pytest

from tallymart.llm.sieve import bloom_filter_by_id
from tests.llm.corpora import create_corpus


@pytest.mark.parametrize(("words", "most_others"), [(2**18, 2), (1, 2000)])
def test_has_no_false_negatives(spark, words, most_others):
    ids = [*range(-1000, 1000), 7, None]
    target_ids = [doc_id for doc_id in ids[:-1] if doc_id % 7 == 0]
    documents_df, targets_df = (
        create_corpus(spark, [(doc_id, "") for doc_id in doc_ids])
        for doc_ids in (ids, target_ids)
    )
    matched_ids = [
        row.doc_id
        for row in bloom_filter_by_id(documents_df, targets_df, words).collect()
    ]
    assert sorted(doc_id for doc_id in matched_ids if doc_id in target_ids) == sorted(
        target_ids
    )
    assert len(matched_ids) <= len(target_ids) + most_others


def test_empty_filter_matches_no_rows(spark):
    assert bloom_filter_by_id(
        create_corpus(spark, [(1, "")]), create_corpus(spark, [])
    ).isEmpty()
