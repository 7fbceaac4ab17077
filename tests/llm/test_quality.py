"""Test the byte-level quality model: gradients, chunk coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.quality import (
    FILTER_BYTES,
    QualityModel,
    chunk_texts,
    fit_quality,
    gradients,
    initial_weights,
    score_quality,
)
from tests.llm.corpora import create_corpus, generate_text, table

LABEL_SCHEMA = {"doc_id": pa.int64(), "label": pa.int32()}


def make_text(doc_id):
    """Every third text is junk, deliberately corrupted for the test."""
    text = generate_text(doc_id, 20 + doc_id % 150)
    return text if doc_id % 3 else text.replace(" ", ["### ", " | "][doc_id % 2])


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "x"),
        (1, make_text(1)),
        (1000, generate_text(0, 100_000)),
    ]
    docs_df = create_corpus(
        spark, [*((i, make_text(i)) for i in range(400)), *edge_cases]
    )
    labels = [
        *((i, int(i % 3 > 0)) for i in range(300)),
        (1, 1),
        (-1, None),
        (None, 0),
        (5000, 0),
    ]
    model = fit_quality(docs_df, table(spark, labels, LABEL_SCHEMA), steps=120)
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == 405 and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert all((scores_by_id[i] > 0.5) == (i % 3 > 0) for i in [*range(300, 400), 1000])
    assert scores_by_id[-1] == pytest.approx(scores_by_id[-2])


def test_learns_to_detect_short_corrupted_spans_in_long_texts(spark):
    def make_long_text(doc_id):
        """Every other text has one patch of junk, deliberately corrupted for the test."""
        text = generate_text(doc_id, 1000)[:4000]
        return text if doc_id % 2 else f"{text[:200]}{'#|' * 40}{text[280:]}"

    docs_df = create_corpus(spark, [(i, make_long_text(i)) for i in range(140)])
    labels_df = table(spark, [(i, i % 2) for i in range(100)], LABEL_SCHEMA)
    scores = dict(
        score_quality(docs_df, fit_quality(docs_df, labels_df, steps=120)).collect()
    )
    assert sum((scores[i] > 0.5) == i % 2 for i in range(100, 140)) == 40


def test_score_is_one_half_without_training_labels(spark):
    docs_df = create_corpus(spark, [(1, "anything")])
    model = fit_quality(docs_df, table(spark, [], LABEL_SCHEMA))
    assert score_quality(docs_df, model).first().score == 0.5


@pytest.mark.parametrize("length", [4, 127, 128, 129, 253, 254, 1000])
def test_chunks_cover_every_byte_window(length):
    def get_windows(data):
        return {data[i : i + FILTER_BYTES] for i in range(len(data) - FILTER_BYTES + 1)}

    data = np.random.default_rng(length).bytes(length)
    chunks, _ = chunk_texts(pa.array([data]))
    assert get_windows(data) <= set().union(
        *(get_windows(chunk.tobytes()) for chunk in chunks)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        k: v + rng.normal(0, 0.1, v.shape) for k, v in initial_weights(rng).items()
    }
    texts = pa.array([make_text(i) for i in range(60, 64)] + [""])
    labels = np.array([0, 1, 1, 0, 0])

    def compute_loss(overrides):
        scores = QualityModel(weights | overrides).score_texts(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients(weights, *chunk_texts(texts), labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)
