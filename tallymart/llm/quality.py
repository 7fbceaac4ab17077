"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into chunks that overlap by at least the filter width minus one, so every
filter-width byte window is covered. Bytes are embedded, convolved with learned filters and
max-pooled within each chunk. The chunk features are then max- and mean-pooled across the text and
passed through one hidden layer to produce a single probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallymart.llm.batches import (
    Batches,
    Columns,
    blocks,
    split_at_offsets,
    flatten_to_bytes,
    map_batches,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    text_blocks,
)
from tallymart.llm.sampling import uniform

CHUNK_BYTES = 128
FILTER_BYTES = 4

_EMBEDDING_DIM = 8
_NUM_FILTERS = 24
_HIDDEN_DIM = 16
# Short texts are padded to a full chunk with a byte that never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP = 32
_LEARNING_RATE = 0.01
_LEAKY_RELU_SLOPE = 0.2
_WEIGHT_DECAY = 0.02

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A trained text quality classifier."""

    weights: Weights

    def score(self, text: str | Column) -> Column:
        """Return the probability of label 1 given the full text. Null is treated as empty."""
        return map_texts(text, self.score_texts, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow array of texts."""
        scores = [np.empty(0)]
        for block in text_blocks(texts):
            chunks, chunk_counts = chunk_texts(block)
            chunk_maxima = [
                activations.max(axis=0)
                for activations in _convolve(self.weights, chunks)
            ]
            scores.append(
                _forward_head(
                    self.weights,
                    _pool_chunks(np.concatenate(chunk_maxima), chunk_counts),
                )[1]
            )
        return pa.array(np.concatenate(scores))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    steps: int = 800,
) -> QualityModel:
    """Train a quality classifier on ``documents`` and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Training runs for ``steps`` steps on a random sample of at most ``max_documents`` labelled
    texts. Texts are used in full and chunked the same way as at inference time. Null labels and
    values other than 0 or 1 are ignored, and conflicting labels for an id resolve to 0. If there
    are no labelled texts, the model scores every text 0.5.
    """
    sample_key = uniform("quality sample", "doc_id")
    valid_labels = labels.filter(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = broadcast(valid_labels.orderBy(sample_key).limit(max_documents))
    sample = map_batches(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        _training_chunks,
        "doc_id long, label int, chunks binary",
    )
    rows = sample.orderBy(sample_key, "chunks").take(max_documents)
    texts = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return QualityModel(
        _train(texts, np.array([row.label for row in rows], np.float32), steps)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, including rows with duplicate or null ids.

    Each score depends only on that row's text.
    """
    return documents.select("doc_id", model.score("text").alias("score"))


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced byte chunks covering each text, and the chunk count per text."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - last_start // -(CHUNK_BYTES - FILTER_BYTES + 1)
    text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = (
        offsets[text_idx]
        + chunk_idx * last_start[text_idx] // np.maximum(chunk_counts - 1, 1)[text_idx]
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING_BYTE
    return chunks, chunk_counts


def _training_chunks(batches: Batches) -> Iterator[Columns]:
    for block in blocks(batches):
        chunks, chunk_counts = chunk_texts(block["text"])
        chunks_by_text = split_at_offsets(
            chunks.ravel(), sizes_to_offsets(chunk_counts) * CHUNK_BYTES
        )
        yield {
            "doc_id": block["doc_id"],
            "label": block["label"],
            "chunks": chunks_by_text,
        }


def _convolve(weights: Weights, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield activations shaped (position, chunk, filter), in batches that fit the CPU cache."""
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        windows = sliding_window_view(
            chunks[start : start + _CHUNKS_PER_BATCH].T, FILTER_BYTES, 0
        )
        inputs = (
            weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, FILTER_BYTES * _EMBEDDING_DIM)
        )
        yield (inputs @ weights["filters"]).reshape(len(windows), -1, _NUM_FILTERS)


def _pool_chunks(chunk_maxima: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    """Max- and mean-pool each filter's per-chunk maxima across the chunks of each text."""
    starts = sizes_to_offsets(chunk_counts)[:-1]
    means = (
        np.add.reduceat(chunk_maxima, starts, dtype=np.float64) / chunk_counts[:, None]
    )
    return np.hstack([np.maximum.reduceat(chunk_maxima, starts), means])


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hidden activations and probabilities. Leaky ReLU avoids saturated or dead units."""
    hidden = pooled @ weights["hidden"] + weights["hidden_bias"]
    hidden = np.maximum(hidden, _LEAKY_RELU_SLOPE * hidden)
    logit = hidden @ weights["output"] + weights["output_bias"]
    return hidden, (1 + np.tanh(logit / 2)) / 2


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights with a zeroed output layer, so every initial score is 0.5."""

    def sample_normal(rows: int, columns: int, scale: float) -> np.ndarray:
        return (scale * rng.standard_normal((rows, columns))).astype(np.float32)

    fan_in = FILTER_BYTES * _EMBEDDING_DIM
    return {
        "embedding": sample_normal(256, _EMBEDDING_DIM, 0.3),
        "filters": sample_normal(fan_in, _NUM_FILTERS, fan_in**-0.5),
        "hidden": sample_normal(
            2 * _NUM_FILTERS, _HIDDEN_DIM, (2 * _NUM_FILTERS) ** -0.5
        ),
        "hidden_bias": np.zeros(_HIDDEN_DIM, np.float32),
        "output": np.zeros(_HIDDEN_DIM, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def gradients(
    weights: Weights, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss.

    Max pooling backpropagates only through the argmax window of each chunk and filter.
    """
    batch_maxima = [
        (activations.max(axis=0), activations.argmax(axis=0))
        for activations in _convolve(weights, chunks)
    ]
    chunk_maxima, argmax_starts = map(np.concatenate, zip(*batch_maxima))
    pooled = _pool_chunks(chunk_maxima, chunk_counts)
    hidden, probability = _forward_head(weights, pooled)

    grad_logit = (probability - labels) / len(labels)
    grad_hidden = np.outer(grad_logit, weights["output"]) * np.where(
        hidden > 0, 1, _LEAKY_RELU_SLOPE
    )
    grad_max, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
    text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    is_max = chunk_maxima == pooled[text_idx, :_NUM_FILTERS]
    ties = np.add.reduceat(is_max, sizes_to_offsets(chunk_counts)[:-1], dtype=np.int64)
    grad_chunk = (grad_max / ties)[text_idx] * is_max + (
        grad_mean / chunk_counts[:, None]
    )[text_idx]

    positions = argmax_starts[:, :, None] + np.arange(FILTER_BYTES)
    argmax_bytes = chunks[np.arange(len(chunks))[:, None, None], positions].astype(
        np.intp
    )
    taps = np.arange(_NUM_FILTERS * FILTER_BYTES).reshape(_NUM_FILTERS, FILTER_BYTES)
    flat_idx = (argmax_bytes * taps.size + taps).ravel()
    grad_tap = np.bincount(
        flat_idx, np.repeat(grad_chunk.ravel(), FILTER_BYTES), 256 * taps.size
    )
    grad_tap = grad_tap.reshape(256, _NUM_FILTERS, FILTER_BYTES)
    filters = weights["filters"].reshape(FILTER_BYTES, _EMBEDDING_DIM, _NUM_FILTERS)
    grad_filters = np.tensordot(grad_tap, weights["embedding"], (0, 0)).transpose(
        1, 2, 0
    )
    return {
        "embedding": np.tensordot(grad_tap, filters, ((1, 2), (2, 0))),
        "filters": grad_filters.reshape(-1, _NUM_FILTERS),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logit,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def _train(texts: list[np.ndarray], labels: np.ndarray, steps: int) -> Weights:
    """Train with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = initial_weights(rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1 if texts else 0):
        batch = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        chunks = np.concatenate([texts[i] for i in batch])
        chunk_counts = np.array([len(texts[i]) for i in batch])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in gradients(
            weights, chunks, chunk_counts, labels[batch]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            rms = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
            update = (
                first_moment[name] / (1 - 0.9**step) / rms
                + _WEIGHT_DECAY * weights[name]
            )
            weights[name] -= (learning_rate * update).astype(np.float32)
    return weights
