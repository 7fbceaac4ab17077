"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language so that different scripts, spellings or genres are not
averaged together. The predicted language is that of the centroid with the highest cosine
similarity. A prediction is rejected if its similarity is much lower than that of training texts
of the same language and similar size.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from tallymart.llm.batches import (
    Batches,
    Columns,
    blocks,
    map_batches,
    map_texts,
    sizes_to_offsets,
    run_start_mask,
    text_blocks,
)
from tallymart.llm.sampling import stratified_sample, class_sizes

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 2**18
_CLUSTERING_STEPS = 8
_SPACE = 0x20

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one column per entry in ``languages``, where a language may appear more than
    once. ``floors`` holds each language's cosine rejection thresholds, indexed by size class (the
    bit length of the number of distinct n-grams in a text).
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: dict[str, np.ndarray]

    def predict(self, text: str | Column) -> Column:
        """Return a struct of ``lang_pred``, cosine ``score``, ``rejected`` and ``size_class``.

        Rejected texts still report their nearest language, with ties broken alphabetically. Texts
        that are null or contain no letters are labelled ``und``, score 0 and are rejected. The
        same applies to every text if the model has no languages.
        """
        schema = "lang_pred string, score double, rejected boolean, size_class long"
        return map_texts(text, self._predict_all, schema)

    def _predict_all(self, texts: pa.Array) -> pa.Array:
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "size_class": pa.int64(),
        }
        return pa.array(
            [self._predict(text) for text in _iter_decoded_texts(texts)],
            pa.struct(fields),
        )

    def _predict(self, text: str) -> tuple[str, float, bool, int]:
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True, 0
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        size_class = len(features).bit_length()
        language = self.languages[nearest]
        score = min(float(similarities[nearest]), 1.0)
        threshold = (
            self.floors[language][size_class] if language in self.floors else 0.0
        )
        return language, score, bool(score <= threshold), size_class


def fit_languages(
    labelled: DataFrame,
    num_centroids: int = 4,
    sample_per_language: int = 600,
    outlier_fraction: float = 0.02,
    threshold_scale: float = 0.5,
) -> LanguageModel:
    """Fit a language classifier on a DataFrame with ``doc_id``, ``text`` and ``lang``.

    Rows with a null language or no letters are ignored. For each language, up to ``num_centroids``
    centroids are fitted on at most ``sample_per_language`` texts. Document frequencies and
    rejection thresholds use all rows, including duplicates. Each threshold is ``threshold_scale``
    times the ``outlier_fraction`` quantile of the scores of correctly classified texts.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    doc_counts = class_sizes(labelled, "lang")
    idf = _compute_idf(labelled, sum(doc_counts.values()))
    if not doc_counts:
        return LanguageModel(idf, [], np.empty((_FEATURES, 0), np.float32), {})

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_centroids(group, idf, num_centroids)

    sample = stratified_sample(labelled, "lang", doc_counts, sample_per_language)
    centroids = sample.groupBy("lang").applyInArrow(
        fit_group, "lang string, mean binary"
    )
    rows = sorted(centroids.collect())
    matrix = np.array([np.frombuffer(row.mean, np.float32) for row in rows]).reshape(
        -1, _FEATURES
    )
    model = LanguageModel(
        idf, [row.lang for row in rows], np.ascontiguousarray(matrix.T), {}
    )
    return replace(
        model,
        floors=_fit_score_thresholds(
            model, labelled, outlier_fraction, threshold_scale
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row.

    Each prediction depends only on that row's text.
    """
    predictions = documents.select("doc_id", model.predict("text").alias("language"))
    return predictions.select("doc_id", "language.*").drop("size_class")


def filter_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep rows whose text is in one of the model's languages, preserving all columns."""
    return documents.filter(~model.predict("text")["rejected"])


@cache
def _normalisation_table() -> np.ndarray:
    """Return the shared, lazily populated code point lookup table.

    Letters and marks map to lowercase and everything else to a space. Unseen code points are 0.
    """
    return np.zeros(sys.maxunicode + 1, np.uint32)


def _normalise_text(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, separated and padded by single spaces."""
    lookup = _normalisation_table()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    normalised = lookup.take(code_points)
    if not normalised.all():
        for code_point in np.unique(code_points[normalised == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            lookup[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        normalised = lookup.take(code_points)
    is_word_char = normalised != _SPACE
    is_word_char[:-1] |= is_word_char[1:]
    is_word_char[-1] = True
    return normalised[is_word_char]


def _ngram_counts(text: str) -> SparseVector:
    """Return the feature indices and counts of a text's hashed n-grams."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    if len(text) > _CHARS_PER_BATCH:
        totals = np.zeros(_FEATURES, np.intp)
        for start in range(0, len(text), _CHARS_PER_BATCH):
            features, counts = _ngram_counts(text[start : start + _CHARS_PER_BATCH])
            totals[features] += counts
        return np.flatnonzero(totals), totals[totals > 0]
    code_points = _normalise_text(text)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    features = np.concatenate(hashes[1:]) >> np.uint32(32 - _FEATURE_BITS)
    features.sort()
    run_offsets = np.flatnonzero(np.concatenate([run_start_mask(features), [True]]))
    return (
        features[run_offsets[:-1]].astype(np.intp),
        run_offsets[1:] - run_offsets[:-1],
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    for block in text_blocks(texts):
        for text in (
            block.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        ):
            yield text.decode(errors="replace")


def _document_frequencies(batches: Batches) -> Iterator[Columns]:
    frequencies = np.zeros(_FEATURES, np.int64)
    for block in blocks(batches):
        for text in _iter_decoded_texts(block["text"]):
            frequencies[_ngram_counts(text)[0]] += 1
    yield {
        "feature": np.flatnonzero(frequencies),
        "texts": frequencies[frequencies > 0],
    }


def _compute_idf(labelled: DataFrame, num_documents: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"), _document_frequencies, "feature int, texts long"
    )
    frequencies = np.zeros(_FEATURES)
    for feature, doc_count in partial_counts.groupBy("feature").sum("texts").collect():
        frequencies[feature] = doc_count
    return (1 + np.log((1 + num_documents) / (1 + frequencies))).astype(np.float32)


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised from its first few texts."""
    texts = sample.sort_by("place")["text"].combine_chunks()
    vectors = [_tfidf_vector(text, idf) for text in _iter_decoded_texts(texts)]
    sizes = np.array([len(features) for features, _ in vectors])
    sizes = sizes[sizes > 0]
    features, weights = (np.concatenate(part) for part in zip(*vectors))

    def compute_centroid(is_member: np.ndarray) -> np.ndarray:
        total = np.bincount(features, weights * np.repeat(is_member, sizes), _FEATURES)
        return (total / np.linalg.norm(total)).astype(np.float32)

    centroids = [
        compute_centroid(np.arange(len(sizes)) == i)
        for i in range(min(num_centroids, len(sizes)))
    ]
    for _ in range(_CLUSTERING_STEPS if centroids else 0):
        products = (weights * centroid[features] for centroid in centroids)
        similarities = [
            np.add.reduceat(product, sizes_to_offsets(sizes)[:-1])
            for product in products
        ]
        assignments = np.argmax(similarities, axis=0)
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "mean": pa.array(
                [centroid.tobytes() for centroid in centroids], pa.binary()
            ),
        }
    )


def _fit_score_thresholds(
    model: LanguageModel,
    labelled: DataFrame,
    outlier_fraction: float,
    threshold_scale: float,
) -> dict[str, np.ndarray]:
    """Compute the cosine rejection threshold for each language and size class.

    A size class with no training texts falls back to the nearest populated one. Cosine similarity
    grows with the square root of a text's distinct n-gram count until it plateaus, so thresholds
    extrapolated to smaller classes are scaled down accordingly.
    """
    predictions = labelled.select("lang", model.predict("text").alias("language"))
    quantile_rows = (
        predictions.select("lang", "language.*")
        .groupBy("lang", "size_class")
        .agg(
            percentile_approx(
                expr("IF(lang_pred = lang, score, NULL)"), outlier_fraction, 1000
            )
        )
        .collect()
    )
    quantiles_by_language: dict[str, dict[int, float]] = {}
    for language, size_class, quantile in quantile_rows:
        if quantile is not None:
            quantiles_by_language.setdefault(language, {})[size_class] = quantile

    def compute_threshold(quantiles: dict[int, float], size_class: int) -> float:
        nearest = min(quantiles, key=lambda other: (abs(other - size_class), other))
        return (
            threshold_scale
            * quantiles[nearest]
            * 2 ** (min(size_class - nearest, 0) / 2)
        )

    size_classes = range(_FEATURE_BITS + 2)
    return {
        language: np.array(
            [compute_threshold(quantiles, size_class) for size_class in size_classes]
        )
        for language, quantiles in quantiles_by_language.items()
    }
