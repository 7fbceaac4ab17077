"""Mixing a corpus to target weights of its domains, in built-in expressions only.

A naive Bayes classifier, learned from a labelled table, gives each document a posterior over the
domains, so a document may belong to several in part. Projected gradient descent then fits one
non-negative rate per document, the expected number of its copies, such that the expected tokens of
the domains come as close to their targets as they can, by least squares. A step is one aggregation
over a narrow table, and only the domains' totals are collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    log1p,
    lower,
    map_from_arrays,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymart.llm.sampling import stratified_sample, class_sizes, uniform
from tallymart.operators.once import with_column_no_inline
from tallymart.runtime.scratch import IterationCheckpoint, materialize

_FEATURES = 2**15
_SMOOTHING = 0.5
# Words are far from independent, so a text counts as evidence of no more than so many.
_EVIDENCE_WORDS = 4
_STEPS_PER_CHECKPOINT = 8
_MAX_STEP_SIZE = 1000.0


@dataclass(frozen=True)
class DomainClassifier:
    """For each hashed word, its ``evidence``: a log-likelihood for each of the ``domains``."""

    domains: list[str]
    likelihoods: DataFrame

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its ``n_tokens`` and its ``posteriors``, in the order of domains.

        Tokens are words between ASCII white space. A null or empty text has none, and equal
        posteriors. Rows that share an id count as one text; those without an id are left out.
        """
        words = _hashed_words(documents.filter(col("doc_id").isNotNull()), "doc_id")
        # The table has at most _FEATURES rows of MAX_CLASSES numbers.
        weighed = words.join(broadcast(self.likelihoods), "feature", "left")
        sums = [F.sum(get("evidence", each)) for each in range(len(self.domains))]
        by_document = weighed.groupBy("doc_id").agg(
            F.count("feature").alias("n_tokens"), _double_array(sums).alias("sums")
        )
        trust = _EVIDENCE_WORDS / greatest("n_tokens", lit(_EVIDENCE_WORDS))
        logits = transform("sums", lambda total: coalesce(total * trust, lit(0.0)))
        rows = with_column_no_inline(
            by_document, "odds", transform(logits, lambda x: exp(x))
        )
        rows = with_column_no_inline(rows, "total", _array_sum(col("odds")))
        posteriors = transform("odds", lambda odds: odds / col("total"))
        return rows.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def fit_domains(
    labelled: DataFrame, domain: str, per_domain: int = 1000
) -> DomainClassifier:
    """Learn from at most ``per_domain`` texts of each non-null value of the column ``domain``."""
    labelled = labelled.select(
        "doc_id", "text", col(domain).cast("string").alias("domain")
    )
    sizes = class_sizes(labelled, "domain")
    sample = (
        stratified_sample(labelled, "domain", sizes, per_domain)
        if sizes
        else labelled.limit(0)
    )
    words = _hashed_words(sample, "domain").filter("feature IS NOT NULL")
    counts = _double_array([count_if(col("domain") == name) for name in sizes])
    counted = materialize(
        words.groupBy("feature").agg(counts.alias("counts")).coalesce(1)
    )
    totals = _column_sums(counted, col("counts"), len(sizes))

    # Smoothing in proportion to a domain's words keeps rare words from favouring small domains.
    floor = _SMOOTHING / max([*totals, 1])
    shares = zip_with(
        "counts", _double_array(totals), lambda n, of: n / greatest(of, lit(1))
    )
    evidence = transform(shares, lambda share: log1p(share / floor))
    return DomainClassifier(
        list(sizes), counted.select("feature", evidence.alias("evidence"))
    )


def mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Each ``doc_id`` with ``n_tokens``, ``posteriors`` by domain, its ``rate`` and ``copies``.

    ``weights`` are relative, equal by default and 0 for a domain that they leave out. The mix has
    ``total_tokens`` tokens in expectation, by default as many as the corpus. Descent ends when
    every domain is within ``tolerance`` of that total from its target, when it gains no more, as
    with targets out of reach, or after ``max_steps``. ``copies`` is the rate rounded at random
    by the id. A text without tokens has rate 0; with no domains, all others have rate 1.
    """
    domains = classifier.domains
    shares = _normalise_weights(domains, weights)
    relay = IterationCheckpoint()
    rows = relay.advance(classifier.memberships(documents).withColumn("rate", lit(1.0)))
    available = _expected_tokens(rows, len(domains))
    if sum(available):
        total = sum(available) if total_tokens is None else total_tokens
        targets = [share * total for share in shares]
        rows = _optimise_rates(
            rows, relay, available, targets, tolerance * total, max_steps
        )
    rated = rows.withColumn(
        "rate", when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    )
    return rated.select(
        "doc_id",
        "n_tokens",
        map_from_arrays(lit(domains).cast("array<string>"), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        F.floor(col("rate") + uniform("copies", "doc_id")).alias("copies"),
    )


def resample_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row, with all its columns, as often as its ``mixing_rates`` say.

    ``copy`` numbers the repetitions from 0, and replaces any column of that name.
    """
    drawn = rates.filter("copies > 0").select("doc_id", "copies")
    rows = documents.select("doc_id", struct("*").alias("row")).join(drawn, "doc_id")
    copies = rows.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _hashed_words(documents: DataFrame, key: str) -> DataFrame:
    """A row for each word. Its ``feature`` is null for a text or a gap without one."""
    word = explode_outer(split(lower("text"), r"\s")).alias("word")
    feature = when(col("word") != "", xxhash64("word").bitwiseAND(_FEATURES - 1))
    return documents.select(key, word).select(key, feature.alias("feature"))


def _double_array(values: Sequence[Column | float]) -> Column:
    return array(*map(lit, values)).cast("array<double>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _column_sums(rows: DataFrame, values: Column, count: int) -> list[float]:
    sums = dict(rows.select(posexplode(values)).groupBy("pos").sum("col").collect())
    return [sums.get(each, 0.0) for each in range(count)]


def _expected_tokens(rows: DataFrame, domains: int) -> list[float]:
    rows = with_column_no_inline(rows, "drawn", col("rate") * col("n_tokens"))
    return _column_sums(
        rows, transform("posteriors", lambda p: p * col("drawn")), domains
    )


def _normalise_weights(
    domains: list[str], weights: Mapping[str, float] | None
) -> list[float]:
    if weights is None:
        return [1 / len(domains) for _ in domains]
    if unknown := set(weights) - set(domains):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    if min(weights.values(), default=0) < 0 or not sum(weights.values()):
        raise ValueError("weights must not be negative or all zero")
    return [weights.get(domain, 0) / sum(weights.values()) for domain in domains]


def _apply_gradient_steps(rows: DataFrame, steps: list[list[float]]) -> DataFrame:
    """Move every rate along each step in turn, projecting it to 0 where it falls below."""

    def move(rate: Column, step: Column) -> Column:
        pull = _array_sum(
            zip_with("posteriors", step, lambda posterior, by: posterior * by)
        )
        return greatest(rate + pull, lit(0.0))

    return rows.withColumn(
        "rate", aggregate(array(*map(_double_array, steps)), "rate", move)
    )


def _optimise_rates(
    start: DataFrame,
    relay: IterationCheckpoint,
    available: list[float],
    targets: list[float],
    allowance: float,
    max_steps: int,
) -> DataFrame:
    """Minimise the squared gaps to the targets, each divided by its domain's available tokens.

    With the gradient taken per token, a step of length 1 never raises that loss. Longer steps
    follow Barzilai and Borwein, and one that overshoots is taken back.
    """

    def dot(a: Sequence[float], b: Sequence[float]) -> float:
        return sum(x * y / tokens for x, y, tokens in zip(a, b, available))

    rows, steps, length = start, [], 1.0
    gaps = [target - tokens for target, tokens in zip(targets, available)]
    for _ in range(max_steps):
        if max(map(abs, gaps)) <= allowance:
            break
        step = [length * gap / tokens for gap, tokens in zip(gaps, available)]
        moved = _apply_gradient_steps(start, [*steps, step])
        left = [
            target - got
            for target, got in zip(targets, _expected_tokens(moved, len(gaps)))
        ]
        if dot(left, left) >= (1 - 1e-6) * dot(gaps, gaps):
            if length == 1:
                break
            length = 1.0
            continue
        gained = [before - after for before, after in zip(gaps, left)]
        length = min(
            max(length * dot(gaps, gained) / dot(gained, gained), 1.0), _MAX_STEP_SIZE
        )
        rows, steps, gaps = moved, [*steps, step], left
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rows, steps = (start := relay.advance(rows)), []
    return rows
