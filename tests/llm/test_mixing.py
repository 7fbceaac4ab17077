"""Test domain mixing: posteriors, sampling rates that meet token targets, and resampling."""

from collections import Counter

import pytest

from tallymart.llm.mixing import fit_domains, resample_documents, mixing_rates
from tests.llm.corpora import create_corpus, generate_text

KINDS = ["north"] * 7 + ["south"] * 2 + ["east"]
ROWS = [
    *(
        (i, generate_text(i, 30 + i % 90, KINDS[i % 10]), KINDS[i % 10])
        for i in range(400)
    ),
    *(
        (500 + i, f"{generate_text(i, 45, 'north')} {generate_text(i, 40, 'south')}")
        for i in range(60)
    ),
    *[(600, generate_text(600, 50))] * 2,
    (601, None, "north"),
    (602, " \n", "south"),
    (603, generate_text(603, 30_000)),
    (None, generate_text(604, 50)),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_domains(create_corpus(spark, ROWS), "lang", per_domain=40)


def expected_tokens(rates, domain):
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)


def test_rates_meet_token_targets_and_determine_resampling(spark, classifier):
    docs_df = create_corpus(spark, ROWS)
    weights = {"north": 2, "south": 5, "east": 3}
    rates_df = mixing_rates(docs_df, classifier, weights, total_tokens=50_000)
    rates = {row.doc_id: row for row in rates_df.collect()}
    for domain, weight in weights.items():
        assert expected_tokens(rates.values(), domain) == pytest.approx(
            5000 * weight, abs=5
        )
    assert all(
        row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates.values()
    )
    assert all(rates[i].posteriors[KINDS[i % 10]] > 0.5 for i in range(400))
    assert 0.1 < rates[500].posteriors["south"] < 0.9
    assert (rates[600].n_tokens, rates[601].rate, rates[602].rate) == (100, 0, 0)
    assert None not in rates

    resampled_df = resample_documents(docs_df, rates_df)
    assert resampled_df.columns == docs_df.columns
    expected = [(row[0], n) for row in ROWS[:-1] for n in range(rates[row[0]].copies)]
    assert Counter(
        map(tuple, resampled_df.select("doc_id", "copy").collect())
    ) == Counter(expected)


def test_rates_are_clipped_at_zero_for_infeasible_target(spark, classifier):
    docs_df = create_corpus(spark, ROWS)
    rates = mixing_rates(docs_df, classifier, {"east": 1}, 10_000).collect()
    assert [row for row in rates if row.rate and row.posteriors["east"] < 0.01] == []
    assert expected_tokens(rates, "east") == pytest.approx(10_000, rel=0.01)
    assert expected_tokens(rates, "north") < 300


def test_keeps_one_copy_per_document_without_domains(spark):
    docs_df = create_corpus(spark, [(1, "some words"), (2, "more")])
    rates = mixing_rates(docs_df, fit_domains(docs_df, "lang")).collect()
    assert [row.copies for row in rates] == [1, 1]


@pytest.mark.parametrize("weights", [{"west": 1}, {"north": -1, "south": 2}, {}])
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError):
        mixing_rates(create_corpus(spark, ROWS[:1]), classifier, weights)
