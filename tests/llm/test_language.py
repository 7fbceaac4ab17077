"""Test language identification on held-out texts and rejection of unknown languages."""

import pytest

from tallymart.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpora import create_corpus, generate_text

# One label covers two unrelated scripts, which a single centroid would represent poorly.
LABELS = {"north": "plain", "south": "twofold", "east": "twofold"}
# Synthetic texts built from letters and syllables that are absent from the training data.
FOREIGN_TEXTS = [
    "αβγ δεζη θικλμ νξο πρστυ φχψω " * 20,
    "why chew quick jaw yawp wych hyph " * 20,
]


@pytest.fixture(scope="module")
def model(spark):
    langs = list(LABELS) * 100
    rows = [
        (i, generate_text(i, 5 + i, lang), LABELS[lang]) for i, lang in enumerate(langs)
    ]
    edge_cases = [
        (900, None, "plain"),
        (901, "123", "digits"),
        (902, FOREIGN_TEXTS[0], None),
        rows[0],
    ]
    return fit_languages(
        create_corpus(spark, rows + edge_cases), sample_per_language=60
    )


def test_identifies_language_of_held_out_texts(spark, model):
    cases = [(lang, num_words) for lang in LABELS for num_words in (8, 50, 400, 70_000)]
    rows = [
        (i, generate_text(f"new {i}", num_words, lang), "wrong")
        for i, (lang, num_words) in enumerate(cases)
    ]
    predictions = sorted(
        identify_languages(create_corpus(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [LABELS[lang] for lang, _ in cases]
    assert not any(row.rejected for row in predictions)
    assert all(
        0.9 < row.score <= 1
        for row, (_, num_words) in zip(predictions, cases)
        if num_words >= 400
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    for row in identify_languages(
        create_corpus(spark, enumerate(FOREIGN_TEXTS)), model
    ).collect():
        assert row.rejected and row.lang_pred in LABELS.values()


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (2, ""), (None, "12 + 3 ́²")]
    predictions = identify_languages(create_corpus(spark, rows), model).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0, True)] * 4


def test_language_filter_preserves_all_columns(spark, model):
    docs_df = create_corpus(
        spark, [(1, generate_text("kept", 80)), (2, FOREIGN_TEXTS[1]), (3, None)]
    )
    assert (
        filter_known_languages(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_corpus(spark, [(1, generate_text(1, 20))])
    assert (
        identify_languages(docs_df, fit_languages(docs_df)).first().lang_pred == "und"
    )
