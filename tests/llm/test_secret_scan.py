"""Tests for the secret scanner. All credentials are randomly generated test data."""

import random
import string

import pyarrow as pa
import pytest

from tallymart.llm.secret_examples import generate_example_findings
from tallymart.llm.secret_scan import corpus_dictionary, fit_secret_scanner, redact
from tests.llm.corpora import create_corpus, sort_rows, generate_text, table

RNG = random.Random(0)
HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def random_string(alphabet, length):
    return "".join(RNG.choices(alphabet, k=length))


def make_private_key_block():
    return f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(BASE62, 300)}\n-----END RSA PRIVATE KEY-----"


SECRETS = [
    ('token = "{}"', random_string(HEX, 40)),
    ('TOKEN = "{}"!!', random_string(HEX.upper(), 40)),
    ("password={}", random_string(HEX, 18)),
    ("{}", "AKIA" + random_string(string.ascii_uppercase + "234567", 16)),
    ("{}", "AKIA" + random_string(string.ascii_uppercase, 16)),
    ("🙂 é {}", "ghp_" + random_string(BASE62, 36)),
    ("mysql://root:{}@db.example/shop", random_string(BASE62, 14)),
    ("SERVICE_2_SECRET_ACCESS_KEY={}", random_string(BASE62, 40)),
    ("{}", make_private_key_block()),
]
NON_SECRETS = [
    f"commit {random_string(HEX, 40)}",
    f"sha256: {random_string(HEX, 64)}",
    f"card {random_string(string.digits, 16)}",
    'api_key = "your_api_key_here"',
    'token = "xxxxxxxxxxxxxxxxxxxx"',
    "password = getUserAccountData",
    "Note: everything is fine",
    "https://host.example/2024/news/article/about/product",
    "someone.12@mail3.example.com 10.20.30.40",
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return corpus_dictionary(
        create_corpus(spark, [(1, generate_text(1, 3000)), (2, None)])
    )


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    return fit_secret_scanner(generate_example_findings(spark), dictionary)


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    def build_rows(render_secret):
        lines = [
            template.format(render_secret(secret)) for template, secret in SECRETS
        ] + NON_SECRETS
        per_line_rows = [
            (i, f"{generate_text(i, 12)} {line} {generate_text(-i, 9)}")
            for i, line in enumerate(lines)
        ]
        combined_text = "\n".join([generate_text(0, 50_000), *lines])
        edge_case_rows = [
            per_line_rows[0],
            (0, lines[2]),
            (90, combined_text),
            (91, None),
            (92, ""),
            (None, lines[3]),
        ]
        return per_line_rows + edge_case_rows

    documents_df = create_corpus(spark, build_rows(str))
    redacted_df = redact(documents_df, scanner.scan(documents_df))
    assert redacted_df.dtypes == documents_df.dtypes
    expected = build_rows(lambda _: "[SECRET]")
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_learns_path_features_from_labelled_findings(spark, dictionary):
    path_labels = [
        ("config/prod.yaml", True),
        ("tests/login.py", False),
        (None, None),
    ] * 100
    fields = dict.fromkeys(["candidate", "before", "after", "path"], pa.string())
    labelled_rows = [
        (random_string(HEX, 32), "token=", None, *path_label)
        for path_label in path_labels
    ]
    custom_scanner = fit_secret_scanner(
        table(spark, labelled_rows, fields | {"is_secret": pa.bool_()}), dictionary
    )
    text = f"token={random_string(HEX, 32)}"
    documents_df = create_corpus(
        spark, [(1, text, None, "settings.ini"), (2, text, None, "test/a.go")]
    )
    findings = (
        custom_scanner.scan(documents_df)
        .select("doc_id", "start", "length", "is_secret")
        .collect()
    )
    assert sort_rows(findings) == [(1, 6, 32, True), (2, 6, 32, False)]


def test_fit_rejects_empty_training_data(spark, dictionary):
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_scanner(generate_example_findings(spark, per_kind=0), dictionary)
