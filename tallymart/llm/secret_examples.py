"""Synthetic training data for the secret scanner, until a team has its own reviewed findings.

Each finding is generated from a template for a public credential format or a common false positive
and placed in a typical context. All values are random: none is or ever was a real credential.
"""

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    substring_index,
    transform,
    xxhash64,
)

# Common words in placeholders and identifiers. Always included in the scanner's dictionary.
PLACEHOLDER_WORDS = (
    "your example here insert replace change changeme dummy sample placeholder test fake redacted"
    " secret password token key api access value none null true false required default"
).split()
IDENTIFIER_WORDS = (
    "get set create update delete find load read write parse user account request response data"
    " file name index config service client server manager factory handler string list number"
    " session report order product image page news article about information version"
).split()

_HEX = string.digits + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_UPPER_AND_DIGITS = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_PASSWORD_CHARS = _BASE62 + "!#$%*_-"

# In each context, "|" marks the position of the candidate.
_ASSIGNMENT_CONTEXTS = (
    'token = "|"',
    'TOKEN = "|"',
    "password=| and",
    "DB_PASSWORD=|\n",
    "api_key: |\n",
    '"client_secret": "|",',
    "apiKey = '|';",
    "aws_secret_access_key = |\n",
    "Authorization: Bearer |\n",
    "https://host.example/v1?access_token=|&page",
)
_PROSE_CONTEXTS = ("and so | of the", "|", "it was.\n| is", "see | for", "then, | to")
_BENIGN_CONTEXTS = (
    "commit |\nAuthor",
    "sha256: |\n",
    '"integrity": "|",',
    'checksum = "|"',
    "request_id=| status",
    '"id": "|",',
    "etag: |\n",
    "order number | was",
)
_SETTING_CONTEXTS = (
    'name = "|"',
    "title: |\n",
    "Note: | is",
    "class=| and",
    '"type": "|",',
    "mailto:|@",
)
_URL_CONTEXTS = (
    "https://host.example|\n",
    'src="https://cdn.|"',
    'href="|"',
    "data:image/png;base64,|",
)
_EXAMPLE_CONTEXTS = (
    'for example token = "|"',
    "api_key: | # dummy value",
    "password=| (sample only)",
)

_GENERIC_PATHS = (
    "",
    "",
    "",
    "web",
    "src/app.py",
    ".env",
    "config/prod.yaml",
    "README.md",
    "tests/a.py",
)
_GENERATED_PATHS = (*_GENERIC_PATHS, "package-lock.json", "go.sum", "dist/app.min.js")
_EXAMPLE_PATHS = ("tests/fixtures/login.json", "docs/setup.md", "examples/client.py")


class _FindingTemplate(NamedTuple):
    """Template for a finding: a prefix followed by ``fewest`` to ``most`` random parts."""

    is_secret: bool
    prefixes: Sequence[str]
    parts: Sequence[str]
    fewest: int
    most: int
    contexts: Sequence[str]
    paths: Sequence[str] = _GENERIC_PATHS


def _prefix_words(words: Sequence[str], separator: str) -> list[str]:
    return [separator + word for word in words]


_FINDING_TEMPLATES = (
    _FindingTemplate(
        True,
        ["AKIA", "ASIA"],
        _BASE32,
        16,
        16,
        _PROSE_CONTEXTS * 2 + _ASSIGNMENT_CONTEXTS,
    ),
    _FindingTemplate(
        True,
        ["ghp_", "sk-", "sk_live_", "xoxb-", "AIza"],
        _BASE62,
        24,
        48,
        _PROSE_CONTEXTS + _SETTING_CONTEXTS,
    ),
    _FindingTemplate(
        True,
        ["eyJ", "glpat-", "hf_"],
        _BASE62 + "_-",
        20,
        200,
        _PROSE_CONTEXTS + _ASSIGNMENT_CONTEXTS,
    ),
    _FindingTemplate(
        True,
        ["-----BEGIN PRIVATE KEY-----\n"],
        _BASE64,
        60,
        600,
        _PROSE_CONTEXTS + _ASSIGNMENT_CONTEXTS,
    ),
    _FindingTemplate(True, [""], _HEX, 12, 64, _ASSIGNMENT_CONTEXTS),
    _FindingTemplate(True, [""], _HEX, 12, 24, _ASSIGNMENT_CONTEXTS),
    _FindingTemplate(True, [""], _HEX.upper(), 12, 64, _ASSIGNMENT_CONTEXTS),
    _FindingTemplate(True, [""], _BASE64, 20, 64, _ASSIGNMENT_CONTEXTS),
    _FindingTemplate(
        True,
        [""],
        _PASSWORD_CHARS,
        8,
        24,
        (*_ASSIGNMENT_CONTEXTS, *["postgres://admin:|@db.example"] * 4),
    ),
    _FindingTemplate(
        False, [""], _HEX, 16, 64, _BENIGN_CONTEXTS + _PROSE_CONTEXTS, _GENERATED_PATHS
    ),
    _FindingTemplate(
        False,
        [""],
        _HEX + "--",
        36,
        36,
        _BENIGN_CONTEXTS + _PROSE_CONTEXTS + _SETTING_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        ["", "sha512-"],
        _BASE64,
        24,
        200,
        _BENIGN_CONTEXTS + _URL_CONTEXTS,
        _GENERATED_PATHS,
    ),
    _FindingTemplate(
        False, [""], string.digits, 12, 24, _BENIGN_CONTEXTS + _PROSE_CONTEXTS * 2
    ),
    _FindingTemplate(
        False, [""], _UPPER_AND_DIGITS, 16, 24, _BENIGN_CONTEXTS + _PROSE_CONTEXTS
    ),
    _FindingTemplate(
        False,
        ["your", "my", "${"],
        _prefix_words(PLACEHOLDER_WORDS, "_"),
        1,
        4,
        _ASSIGNMENT_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        ["", "ghp_", "sk-", "AKIA"],
        ["xxxx", "XXXX", "0000", "1234"],
        3,
        9,
        _ASSIGNMENT_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        ["get", "self."],
        [w.title() for w in IDENTIFIER_WORDS],
        2,
        5,
        _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        ["/2024", "/v2"],
        _prefix_words(IDENTIFIER_WORDS, "/"),
        2,
        6,
        _URL_CONTEXTS + _PROSE_CONTEXTS,
    ),
    _FindingTemplate(
        False, [""], string.ascii_lowercase + "aeiou" * 3, 8, 18, _SETTING_CONTEXTS
    ),
    _FindingTemplate(False, [""], _BASE62, 12, 40, _EXAMPLE_CONTEXTS, _EXAMPLE_PATHS),
)


def generate_example_findings(spark: SparkSession, per_kind: int = 150) -> DataFrame:
    """Generate ``per_kind`` deterministic findings from each template.

    Returns ``candidate``, ``before``, ``after``, ``path`` and the ``is_secret`` label.
    """

    def random_int(upper_bound: Column, *seed: Column) -> Column:
        return pmod(xxhash64("id", "kind", *seed), upper_bound).cast("int")

    def random_choice(array_col: str, *seed: Column) -> Column:
        return get(array_col, random_int(size(array_col), lit(array_col), *seed))

    templates = from_json(
        lit(json.dumps([_as_record(template) for template in _FINDING_TEMPLATES])),
        "array<struct<is_secret: boolean, prefixes: array<string>, parts: array<string>,"
        " fewest: int, most: int, contexts: array<string>, paths: array<string>>>",
    )
    df = spark.range(per_kind).select("id", posexplode(templates).alias("kind", "of"))
    num_parts = col("fewest") + random_int(col("most") - col("fewest") + 1)
    parts = transform(
        sequence(lit(1), num_parts), lambda pos: random_choice("parts", pos)
    )
    return df.select("id", "kind", "of.*").select(
        concat(random_choice("prefixes"), array_join(parts, "")).alias("candidate"),
        substring_index(random_choice("contexts"), "|", 1).alias("before"),
        substring_index(random_choice("contexts"), "|", -1).alias("after"),
        random_choice("paths").alias("path"),
        "is_secret",
    )


def _as_record(template: _FindingTemplate) -> dict:
    return template._asdict() | {"parts": list(template.parts)}
