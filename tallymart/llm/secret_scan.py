"""Finding and redacting credentials, in built-in expressions only.

A generous pattern proposes candidates. A random forest, trained on labelled findings, then removes
the false ones by their length, their character transitions, how much of them a dictionary covers,
the path of their document and the words next to them.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    explode_outer,
    lag,
    lead,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymart.llm.forest import Forest, fit_forest
from tallymart.llm.secret_examples import IDENTIFIER_WORDS, PLACEHOLDER_WORDS
from tallymart.runtime.scratch import materialize

MAX_DICTIONARY_WORDS = 200_000

_CONTEXT_CHARS = 48
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[\s\S]{0,16384}?-----END [A-Z ]{0,40}-----"
)
_URL_PASSWORD = r"(?<=:)[^\s:@/]{6,128}+(?=@[\w-]+[.:/])"
_PADDING = r"""(?:={1,2}(?!["']?\w))?"""
_VALUE = r"""(?<=[:=] ?["']?)(?!/)[^\s"'`,;:=<>()\[\]&]{8,}+""" + _PADDING
_TOKEN = (
    r"(?<![+/-])(?=[\w+/-]{16})(?=A[KS]IA|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))"
    r"[\w+/-]++(?:\.[\w+/-]{6,}+){0,3}" + _PADDING
)
CANDIDATE_PATTERN = (
    rf"(?<!\w)(?=\S{{6}})(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_VALUE}|{_TOKEN})"
)

# How the keys and tokens of well-known services begin.
_ISSUER_PREFIXES = r"^(A[KS]IA|gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[a-z]-|AIza|hf_|eyJ|-----BEGIN)"
# Words that announce a credential, something harmless that looks like one, or an illustration.
_SECRET_WORDS = "(token|secret|passw(or)?d|pwd|key|credentials?|auth|bearer)"
_BENIGN_WORDS = (
    r"(commit|sha\d*|md5|hash|checksum|digest|integrity|etag|id|number|base64)"
)
_EXAMPLE_WORDS = r"(?<![.\w])(example|sample|dummy|fake|placeholder)"
_TRAILING_SEPARATOR = r"\W{0,4}$"


def _features() -> dict[str, Column]:
    """What the forest sees of a finding, but for the dictionary's coverage."""
    length = F.length("candidate")
    before, path = lower("before"), lower("path")

    def share(pattern: str) -> Column:
        return regexp_count("candidate", lit(pattern)) / length

    alphabets = (string.digits, string.ascii_lowercase)
    steps = [
        f"{a}(?={b})" for alphabet in alphabets for a, b in zip(alphabet, alphabet[1:])
    ]
    return {
        "length": length,
        "class_changes": share(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / length,
        "digit_changes": share(r"[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "repeats": share(r"(.)(?=\1)"),
        "steps": share(f"(?i){'|'.join(steps)}"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "has_issuer": col("candidate").rlike(_ISSUER_PREFIXES),
        "in_settings": path.rlike(
            r"\.env|config|settings|credential|\.(ya?ml|ini|pem|tfvars)$"
        ),
        "in_showcase": path.rlike(
            r"(^|/)(tests?|docs?|examples?|samples?|fixtures?)/|\.md$"
        ),
        "in_generated": path.rlike(r"lock|\.sum$|\.min\.|\.map$"),
        "after_secret_word": before.rlike(_SECRET_WORDS + _TRAILING_SEPARATOR)
        | before.rlike(r"://\S+:$"),
        "near_secret_word": before.rlike(_SECRET_WORDS),
        "after_harmless_word": before.rlike(_BENIGN_WORDS + _TRAILING_SEPARATOR),
        "near_example_word": concat_ws(" ", before, lower("after")).rlike(
            _EXAMPLE_WORDS
        ),
        "is_assigned": before.rlike(r"""[:=] ?["']?$"""),
    }


@dataclass(frozen=True)
class SecretScanner:
    """A trained forest and the dictionary that its findings are measured with."""

    forest: Forest
    dictionary: DataFrame

    def scan(
        self, documents: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Every candidate in ``text``, with the forest's verdict but without its value.

        Returns ``doc_id``, ``text_hash``, the candidate's ``start`` (in characters from 0) and
        ``length``, its ``sha256``, the ``score`` and ``is_secret``. ``path`` names the column
        that says where a document is from; null there is an unknown place. Null and empty texts
        have no candidates. Rows equal in id and text are scanned once, under their least path.
        """
        described = _add_features(_extract_candidates(documents, path), self.dictionary)
        return self.forest.with_votes(described, "score").select(
            "doc_id",
            "text_hash",
            "start",
            "length",
            sha2("candidate", 256).alias("sha256"),
            "score",
            (col("score") >= threshold).alias("is_secret"),
        )


def corpus_dictionary(documents: DataFrame, size: int = 20_000) -> DataFrame:
    """The ``size`` most frequent lower-case ASCII words of all texts, as a column ``word``."""
    words = documents.select(explode(split("text", " ")).alias("word"))
    counts = words.filter(col("word").rlike(r"^[a-z]{3,20}\z")).groupBy("word").count()
    return counts.orderBy(desc("count"), "word").limit(size).select("word")


def fit_secret_scanner(
    findings: DataFrame, dictionary: DataFrame, max_findings: int = 100_000
) -> SecretScanner:
    """Train on at most ``max_findings`` random distinct labelled findings.

    A finding has its ``candidate``, the text ``before`` and ``after`` it, a ``path`` and the
    verdict ``is_secret``. Those without a candidate or a verdict are ignored, and there must be
    others. The dictionary may have at most ``MAX_DICTIONARY_WORDS`` words, since it is broadcast.
    """
    built_in = split(lit(" ".join([*PLACEHOLDER_WORDS, *IDENTIFIER_WORDS])), " ")
    words = dictionary.select("word").union(findings.sparkSession.tvf.explode(built_in))
    words = materialize(
        words.filter(F.length("word") <= 64).distinct().hint("rebalance")
    )
    if words.count() > MAX_DICTIONARY_WORDS:
        raise ValueError(f"the dictionary has more than {MAX_DICTIONARY_WORDS} words")
    labelled = findings.filter(
        (col("candidate") != "") & col("is_secret").isNotNull()
    ).select(
        "candidate",
        right("before", lit(_CONTEXT_CHARS)).alias("before"),
        left("after", lit(_CONTEXT_CHARS)).alias("after"),
        "path",
        "is_secret",
    )
    if labelled.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    described = _add_features(labelled.distinct(), words)
    forest = fit_forest(
        described, [*_features(), "coverage"], "is_secret", max_findings
    )
    return SecretScanner(forest, words)


def redact(
    documents: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """All rows and columns, with ``mask`` in ``text`` wherever a scan found a secret."""
    span = struct("start", (col("start") + col("length")).alias("end"))
    secrets = findings.filter("is_secret").groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    secrets = materialize(secrets.agg(array_sort(collect_set(span)).alias("spans")))
    key = struct("doc_id", xxhash64("text").alias("text_hash"))
    rows = documents.select(key.alias("key"), struct("*").alias("row"))

    text = col("row.text")
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.length(text))
    kept = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    masked = when(col("spans").isNull(), text).otherwise(array_join(kept, mask))
    changed = col("row").withField("text", masked).alias("row")
    return rows.join(secrets, "key", "left").select(changed).select("row.*")


def _extract_candidates(documents: DataFrame, path: str) -> DataFrame:
    """Each match of the pattern with its place and context. Only these leave the scan."""
    gaps = transform(
        split("text", CANDIDATE_PATTERN),
        lambda gap: struct(
            F.length(gap).alias("length"),
            left(gap, lit(_CONTEXT_CHARS)).alias("head"),
            right(gap, lit(_CONTEXT_CHARS)).alias("tail"),
        ),
    )
    matches = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    steps = documents.filter(col("text").rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col(path).cast("string").alias("path"),
        arrays_zip(gaps.alias("gap"), matches.alias("candidate")).alias("steps"),
    )
    steps = steps.select(
        "doc_id", "text_hash", "path", posexplode("steps").alias("n", "step")
    )
    steps = steps.groupBy("doc_id", "text_hash", "n", "step").agg(
        F.min("path").alias("path")
    )

    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("n")
    candidate = col("step.candidate")
    tail = col("step.gap.tail")
    end = F.sum(col("step.gap.length") + F.length(candidate)).over(in_order)
    earlier = concat_ws(
        "", lag(tail).over(in_order), lag(candidate).over(in_order), tail
    )
    return steps.select(
        "doc_id",
        "text_hash",
        "path",
        candidate,
        (end - F.length(candidate)).cast("int").alias("start"),
        right(earlier, lit(_CONTEXT_CHARS)).alias("before"),
        lead("step.gap.head").over(in_order).alias("after"),
    ).filter("candidate IS NOT NULL")


def _add_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct findings with their features. ``coverage`` is the share that known words make up."""
    parts = regexp_extract_all(
        "candidate", lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])"), 0
    )
    by_part = findings.withColumn("part", explode_outer(parts))
    known = by_part.join(broadcast(dictionary), lower("part") == col("word"), "left")
    coverage = coalesce(F.sum(F.length("word")), lit(0)) / F.length("candidate")
    covered = known.groupBy(*findings.columns).agg(coverage.alias("coverage"))
    return covered.fillna("", ["before", "after", "path"]).withColumns(_features())
