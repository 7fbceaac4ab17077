"""Training corpus pipeline: language filtering, deduplication, cleaning and domain mixing.

Each stage takes a SparkSession, the previous stage's output and the data directory. Corpus
statistics are fitted only on the stage's input documents. All stages preserve their input columns
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymart.llm.decontamination import find_benchmark_matches, drop_contaminated
from tallymart.llm.jaccard import deduplicate_by_jaccard
from tallymart.llm.language import fit_languages, filter_known_languages
from tallymart.llm.mixing import fit_domains, resample_documents, mixing_rates
from tallymart.llm.secret_examples import generate_example_findings
from tallymart.llm.secret_scan import corpus_dictionary, fit_secret_scanner, redact
from tallymart.llm.tables import repartition_if_small, read_corpus_table
from tallymart.runtime.scratch import IterationCheckpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    docs = repartition_if_small(docs)
    return filter_known_languages(docs, fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null IDs are dropped."""
    return deduplicate_by_jaccard(repartition_if_small(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Rows with null text are kept."""
    matches = find_benchmark_matches(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept and null text stays null."""
    repartitioned = repartition_if_small(docs)
    scanner = fit_secret_scanner(
        generate_example_findings(spark), corpus_dictionary(repartitioned)
    )
    redacted = redact(docs, scanner.scan(repartitioned))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to equalize token counts across languages, numbering repeats in ``copy``.

    Documents with no words or a null ID are never sampled.
    """
    return resample_documents(
        docs, mixing_rates(repartition_if_small(docs), fit_domains(docs, "lang"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
