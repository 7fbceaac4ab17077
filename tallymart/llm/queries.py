"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, sha2, size, trim

from tallymart.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)
from tallymart.llm.jaccard import jaccard_classes
from tallymart.llm.language import fit_languages, identify_languages
from tallymart.llm.mixing import fit_domains, mixing_rates
from tallymart.llm.neighbours import nearest_neighbours
from tallymart.llm.quality import fit_quality, score_quality
from tallymart.llm.sampling import assign_fold
from tallymart.llm.secret_examples import generate_example_findings
from tallymart.llm.secret_scan import corpus_dictionary, fit_secret_scanner
from tallymart.llm.substrings import remove_repeated_passages
from tallymart.llm.suffixes import remove_repeated_bytes
from tallymart.llm.tables import read_corpus_table, read_documents
from tallymart.llm.tokens import count_tokens, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_SCORE_THRESHOLD = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 3) == 1
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(TOKENIZER)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for candidate credentials and classify whether each one is a secret."""
    documents = read_documents(spark, data_dir)
    scanner = fit_secret_scanner(
        generate_example_findings(spark), corpus_dictionary(documents)
    )
    return scanner.scan(documents).drop("text_hash")


def domain_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give every language an equal share of tokens."""
    documents = read_documents(spark, data_dir)
    return mixing_rates(documents, fit_domains(documents, "lang"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarise the result for each document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), threshold=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarise the result per document."""
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    documents = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return summarize_contamination(
        documents, find_benchmark_matches(documents, benchmark)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of near-duplicates."""
    return jaccard_classes(read_documents(spark, data_dir))
