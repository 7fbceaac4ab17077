"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.skew import estimate_size_bytes
from tallymart.sources.files import table_path

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small for its file splits to use all cores."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(documents) < cores * _SMALL_BYTES_PER_CORE
    return documents.repartition(cores) if is_small else documents


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
