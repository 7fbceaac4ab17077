"""Helpers for reading and overwriting file-based tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymart.runtime.folders import Folder
from tallymart.runtime.session import get_shuffle_partitions
from tallymart.schemas import INPUT_TABLES

SUCCESS_MARKER = "_SUCCESS"
BATCH_BYTES_PER_TASK = 128 * 2**20

# Set per write, since a cluster may default to dynamic partition overwrite or no _SUCCESS marker.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# By default, the file source silently skips files more than a week older than the newest file.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    in_one_batch: bool = False,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, starting from the oldest file.

    A backlog is split into micro-batches sized by the shuffle partition count, so a restart
    reprocesses at most one of them; ``in_one_batch`` reads the whole backlog at once. ``options``
    are passed to Spark's file source and can override the rate limit.
    """
    if not in_one_batch and "maxFilesPerTrigger" not in options:
        batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
        options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so match the single file with a glob.
        parent, slash, name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**_STREAM_OPTIONS | options)
        .parquet(path)
    )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing many small files."""
    return rows.hint("rebalance")


def overwrite_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the output folder with ``rows``.

    Partitioned output is rebalanced first, so each small partition is written as one file and
    large partitions are split across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = (
        rows.write.format(file_format).options(**_OVERWRITE_OPTIONS).mode("overwrite")
    )
    writer.save(path, partitionBy=list(partition_by) or None)


def overwrite_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Call ``overwrite_files`` and return a DataFrame that reads the output back."""
    overwrite_files(rows, path, partition_by, file_format)
    return rows.sparkSession.read.load(path, file_format, rows.schema).select(
        *rows.columns
    )
