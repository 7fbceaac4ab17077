"""Backfill: rebuild staging from the transaction log, bypassing the topic."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymart.functions.text import null_column_names
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.star import LINE_KEYS, get_accepted_log_lines, is_accepted
from tallymart.runtime.concurrency import run_concurrently
from tallymart.sources.files import overwrite_files, compact_partitions
from tallymart.sources.staging import Staging


def get_rejected_log_lines(log: DataFrame) -> DataFrame:
    """Return the raw log lines with missing keys, listing those keys in ``null_columns``."""
    decoded = with_invoice_numbers(log.withColumn("label", col("invoice_number")))
    rejected = decoded.filter(~is_accepted()).withColumn(
        "null_columns", null_column_names(LINE_KEYS)
    )
    return rejected.withColumn("invoice_number", col("label")).drop("label")


def backfill_star_schema(log: DataFrame, staging: Staging, rejects_path: str) -> None:
    """Rebuild and overwrite every staging table from the full log.

    The log is not cached: each table scans only the few columns it needs, which is cheaper than
    caching all of them.
    """
    staging.ensure()
    run_concurrently(
        log.sparkSession,
        [
            partial(staging.replace, get_accepted_log_lines(log)),
            partial(
                overwrite_files,
                compact_partitions(get_rejected_log_lines(log)),
                rejects_path,
            ),
        ],
    )
