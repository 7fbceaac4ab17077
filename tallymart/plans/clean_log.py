"""Write a copy of the transaction log without the duplicates inserted by retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymart.schemas import LINE_SCHEMA
from tallymart.sources.files import overwrite_and_read


def deduplicate_lines(log: DataFrame) -> DataFrame:
    """Deduplicate on all business columns, keeping the first line and adding ``copy_count``."""
    return (
        log.groupBy(*LINE_SCHEMA.names)
        .agg(F.min("line_seq").alias("line_seq"), count("*").alias("copy_count"))
        .select("line_seq", *LINE_SCHEMA.names, "copy_count")
    )


def write_clean_log(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the deduplicated log at ``path`` and return it."""
    return overwrite_and_read(deduplicate_lines(log), path)
