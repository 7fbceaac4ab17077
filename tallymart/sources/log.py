"""The transaction log: an append-only table with one row per invoice line."""

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import LongType

from tallymart.operators.conform import conform_to_schema
from tallymart.operators.orders import max_invoice_number
from tallymart.schemas import (
    LINE_SCHEMA,
    LOGGED_LINE_SCHEMA,
    build_schema,
    get_column_types,
)
from tallymart.sources.batch_table import STREAM_SERIES, BatchTable, Note
from tallymart.sources.files import stream_files

# All lines in a batch share one ingestion timestamp, which never decreases between batches.
_TIMESTAMPED_LINE_SCHEMA = build_schema(
    **get_column_types(LOGGED_LINE_SCHEMA), logged_micros=LongType()
)


class TransactionLog:
    """A log of invoice lines, each with its 14 business columns and a sequence number.

    High-water marks for the sequence and invoice numbers are recorded during each write, so the
    batch is not read back and later appends do not scan existing lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _TIMESTAMPED_LINE_SCHEMA, followed=True)

    def exists(self) -> bool:
        """Return whether the log has been created."""
        return self._table.exists()

    def ensure(self, history_df: DataFrame | None = None) -> bool:
        """Create the log if missing, optionally from ``history_df``. Return True if created."""
        if history_df is None or self.exists():
            return self._table.ensure()
        return self._table.ensure(*self._stamped(history_df))

    def holds(self, batch_id: int, series: str = STREAM_SERIES) -> bool:
        """Return whether the batch has already been committed."""
        return self._table.holds(batch_id, series)

    def append(
        self, lines_df: DataFrame, batch_id: int, series: str = STREAM_SERIES
    ) -> None:
        """Append lines to the end of the log without deduplicating them. Idempotent per batch."""
        line_seq = monotonically_increasing_id() + self.last_position() + 1
        df, metadata_fn = self._stamped(
            lines_df.withColumn("line_seq", line_seq), batch_id, series
        )
        self._table.append(df, batch_id, series, metadata_fn)

    def last_position(self) -> int:
        """Return the highest ``line_seq``, with a minimum of 0."""
        return self._table.notes().get("last_position", 0)

    def last_number(self, external_lines_df: DataFrame | None = None) -> int:
        """Return the highest invoice number, with a minimum of 0.

        Includes externally issued invoices from ``external_lines_df``. That DataFrame is read only
        the first time one is provided, since all later invoice numbers are issued here.
        """
        if (
            external_lines_df is not None
            and "number_elsewhere" not in self._table.notes()
        ):
            max_external_number = external_lines_df.agg(max_invoice_number()).first()[0]
            self._table.add_notes(number_elsewhere=max_external_number)
        metadata = self._table.notes()
        return max(metadata.get("last_number", 0), metadata.get("number_elsewhere", 0))

    def read(self) -> DataFrame:
        """Read the full log."""
        return self._table.read().select(*LOGGED_LINE_SCHEMA.names)

    def batch_lines(self, batch_id: int, series: str = STREAM_SERIES) -> DataFrame:
        """Return the lines appended by the given batch."""
        return self._table.batch_rows(batch_id, series).select(*LINE_SCHEMA.names)

    def stream(self) -> DataFrame:
        """Read the log as a stream, including the ``logged_micros`` column."""
        table = self._table
        return stream_files(
            table.spark,
            table.path,
            _TIMESTAMPED_LINE_SCHEMA,
            recursiveFileLookup="true",
        )

    def _stamped(
        self,
        lines_df: DataFrame,
        batch_id: int | None = None,
        series: str = STREAM_SERIES,
    ) -> tuple[DataFrame, Note]:
        previous_marks = self._table.notes()
        logged_micros = max(time.time_ns() // 1000, previous_marks.get("last_stamp", 0))
        timestamped_df = lines_df.withColumn("logged_micros", lit(logged_micros))
        max_exprs = [
            F.max("line_seq").alias("last_position"),
            max_invoice_number().alias("last_number"),
            F.max("logged_micros").alias("last_stamp"),
        ]
        if self._table.has_folder(batch_id, series):
            # Files from an interrupted run are reused, so there is no write to observe.
            return timestamped_df, lambda df: _merge_high_water_marks(
                previous_marks, df.agg(*max_exprs).first().asDict()
            )
        observation = Observation()
        observed_df = conform_to_schema(
            timestamped_df, _TIMESTAMPED_LINE_SCHEMA
        ).observe(observation, *max_exprs)
        return observed_df, lambda _: _merge_high_water_marks(
            previous_marks, observation.get
        )


def _merge_high_water_marks(previous_marks: dict, batch_marks: dict) -> dict:
    return {
        key: max(value or 0, previous_marks.get(key, 0))
        for key, value in batch_marks.items()
    }
