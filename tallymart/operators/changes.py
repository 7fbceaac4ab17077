"""Route, unwrap and extract row images from the source database's CDC events."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from tallymart.functions.clock import MICROS_PER_MILLI, from_epoch_micros
from tallymart.operators.messages import encode_lines
from tallymart.schemas import SALES_SCHEMA, SALES_TABLE, SOURCE_SERVER

# CDC operation codes.
INSERT = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"

SALES_SOURCES = ((SALES_SCHEMA, SALES_TABLE),)


def is_from_tables(tables: Iterable[tuple[str, str]] = SALES_SOURCES) -> Column:
    """Return true for events from the given (schema, table) pairs and false otherwise."""
    schema = col("source.schema")
    table = col("source.table")
    return reduce(or_, (schema.eqNullSafe(s) & table.eqNullSafe(t) for s, t in tables))


def topic_name(server: str = SOURCE_SERVER) -> Column:
    """Build an event's topic name, ``server.schema.table``, or null if its source is missing."""
    return concat(lit(f"{server}."), "source.schema", lit("."), "source.table")


def has_new_row() -> Column:
    """Return true for inserts, snapshot reads and updates that have an after image."""
    return col("op").isin(INSERT, SNAPSHOT_READ, UPDATE) & isnotnull("after")


def has_old_row() -> Column:
    """Return true for updates and deletes that have a before image."""
    return col("op").isin(UPDATE, DELETE) & isnotnull("before")


def select_tables(
    events: DataFrame,
    tables: Iterable[tuple[str, str]] = SALES_SOURCES,
    server: str = SOURCE_SERVER,
) -> DataFrame:
    """Filter events to the captured tables and add a ``topic`` column."""
    return events.filter(is_from_tables(tables)).withColumn("topic", topic_name(server))


def unwrap_events(events: DataFrame) -> DataFrame:
    """Flatten each event to its after image and ``lsn``, dropping deletes and tombstones.

    The result is append-only: updates appear as additional rows and deleted rows are never
    retracted. Use ``row_images`` for consumers that need to apply updates and deletes.
    """
    passthrough_cols = [
        name
        for name in events.columns
        if name not in ("op", "source", "before", "after")
    ]
    return events.filter(has_new_row()).select(
        *passthrough_cols, "source.lsn", "after.*"
    )


def change_messages(events: DataFrame) -> DataFrame:
    """Convert CDC events to sales topic records, keeping each event's ``lsn``.

    Capture time and LSN determine arrival order; each defaults to 0 when missing.
    LSNs are not unique, so the destination topic assigns the final offsets.
    """
    captured_micros = try_multiply(col("ts_ms"), lit(MICROS_PER_MILLI))
    sent_at = from_epoch_micros(zeroifnull(captured_micros))
    lines = unwrap_events(select_tables(events))
    return encode_lines(lines, col("topic"), zeroifnull("lsn"), sent_at, "lsn")


def row_images(events: DataFrame) -> DataFrame:
    """Explode events to one row per ``image``, with ``sign`` 1 for after and -1 for before."""

    def build_signed_image(has_image: Column, image_col: str, sign: int) -> Column:
        return when(
            has_image, struct(col(image_col).alias("image"), lit(sign).alias("sign"))
        )

    images = array(
        build_signed_image(has_new_row(), "after", 1),
        build_signed_image(has_old_row(), "before", -1),
    )
    return events.select("*", inline(images)).filter(isnotnull("sign"))
