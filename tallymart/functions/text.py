"""String expressions for UTF-8 decoding and comma-separated audit findings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, try_validate_utf8, when


def utf8_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8 without altering them, or return null if they are invalid."""
    return try_validate_utf8(raw_bytes.cast("string"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in order, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the given columns that are null."""
    return concat_matching_names({name: isnull(name) for name in sorted(columns)})
