"""Convert between source invoice labels (``INV00012``) and star schema invoice numbers (12)."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, repeat, substr, when

# Label format: a fixed prefix followed by a number zero-padded to at least LABEL_DIGITS digits.
LABEL_PREFIX = "INV"
LABEL_DIGITS = 5


def format_invoice_number(number: Column) -> Column:
    """Format an invoice number as a label. Long numbers are not truncated and null stays null."""
    digits = number.cast("string")
    padding = repeat(lit("0"), LABEL_DIGITS - length(digits))
    return concat(lit(LABEL_PREFIX), padding, digits)


def decode_invoice_number(label: Column) -> Column:
    """Parse a label (optional prefix plus digits) as a bigint; null if malformed or too large."""
    after_prefix = substr(label, lit(len(LABEL_PREFIX) + 1))
    digits = when(label.startswith(LABEL_PREFIX), after_prefix).otherwise(label)
    return when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
