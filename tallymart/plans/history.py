"""SCD Type 2 customer dimension: one version per change of name, credit limit or location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import (
    next_value,
    group_sum,
    ordered_scan,
    previous,
    sum_before,
)
from tallymart.operators.star import CUSTOMER
from tallymart.runtime.scratch import materialize
from tallymart.sources.files import overwrite_and_read


def build_customer_versions(log: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive log lines with identical attributes into versions.

    Lines with a null customer column are ignored. A version is valid from ``from_seq``
    (inclusive) to ``to_seq`` (exclusive). The first scan finds the lines that start a version;
    the second scans only those lines and ends each version at the start of the next.
    """
    attributes = struct(*CUSTOMER.values)
    one = lit(1)
    lines = log.filter(all_not_null(*CUSTOMER.columns))
    with_previous = ordered_scan(
        lines.select(*CUSTOMER.columns, "line_seq", "order_date"),
        by=["crm"],
        order_by=["line_seq"],
        before=previous(attributes),
        lines_before=sum_before(one),
        all_lines=group_sum(one),
    )
    version_starts = with_previous.filter(~attributes.eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = ordered_scan(
        materialize(version_starts),
        by=["crm"],
        order_by=["line_seq"],
        versions_before=sum_before(one),
        successor=next_value(struct("line_seq", "lines_before")),
    )
    cumulative_count = coalesce("successor.lines_before", "all_lines")
    return versions.select(
        "crm",
        (col("versions_before") + 1).cast("int").alias("version_no"),
        *CUSTOMER.values,
        col("line_seq").alias("from_seq"),
        col("successor.line_seq").alias("to_seq"),
        col("order_date").alias("from_date"),
        isnull("successor").alias("is_current"),
        (cumulative_count - col("lines_before")).alias("line_count"),
    )


def write_customer_history(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at ``path`` and return it."""
    return overwrite_and_read(build_customer_versions(log), path)
