"""Data quality checks on transaction log values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    percentile,
    when,
)
from pyspark.sql.types import StringType

from tallymart.functions.amounts import sum_or_zero
from tallymart.operators.skew import lookup_join
from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL


def find_total_mismatches(log_df: DataFrame) -> DataFrame:
    """Return lines whose total price or weight does not equal quantity times the unit value."""

    def is_mismatch(column: str, expected: Column) -> Column:
        return expected.isNotNull() & ~expected.eqNullSafe(col(column))

    expected_price = (col("quantity") * col("price")).cast(MONEY_TOTAL)
    expected_weight = (col("quantity") * col("weight")).cast(WEIGHT_TOTAL)
    return log_df.select(
        "line_seq",
        "invoice_number",
        "product_code",
        "total_price",
        expected_price.alias("expected_price"),
        "total_weight",
        expected_weight.alias("expected_weight"),
        is_mismatch("total_price", expected_price).alias("price_wrong"),
        is_mismatch("total_weight", expected_weight).alias("weight_wrong"),
    ).filter("price_wrong OR weight_wrong")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the given columns in a single scan.

    Reports row, null and exact distinct counts and the frequency of the most common value.
    String columns also get an empty string count and a maximum length.
    """
    value, count = col("value"), col("count")
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    # Placeholder rows keep every column in the result even if the table is empty.
    placeholders_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    is_string = col("column_name").isin(
        [name for name in columns if df.schema[name].dataType == StringType()]
    )
    return (
        unpivoted_df.groupBy("column_name", value)
        .count()
        .union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            when(is_string, sum_or_zero(when(value == "", count))).alias("empty_count"),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )


def find_quantity_outliers(
    log_df: DataFrame, min_lines: int = 10, max_score: float = 10.0
) -> DataFrame:
    """Return lines whose quantity is more than ``max_score`` MADs above the product's median.

    The median absolute deviation (MAD) is floored at 1 for scoring. Both medians are exact and
    computed from a quantity frequency table, which stays small even for high-volume products.
    """
    quantity = col("quantity")
    median = col("median_quantity")
    count = col("count")
    lines_df = log_df.filter(isnotnull("product_code") & (quantity > 0)).select(
        "line_seq", "product_code", "quantity"
    )
    product_window = Window.partitionBy("product_code")
    stats_df = (
        lines_df.groupBy("product_code", "quantity")
        .count()
        .withColumn(
            "median_quantity", percentile(quantity, 0.5, count).over(product_window)
        )
        .groupBy("product_code", median)
        .agg(
            percentile(F.abs(quantity - median), 0.5, count).alias("deviation"),
            F.sum("count").alias("line_count"),
        )
        .filter(col("line_count") >= min_lines)
    )
    # A score never exceeds its quantity, so most lines can be filtered out before the join.
    candidates_df = lookup_join(
        lines_df.filter(quantity > max_score), stats_df, ["product_code"], "inner"
    )
    score = (quantity - median) / greatest("deviation", lit(1.0))
    return candidates_df.select(
        *lines_df.columns, median, "deviation", score.alias("score")
    ).filter(col("score") > max_score)
