"""Audit the manually maintained catalogs against new orders and historical sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tallymart.functions.nulls import all_not_null
from tallymart.functions.text import concat_matching_names
from tallymart.operators.keyed import get_latest_entries, latest_by_key
from tallymart.operators.skew import join_lookup_tables

_CUSTOMER_DETAILS = {
    "name": "customer_name",
    "location": "location",
    "limit": "credit_limit",
}
_PRODUCT_DETAILS = ("product_name", "weight", "price")


def audit_order_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return order lines that would reach the warehouse incomplete, with all their ``problems``."""
    customer_completeness = get_latest_entries(customers, "crm").select(
        "crm", all_not_null(*_CUSTOMER_DETAILS.values()).alias("customer_complete")
    )
    product_completeness = get_latest_entries(products, "product_code").select(
        "product_code", all_not_null(*_PRODUCT_DETAILS).alias("product_complete")
    )
    problems = concat_matching_names(
        {
            "unknown_customer": isnull("customer_complete"),
            "incomplete_customer": ~col("customer_complete"),
            "unknown_product": isnull("product_complete"),
            "incomplete_product": ~col("product_complete"),
            "no_quantity": isnull("quantity"),
            "no_time": isnull("ordered_at"),
        }
    )
    joined = join_lookup_tables(
        orders, crm=customer_completeness, product_code=product_completeness
    )
    return joined.select(*orders.columns, problems.alias("problems")).filter(
        "problems != ''"
    )


def find_customer_catalog_drift(customers: DataFrame, log: DataFrame) -> DataFrame:
    """Return customers whose catalog entry and latest sale differ, or who lack one of the two."""
    attributes = struct(
        *[col(column).alias(name) for name, column in _CUSTOMER_DETAILS.items()]
    )
    catalog_entries = get_latest_entries(
        customers.select("entry_no", "crm", attributes.alias("catalog")), "crm"
    )
    sales = log.filter(isnotnull("crm")).select(
        "line_seq", "crm", attributes.alias("billed")
    )
    status = (
        when(isnull("catalog"), "not_in_catalog")
        .when(isnull("billed"), "never_billed")
        .otherwise("differs")
    )
    comparison_columns = [
        col(source)[name].alias(f"{source}_{name}")
        for source in ("catalog", "billed")
        for name in _CUSTOMER_DETAILS
    ]
    return (
        catalog_entries.join(latest_by_key(sales, ["crm"], ["line_seq"]), "crm", "full")
        .filter(~col("catalog").eqNullSafe(col("billed")))
        .select("crm", status.alias("status"), *comparison_columns)
    )
