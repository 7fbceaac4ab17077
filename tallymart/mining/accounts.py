"""Entity resolution for shop accounts, since a shop may reopen under a new CRM code."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from tallymart.functions.amounts import money_sum
from tallymart.operators.components import connected_components
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize


def account_groups(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each account with its group's minimum CRM code, size and total sales.

    Accounts are linked if they ever shared a name, ignoring surrounding spaces and ASCII case.
    Groups are the connected components of that graph. Each account is linked only to the minimum
    CRM code for each of its names, so a common name adds one edge per account rather than per pair.
    """
    normalized_name = translate(trim("customer_name"), ascii_uppercase, ascii_lowercase)
    records = log.select("crm", "customer_name", "total_price").union(
        customers.select("crm", "customer_name", lit(None))
    )
    aliases = materialize(
        records.filter(col("crm") != "")
        .groupBy("crm", "customer_name")
        .agg(F.sum("total_price").alias("amount"))
        .select("crm", normalized_name.alias("name"), "amount")
    )
    account_names = aliases.filter(col("name") != "").select("crm", "name")
    min_crm_by_name = account_names.groupBy("name").agg(
        F.min("crm").alias("first_holder")
    )
    edges = lookup_join(account_names, min_crm_by_name, ["name"]).select(
        "crm", "first_holder"
    )
    components = connected_components(edges).toDF("crm", "root")

    accounts = materialize(
        aliases.groupBy("crm")
        .agg(F.sum("amount").alias("amount"))
        .join(components, "crm", "left")
        .select("crm", coalesce("root", "crm").alias("group_crm"), "amount")
    )
    group_totals = accounts.groupBy("group_crm").agg(
        count("*").alias("group_size"), money_sum("amount").alias("group_amount")
    )
    members = lookup_join(accounts.drop("amount"), group_totals, ["group_crm"])
    return members.select("crm", "group_crm", "group_size", "group_amount")
