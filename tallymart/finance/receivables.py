"""Accounts receivable: invoice balances, unmatched payment allocation and customer statements."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallymart.functions.amounts import money_sum
from tallymart.functions.clock import utc_to_local, month_start
from tallymart.functions.labels import decode_invoice_number
from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import ordered_scan, previous, sum_before
from tallymart.operators.skew import SkewAwareLookup
from tallymart.operators.star import INVOICES, get_accepted_log_lines
from tallymart.runtime.concurrency import run_concurrently
from tallymart.runtime.scratch import (
    IterationCheckpoint,
    materialize,
    create_temporary_folder,
)
from tallymart.schemas import MONEY_TOTAL
from tallymart.sources.stores import TableStore

# Aging buckets for outstanding invoices, mapped to their maximum age in days (inclusive).
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "over 90"
UNMATCHED_TABLE = "unmatched_payments"

_INVOICE_JOIN_KEYS = ["invoice_number", "crm"]


def billed_invoices(log: DataFrame) -> DataFrame:
    """Return the log's invoices with a non-null total, keyed by number, date and customer."""
    return INVOICES.of(get_accepted_log_lines(log)).filter(isnotnull("total_amount"))


@dataclass(frozen=True)
class Receivables:
    """Match imported payments to ``billed_invoices``. Payment rows sharing an ID are duplicates.

    A payment with a non-null amount is applied in full to the invoice with the same number and
    customer, or to the earliest one if the number was reused. All other payments are unmatched.
    """

    invoices: DataFrame
    payments: DataFrame

    def balances(self) -> DataFrame:
        """Return each invoice with its exact ``payment_received`` and ``balance``."""
        parsed_payments = self.payments.distinct().withColumn(
            "invoice_number", _referenced_invoice_number()
        )
        payment_totals = parsed_payments.groupBy(*_INVOICE_JOIN_KEYS).agg(
            money_sum("amount").alias("paid")
        )
        # Each (invoice_number, crm) pair has at most one row per date, so there are no ties.
        is_earliest = col("order_date") == F.min("order_date").over(
            Window.partitionBy(*_INVOICE_JOIN_KEYS)
        )
        received = zeroifnull(when(is_earliest, col("paid"))).alias("payment_received")
        joined = self.invoices.join(payment_totals, _INVOICE_JOIN_KEYS, "left").select(
            *self.invoices.columns, received
        )
        return joined.withColumn(
            "balance", col("total_amount") - col("payment_received")
        )

    def unmatched_payments(self) -> DataFrame:
        """Return deduplicated payments that match no invoice, with their original values."""
        parsed_payments = self.payments.withColumn(
            "number", _referenced_invoice_number()
        )
        invoice_keys = self.invoices.select(
            col("invoice_number").alias("number"), "crm"
        )
        unmatched = SkewAwareLookup(parsed_payments, ["number", "crm"]).join(
            invoice_keys, "left_anti"
        )
        return unmatched.select(*self.payments.columns).distinct()


def _referenced_invoice_number() -> Column:
    return when(isnotnull("amount"), decode_invoice_number(col("invoice_number")))


def add_aging_buckets(balances: DataFrame, as_of: date) -> DataFrame:
    """Cast balances to the warehouse invoice schema and add ``age_days`` and ``age_bucket``."""
    age_days = datediff(lit(as_of), "order_date")
    balance = col("balance")
    bucket = when(balance == 0, "settled").when(balance < 0, "credit")
    for name, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, name)
    return balances.select(
        *(col(field.name).cast(field.dataType) for field in INVOICES.warehouse_schema),
        age_days.alias("age_days"),
        bucket.otherwise(OLDEST_BUCKET).alias("age_bucket"),
    )


def write_balances(
    log: DataFrame, payments: DataFrame, store: TableStore, as_of: date
) -> DataFrame:
    """Overwrite the invoice dimension and unmatched payments table, then return the dimension."""
    with create_temporary_folder(store.spark) as temp_dir:
        ledger = Receivables(materialize(billed_invoices(log), temp_dir), payments)
        tables = {
            INVOICES.warehouse_name: add_aging_buckets(ledger.balances(), as_of),
            UNMATCHED_TABLE: ledger.unmatched_payments(),
        }
        prepare_tasks = [
            partial(store.prepare, name, df, temp_dir) for name, df in tables.items()
        ]
        run_concurrently(store.spark, run_concurrently(store.spark, prepare_tasks))
    return store.read(INVOICES.warehouse_name)


def allocate_unmatched(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each customer's unmatched payments to their open invoices in FIFO order.

    Each row is the ``amount`` allocated from one payment to one invoice. Unallocated payment
    amounts have a null invoice, and unpaid invoice amounts have a null payment.

    Debts and credits are each converted to consecutive intervals of their running total. Every
    interval boundary starts an output row that extends to the next boundary. This takes two sorts
    and avoids a per-customer cross join of debts and credits.
    """
    checkpoint = IterationCheckpoint()
    amount = col("amount")
    start = col("start")
    ledger = Receivables(checkpoint.advance(billed_invoices(log)), payments)
    debts = ledger.balances().select(*INVOICES.keys, col("balance").alias("amount"))
    credits = ledger.unmatched_payments().select(
        "crm", "payment_id", "paid_at", "amount"
    )
    entries = debts.unionByName(credits, allowMissingColumns=True)
    entries = entries.filter(isnotnull("crm") & (amount > 0)).withColumns(
        {"is_debt": isnull("payment_id"), "untimed": isnull("paid_at")}
    )
    sort_keys = ["order_date", "invoice_number", "untimed", "paid_at", "payment_id"]
    entries = checkpoint.advance(entries)
    intervals = ordered_scan(
        entries, ["crm", "is_debt"], sort_keys, before=sum_before(amount)
    )

    end = (col("before") + amount).alias("end")
    is_debt = col("is_debt")
    is_start = start == col("before")
    endpoints = intervals.withColumn("start", explode(array("before", end)))
    boundaries = endpoints.groupBy("crm", "start").agg(
        F.max(
            when(is_start & is_debt, struct("invoice_number", "order_date", end))
        ).alias("debt"),
        F.max(when(is_start & ~is_debt, struct("payment_id", end))).alias("credit"),
    )
    previous_entries = {
        f"earlier_{side}": previous(col(side)) for side in ("debt", "credit")
    }
    segments = ordered_scan(
        checkpoint.advance(boundaries), ["crm"], ["start"], **previous_entries
    )

    def get_active_entry(side: str) -> Column:
        latest = coalesce(side, f"earlier_{side}")
        return when(latest["end"] > start, latest)

    debt = get_active_entry("debt")
    credit = get_active_entry("credit")
    return segments.filter(debt.isNotNull() | credit.isNotNull()).select(
        "crm",
        credit["payment_id"].alias("payment_id"),
        debt["invoice_number"].alias("invoice_number"),
        debt["order_date"].alias("order_date"),
        (least(debt["end"], credit["end"]) - start).cast(MONEY_TOTAL).alias("amount"),
    )


def monthly_statements(log: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's monthly opening and closing balances and amounts invoiced and paid.

    Months use local time. All payments with a customer, timestamp and amount are included, matched
    or not. Months with no activity get a statement while the balance is non-zero, up to the month
    of ``as_of``.
    """
    month = col("month_start")
    closing_balance = col("closing_balance")
    invoiced = billed_invoices(log).select(
        "crm", month_start(col("order_date")).alias("month_start"), "total_amount"
    )
    payment_date = utc_to_local(col("paid_at")).cast("date")
    paid = (
        payments.filter(all_not_null("crm", "paid_at", "amount"))
        .drop("invoice_number")
        .distinct()
    )
    paid = paid.select("crm", month_start(payment_date).alias("month_start"), "amount")
    monthly_totals = (
        invoiced.unionByName(paid, allowMissingColumns=True)
        .groupBy("crm", "month_start")
        .agg(
            money_sum("total_amount").alias("invoiced"),
            money_sum("amount").alias("paid"),
        )
    )

    window = Window.partitionBy("crm").orderBy(month)
    last_month = least(
        add_months(lead(month).over(window), -1), month_start(lit(as_of))
    )
    monthly_totals = monthly_totals.withColumns(
        {
            "closing_balance": F.sum(col("invoiced") - col("paid")).over(window),
            "quiet": greatest(months_between(last_month, month).cast("int"), lit(0)),
        }
    )
    month_offsets = sequence(
        lit(0), when(closing_balance != 0, col("quiet")).otherwise(0)
    )
    has_activity = col("later") == 0
    invoiced, paid = (
        when(has_activity, col(c)).otherwise(0) for c in ("invoiced", "paid")
    )
    amount_columns = {
        "opening_balance": closing_balance - invoiced + paid,
        "invoiced": invoiced,
        "paid": paid,
        "closing_balance": closing_balance,
    }
    return monthly_totals.withColumn("later", explode(month_offsets)).select(
        "crm",
        add_months(month, "later").alias("month_start"),
        *(
            value.cast(MONEY_TOTAL).alias(name)
            for name, value in amount_columns.items()
        ),
    )
