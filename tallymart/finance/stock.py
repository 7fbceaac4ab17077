"""Stock on hand and FIFO gross margin, computed from stock receipts and sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, lit, unix_date, zeroifnull
from pyspark.sql.types import DecimalType

from tallymart.functions.amounts import money_sum, safe_ratio, sum_or_zero
from tallymart.functions.clock import month_start
from tallymart.functions.nulls import all_not_null
from tallymart.operators.as_of import as_of_join
from tallymart.operators.ordered import ordered_scan, sum_before
from tallymart.runtime.scratch import materialize, create_temporary_folder

DEMAND_DAYS = 28

_COST_TYPE = DecimalType(38, 2)


def _filter_valid_sales(log: DataFrame) -> DataFrame:
    return log.filter(all_not_null("product_code", "order_date", "quantity"))


def stock_on_hand(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return closing stock and days of cover per product for each day with a stock movement.

    Stock starts at 0 and may go negative. Demand is the moving average over ``DEMAND_DAYS`` days,
    and ``days_of_cover`` is null when there is no demand. Movements are pre-aggregated by day, so
    even high-volume products have few rows to sort.
    """
    valid_receipts = receipts.filter(
        all_not_null("product_code", "received_date", "quantity")
    )
    movements = valid_receipts.select(
        "product_code", "received_date", "quantity", lit(0)
    ).union(
        _filter_valid_sales(log).select(
            "product_code", "order_date", lit(0), "quantity"
        )
    )
    daily_totals = (
        movements.toDF("product_code", "stock_date", "received", "sold")
        .groupBy("product_code", "stock_date")
        .agg(
            F.sum("received").alias("units_received"), F.sum("sold").alias("units_sold")
        )
    )
    window = Window.partitionBy("product_code").orderBy("day")
    stock = F.sum(col("units_received") - col("units_sold")).over(window)
    demand = (
        F.sum("units_sold").over(window.rangeBetween(1 - DEMAND_DAYS, 0)) / DEMAND_DAYS
    )
    daily_totals = daily_totals.withColumn("day", unix_date("stock_date"))
    daily_totals = daily_totals.withColumns(
        {"stock_on_hand": stock, "daily_demand": demand}
    ).drop("day")
    days_of_cover = safe_ratio(greatest("stock_on_hand", lit(0)), col("daily_demand"))
    return daily_totals.withColumn("days_of_cover", days_of_cover)


def gross_margin(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return monthly revenue, FIFO cost of sales, gross margin and stock value per product.

    At each month end, cumulative sales net of returns consume the earliest units received. Returns
    therefore reverse cost, and ``uncosted_units`` are costed once their stock arrives. The cost of
    the first n units is derived from the lot containing the nth unit. An as-of join finds that lot,
    which avoids joining each month to all of a product's lots.
    """
    quantity = col("quantity")
    lot_cost = col("quantity") * col("unit_cost")
    is_valid_lot = all_not_null("product_code", "received_date", "unit_cost") & (
        quantity > 0
    )
    lots = receipts.filter(is_valid_lot)
    purchases = lots.select(
        "product_code",
        month_start(col("received_date")).alias("month_start"),
        quantity.alias("received"),
        lot_cost.alias("spent"),
    )
    sale_month = month_start(col("order_date")).alias("month_start")
    sales = _filter_valid_sales(log).select(
        "product_code", sale_month, quantity, "total_price"
    )
    monthly_totals = (
        purchases.unionByName(sales, allowMissingColumns=True)
        .groupBy("product_code", "month_start")
        .agg(
            sum_or_zero(quantity).alias("units_sold"),
            money_sum("total_price").alias("revenue"),
            sum_or_zero("received").alias("received"),
            sum_or_zero("spent").alias("spent"),
        )
    )
    window = Window.partitionBy("product_code").orderBy("month_start")
    cumulative_sold = greatest(F.sum("units_sold").over(window), lit(0))
    consumed = least(cumulative_sold, F.sum("received").over(window))
    cumulative_spend = F.sum("spent").over(window)
    monthly_totals = monthly_totals.withColumns(
        {
            "unit": consumed,
            "uncosted_units": cumulative_sold - consumed,
            "spent": cumulative_spend,
        }
    )

    prefix_sums = {
        "first_unit": sum_before(quantity),
        "cost_before": sum_before(lot_cost),
    }
    fifo_lots = ordered_scan(
        lots, ["product_code"], ["received_date", "receipt_id"], **prefix_sums
    )
    fifo_lots = fifo_lots.select(
        "product_code", col("first_unit").alias("unit"), *prefix_sums, "unit_cost"
    )
    with create_temporary_folder(log.sparkSession) as temp_dir:
        monthly_totals, fifo_lots = materialize(monthly_totals), materialize(
            fifo_lots, temp_dir
        )
        costed = as_of_join(
            monthly_totals, fifo_lots, ["product_code"], "unit", "first_unit"
        )

    partial_lot_cost = (col("unit") - col("first_unit")).cast("int") * col("unit_cost")
    cumulative_cost = zeroifnull(col("cost_before") + partial_lot_cost)
    cost_of_sales = cumulative_cost - zeroifnull(lag(cumulative_cost).over(window))
    return costed.select(
        "product_code",
        "month_start",
        "units_sold",
        "revenue",
        cost_of_sales.cast(_COST_TYPE).alias("cost_of_sales"),
        (col("revenue") - cost_of_sales).cast(_COST_TYPE).alias("gross_margin"),
        (col("spent") - cumulative_cost).cast(_COST_TYPE).alias("stock_value"),
        "uncosted_units",
    )
