"""Questions that need sales in order: customer histories and ranks, unusual quantities
and the distribution of line revenue.

All of them split busy customers and products over many tasks (``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.money import MONEY, WHOLE, cents, round_ratio
from ledgerfold.operators.sequences import preceding, running, values_at
from ledgerfold.plans.warehouse import Warehouse, warehouse_for
from ledgerfold.sources.tables import Source

PERCENTILES = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)


def _with_account(sums: DataFrame, wh: Warehouse) -> DataFrame:
    """Sums per customer member with the account's id in place of the member's key."""
    accounts = wh.customer.select(F.col("customerid").alias("_key"), F.col("exid").alias("account"))
    return sums.join(accounts, F.col("customerid") == F.col("_key")).drop("_key", "customerid").withColumnRenamed("account", "customerid")


def customer_order_history(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Every order with its place among its customer's orders, the days since the one before and the revenue so far.

    Orders without lines count and have no revenue.
    """
    per_order = (wh.sale.where("customerid IS NOT NULL").groupBy("salesorderid", "customerid")
                 .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    placed = (_with_account(per_order, wh).join(orders.select("salesorderid", "orderdate"), "salesorderid")
              .withColumn("one", F.lit(1).cast("long")))
    told = running(placed, ["customerid"], ["orderdate", "salesorderid"],
                   {"ordernumber": "one", "runningrevenue": "revenue"}, {"previous": "orderdate"})
    return told.select("salesorderid", "customerid", "ordernumber",
                       F.datediff(F.to_date("orderdate"), F.to_date("previous")).alias("dayssinceprevious"),
                       "revenue", F.col("runningrevenue").cast(MONEY).alias("runningrevenue"))


def customer_revenue_ranking(wh: Warehouse) -> DataFrame:
    """All customers by revenue, with the share of all revenue up to each rank.

    Distinct revenues are ranked, each with its number of customers, so equal
    revenues share a position wherever the ranges are cut.
    """
    customers = _with_account(wh.sale.where("customerid IS NOT NULL AND revenue IS NOT NULL").groupBy("customerid")
                              .agg(F.sum("revenue").cast(MONEY).alias("revenue")), wh)
    values = (customers.groupBy("revenue").agg(F.count("*").alias("n")).withColumn("falling", -F.col("revenue"))
              .withColumn("amount", cents("revenue") * F.col("n")))
    ranked = running(values, [], ["falling"], {"up_to": "n", "sum_up_to": "amount"})
    whole = customers.agg(F.sum(cents("revenue")).cast(WHOLE).alias("whole"))  # one row
    ranked = ranked.crossJoin(F.broadcast(whole)).select(
        "revenue", (F.col("up_to") - F.col("n") + 1).alias("position"), round_ratio(F.col("sum_up_to"), F.col("whole"), 2, 100).alias("percentage"))
    return customers.join(ranked, "revenue").select("customerid", "revenue", "position", "percentage")


def unusual_quantities(wh: Warehouse, orders: DataFrame, n_before: int = 20, factor: int = 5) -> DataFrame:
    """Sales of more than ``factor`` times the mean quantity of the product's ``n_before`` sales before.

    A sale with fewer sales before it is never listed.
    """
    products = wh.product.select(F.col("productid").alias("_key"), F.col("exid").alias("product"))
    sales = (wh.sale.where("productid IS NOT NULL AND quantity >= 1").select("salesorderid", "salesorderdetailid", "productid", "quantity")
             .join(products, F.col("productid") == F.col("_key")).join(orders.select("salesorderid", "orderdate"), "salesorderid")
             .select("salesorderid", "salesorderdetailid", F.col("product").alias("productid"), "quantity", "orderdate"))
    recent = preceding(sales, ["productid"], ["orderdate", "salesorderid", "salesorderdetailid"], n_before, {"units": "quantity"})
    return (recent.where((F.col("n_before") == n_before) & (F.col("quantity") * n_before > factor * F.col("units")))
            .select("salesorderid", "salesorderdetailid", "productid", "quantity",
                    round_ratio(F.col("units"), F.lit(n_before), 2, precision=10).alias("usualquantity")))


def line_revenue_quantiles(wh: Warehouse, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """The revenue per line at each percentile: always one of the values, null without any."""
    amounts = wh.sale.where("revenue IS NOT NULL").select(cents("revenue").alias("amount"))
    n = amounts.count()
    found = values_at(amounts, "amount", [max(1, -(-p * n // 100)) for p in percentiles]) or [None] * len(percentiles)
    rows = wh.spark.createDataFrame([(p, None if v is None else str(v)) for p, v in zip(percentiles, found)], "percentile int, amount string")
    return rows.select("percentile", (F.col("amount").cast(WHOLE) / 100).cast(MONEY).alias("revenue"))


def run_customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every order in the history of its customer."""
    return customer_order_history(warehouse_for(spark, folder), Source(spark, folder).orders)


def run_customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All customers by revenue."""
    return customer_revenue_ranking(warehouse_for(spark, folder))


def run_unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with far more units than the product's recent sales."""
    return unusual_quantities(warehouse_for(spark, folder), Source(spark, folder).orders)


def run_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of the revenue per order line."""
    return line_revenue_quantiles(warehouse_for(spark, folder))
