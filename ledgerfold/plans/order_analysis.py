"""Order behaviour: late shipments, returning customers, products bought
together, and sales by the category a product had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.money import MONEY, round_ratio
from ledgerfold.operators.sequences import as_of_join
from ledgerfold.plans.maintenance import run_apply_product_versions
from ledgerfold.plans.warehouse import fact_sale_named, warehouse_for
from ledgerfold.session import run_folder
from ledgerfold.sources.tables import Source


def _percentage(part: str, whole: str):
    return round_ratio(F.col(part), F.col(whole), 2, 100, 10)


def late_shipments(src: Source) -> DataFrame:
    """Share of orders shipped after their due day, per ship method and order month.

    The latest correction of an order's ship date counts, even a null one;
    orders that have not shipped are left out. Orders are counted per method id
    before the names are joined, and methods that share a name merge.
    """
    correction = F.max_by(F.struct(F.col("shipdate").cast("timestamp_ntz").alias("shipdate")), F.struct("changedat", "changeid"))
    latest = src.table("shipment_changes").groupBy("salesorderid").agg(correction.alias("correction"))
    shipped = F.when(F.col("correction").isNull(), F.col("shipdate")).otherwise(F.col("correction.shipdate"))
    orders = (src.orders.select("salesorderid", "orderdate", "duedate", "shipdate", "shipmethodid")
              .join(latest, "salesorderid", "left").withColumn("shipped", shipped).where("shipped IS NOT NULL"))
    per_method = (orders.groupBy("shipmethodid", F.date_format("orderdate", "yyyy MM").alias("month"))
                  .agg(F.count("*").alias("orders"), F.count_if(F.to_date("shipped") > F.to_date("duedate")).alias("lateorders")))
    names = src.ship_methods.select("shipmethodid", F.col("name").alias("shipmethod")).distinct()
    return (per_method.join(names, "shipmethodid", "left").groupBy("shipmethod", "month")
            .agg(F.sum("orders").alias("orders"), F.sum("lateorders").alias("lateorders"))
            .withColumn("percentage", _percentage("lateorders", "orders")))


def customer_retention(src: Source) -> DataFrame:
    """Share of customers with a second order within a year of their first day, per month of that day.

    Orders are counted per customer and day first, and only the first two days of
    each customer go on, so a customer with a huge number of orders is no burden.
    """
    days = (src.orders.select("customerid", F.to_date("orderdate").alias("day"))
            .where("customerid IS NOT NULL AND day IS NOT NULL").groupBy("customerid", "day").agg(F.count("*").alias("n")))
    first_days = (days.withColumn("place", F.row_number().over(Window.partitionBy("customerid").orderBy("day")))
                  .where("place <= 2"))
    customers = first_days.groupBy("customerid").agg(
        F.min("day").alias("first"), F.min_by("n", "day").alias("on_first"), F.max(F.when(F.col("place") == 2, F.col("day"))).alias("second"))
    returned = (F.col("on_first") > 1) | (F.col("second") <= F.add_months("first", 12))
    return (customers.groupBy(F.date_format("first", "yyyy MM").alias("month"))
            .agg(F.count("*").alias("customers"), F.count_if(returned).alias("returned"))
            .withColumn("percentage", _percentage("returned", "customers")))


def related_sales(src: Source) -> DataFrame:
    """How many orders hold both of two products, in both directions, and how far that exceeds chance.

    Each order lists a product once, so an order yields at most one pair per two
    products however many lines it has.
    """
    sold = (src.order_lines.select("salesorderid", "productid").distinct()
            .join(src.order_headers.select("salesorderid"), "salesorderid", "left_semi")
            .join(src.products.select("productid"), "productid", "left_semi"))
    sold.write.parquet(path := run_folder(src.spark, "products-by-order"))
    sold = src.spark.read.parquet(path)
    held = sold.groupBy("productid").agg(F.count("*").alias("n"))
    total = sold.agg(F.countDistinct("salesorderid").cast("double").alias("total"))  # one row
    pairs = (sold.withColumnRenamed("productid", "a").join(sold.withColumnRenamed("productid", "b"), "salesorderid")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders"))
             .join(held.select(F.col("productid").alias("a"), F.col("n").alias("n_a")), "a")
             .join(held.select(F.col("productid").alias("b"), F.col("n").alias("n_b")), "b")
             .crossJoin(F.broadcast(total)))
    lift = F.col("orders") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    both = F.array(F.struct(F.col("a").alias("productid"), F.col("b").alias("relatedid"), F.col("n_a").alias("n")),
                   F.struct(F.col("b").alias("productid"), F.col("a").alias("relatedid"), F.col("n_b").alias("n")))
    return (pairs.select("orders", lift.alias("lift"), F.explode(both).alias("x")).select("x.*", "orders", "lift")
            .select("productid", "relatedid", "orders", _percentage("orders", "n").alias("percentage"), "lift"))


def reclassified_sales(facts: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Yearly sales by the category a product had when it was sold and the one it has now.

    Sales are summed per product and order time before they meet the version valid
    then; those before a product's first version belong to it.
    """
    sold = (facts.where("productid IS NOT NULL").select("salesorderid", "productid", "quantity", "revenue")
            .join(orders.select("salesorderid", "orderdate"), "salesorderid")
            .groupBy("productid", "orderdate").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    versions = versions.select(F.col("exid").alias("productid"), "category", F.when(F.col("version") > 1, F.col("fromts")).alias("since"), "tots")
    now = versions.where("tots IS NULL").select("productid", F.col("category").alias("currentcategory"))
    dated = as_of_join(sold, versions.drop("tots"), ["productid"], "orderdate", "since")
    return (dated.groupBy("productid", F.year("orderdate").alias("year"), F.col("version.category").alias("category"))
            .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")).join(now, "productid")
            .groupBy("year", "category", "currentcategory")
            .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("revenue").cast(MONEY).alias("revenue")))


def run_late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Late orders per ship method and month."""
    return late_shipments(Source(spark, folder))


def run_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers per month of their first order."""
    return customer_retention(Source(spark, folder))


def run_related_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together."""
    return related_sales(Source(spark, folder))


def run_reclassified_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales by former and present category."""
    return reclassified_sales(fact_sale_named(warehouse_for(spark, folder)), Source(spark, folder).orders,
                              run_apply_product_versions(spark, folder))
