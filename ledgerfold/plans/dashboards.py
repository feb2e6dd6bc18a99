"""The datasets behind the sales dashboards.

Each dataset is a warehouse report reshaped for a chart: a fixed member
order, a seller-country breakdown, a filtered share, renamed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions import calendar as C
from ledgerfold.functions.money import MONEY
from ledgerfold.plans import reports as R
from ledgerfold.plans.dimensions import NO_COUNTRY
from ledgerfold.plans.warehouse import Warehouse, warehouse_for

DEFAULT_CATEGORY_ORDER = ("Cycles", "Components", "Apparel", "Gear", "no category")


def sort_by_members(df: DataFrame, col: str, members: list[str] | tuple[str, ...]) -> Column:
    """A sort key placing ``col`` in the given member order, unknown members last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in members]), F.col(col))
    return F.when(pos == 0, F.lit(len(members) + 1)).otherwise(pos)


def dash_category_trend(wh: Warehouse, order: tuple[str, ...] = DEFAULT_CATEGORY_ORDER) -> DataFrame:
    """Revenue by category and year in a given category order."""
    base = R.revenue_by_category_year(wh).select("category", "year", F.col("totrevenue").alias("revenue"))
    return base.orderBy(sort_by_members(base, "category", order), "category", "year")


def dash_top_stores(wh: Warehouse, category: str = R.DEFAULT_CATEGORY, min_qty: int = 200, k: int = 30) -> DataFrame:
    """Top real stores by units of a category, with each store's seller country."""
    units = R._units_by_customer(wh, category, [])
    reps = (wh.salesperson.where(F.col("exid").isNotNull())
            .join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
            .select("salespersonid", "country"))
    per = (units.join(R._stores(wh), "customerid", "inner")
           .join(reps, "salespersonid", "left")
           .withColumn("country", F.coalesce("country", F.lit(NO_COUNTRY)))
           .groupBy("store", "country").agg(F.sum("q").cast("long").alias("bikesold"))
           .where(F.col("bikesold") >= min_qty))
    return per.orderBy(F.col("bikesold").desc(), "store", "country").limit(k)


def dash_top_stores_per_country(wh: Warehouse, category: str = R.DEFAULT_CATEGORY, min_qty: int = 200,
                                k: int = 30) -> DataFrame:
    """How many of the top stores each seller country has."""
    return (dash_top_stores(wh, category, min_qty, k)
            .groupBy("country").agg(F.count(F.lit(1)).alias("stores"))
            .orderBy(F.col("stores").desc(), "country"))


def dash_shipmethod_share(wh: Warehouse, method: str = "SEA CARGO 5") -> DataFrame:
    """One ship method's share of units per country; shares are taken over all methods first."""
    return R.shipmethod_share(wh).where(F.col("shipmethod") == method)


def dash_top_products(wh: Warehouse, category: str = R.DEFAULT_CATEGORY, n: int = 3) -> DataFrame:
    """The top products of a category per year, by units."""
    return R.top_products_per_year(wh, category, n).withColumnRenamed("bikesold", "quantitysold")


def dash_weekday_revenue(wh: Warehouse) -> DataFrame:
    """Absolute revenue per weekday, numbered from Sunday = 0, listed Monday first."""
    per = wh.salebycountry.groupBy("dateid").agg(F.sum("revenue").alias("r"))
    days = R._days(wh)
    out = (per.join(days, "dateid", "left")
           .groupBy(C.weekday_from_sunday("saledate").alias("dayofweeknum"))
           .agg(F.sum("r").cast(MONEY).alias("totrevenue"), F.first("saledate").alias("_d")))
    return (out.orderBy((F.col("dayofweeknum") + 6) % 7)
            .select("dayofweeknum", C.weekday_long_lower("_d").alias("dayofweek"), "totrevenue"))


def _wh(fn):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, sf_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


run_dash_category_trend = _wh(dash_category_trend)
run_dash_top_stores = _wh(dash_top_stores)
run_dash_top_stores_per_country = _wh(dash_top_stores_per_country)
run_dash_shipmethod_share = _wh(dash_shipmethod_share)
run_dash_top_products = _wh(dash_top_products)
run_dash_weekday_revenue = _wh(dash_weekday_revenue)
