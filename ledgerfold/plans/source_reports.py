"""Reports answered straight from the operational tables, without the warehouse.

They serve as an independent second answer to the warehouse reports: line
revenue is summed unrounded and rounded once per group, products without a
category form a NULL category, and stores and salespeople are identified by
their ids rather than their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import ntz
from ledgerfold.functions.money import line_revenue, round_money
from ledgerfold.plans.dimensions import full_name
from ledgerfold.sources.tables import Source, orders_with_lines

DEFAULT_CATEGORY = "Cycles"


def source_lines(src: Source, keep_orders_without_lines: bool = False) -> DataFrame:
    """Order lines joined to their order, copies collapsed, with unrounded revenue.

    Columns: salesorderid, orderdate, year, customerid, territoryid,
    shiptoaddressid, shipmethodid, currency, productid, orderqty, revenue.
    Lines of unknown orders are dropped; orders without lines are kept (with
    NULL line columns) only when asked.
    """
    h = src.orders.select("salesorderid", "orderdate", "customerid", "territoryid", "shiptoaddressid",
                          "shipmethodid", "currencyrateid")
    lines = src.lines.select("salesorderid", "productid", "orderqty", "unitprice", "unitpricediscount")
    rates = src.rate_quotes.select(F.col("currencyrateid").alias("_rid"), "tocurrencycode", "averagerate")
    joined = (orders_with_lines(h, lines, keep_orders_without_lines, src.order_headers, src.order_lines)
              .join(rates, F.col("currencyrateid") == F.col("_rid"), "left"))
    return joined.select(
        "salesorderid", "orderdate", F.year("orderdate").alias("year"), "customerid", "territoryid",
        "shiptoaddressid", "shipmethodid",
        F.coalesce(F.col("tocurrencycode"), F.lit("USD")).alias("currency"),
        "productid", "orderqty",
        line_revenue("unitprice", "unitpricediscount", "orderqty", "averagerate").alias("revenue"))


def _with_category(lines: DataFrame, src: Source) -> DataFrame:
    cats = src.products.select("productid", "category")
    return lines.join(cats, "productid", "left")


def src_category_revenue_in_year(src: Source, year: int = 2021, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Revenue of one category in one order year (one row, NULL when none)."""
    lines = _with_category(source_lines(src).where(F.col("year") == year), src)
    return lines.where(F.col("category") == category).agg(round_money(F.sum("revenue")).alias("revenue"))


def src_revenue_by_category_year(src: Source) -> DataFrame:
    """Revenue per category and order year; uncategorised lines form a NULL category."""
    lines = _with_category(source_lines(src), src)
    return (lines.groupBy("category", "year").agg(round_money(F.sum("revenue")).alias("revenue"))
            .orderBy(F.col("category").asc_nulls_last(), "year"))


def src_products_in_week(src: Source, country: str = "Valdoria",
                         start: dt.datetime = dt.datetime(2021, 12, 18),
                         end: dt.datetime = dt.datetime(2021, 12, 25), min_revenue: float = 1500) -> DataFrame:
    """Products whose revenue in one sales-territory country over a period reaches a threshold."""
    terr = src.territories.where(F.col("countryname") == country).select("territoryid")
    lines = (source_lines(src).where(F.col("orderdate").between(ntz(start), ntz(end)))
             .join(terr, "territoryid", "left_semi"))
    per = lines.groupBy("productid").agg(F.sum("revenue").alias("r")).where(F.col("r") >= F.lit(min_revenue))
    return (per.join(src.products.select("productid", "name"), "productid", "left")
            .select("productid", "name").orderBy("productid"))


def _address_labels(src: Source) -> DataFrame:
    """Ship-to label per address: the city as stored, ', ', the province code without trailing blanks."""
    p = src.provinces.select("stateprovinceid", "stateprovincecode")
    return (src.addresses.select("addressid", "city", "stateprovinceid")
            .join(p, "stateprovinceid", "inner")
            .select("addressid", F.concat(F.col("city"), F.lit(", "), F.rtrim("stateprovincecode")).alias("label")))


def src_cities_with_bulk_day(src: Source, product: str | None = None, year: int = 2021, min_qty: int = 8,
                             product_id: int = 777) -> DataFrame:
    """Ship-to cities where a named product sold at least ``min_qty`` at one order time in a year."""
    prods = src.products
    if product is None:
        named = prods.where(F.col("productid") == product_id).select("name")
        keys = prods.join(named, "name", "left_semi").select("productid")
    else:
        keys = prods.where(F.col("name") == product).select("productid")
    lines = (source_lines(src).where(F.col("year") == year)
             .join(keys, "productid", "left_semi")
             .groupBy("shiptoaddressid", "orderdate").agg(F.sum("orderqty").alias("q")))
    per = (lines.join(_address_labels(src), F.col("shiptoaddressid") == F.col("addressid"), "inner")
           .groupBy("label", "orderdate").agg(F.sum("q").alias("q"))
           .where(F.col("q") >= min_qty))
    return per.select(F.col("label").alias("city")).distinct().orderBy("city")


def src_revenue_by_currency_year(src: Source) -> DataFrame:
    """Revenue per order currency and year; orders without a rate count as USD."""
    lines = source_lines(src, keep_orders_without_lines=True)
    return (lines.groupBy("currency", "year").agg(round_money(F.sum("revenue")).alias("revenue"))
            .orderBy("currency", "year"))


def src_quantity_by_country_shipmethod(src: Source) -> DataFrame:
    """Units per ship-to country and ship method; unknown addresses, provinces or methods drop."""
    lines = (source_lines(src, keep_orders_without_lines=True)
             .groupBy("shiptoaddressid", "shipmethodid").agg(F.sum("orderqty").alias("q")))
    geo = (src.addresses.select("addressid", "stateprovinceid")
           .join(src.provinces.select("stateprovinceid", "countryname"), "stateprovinceid", "inner"))
    sm = src.ship_methods.select("shipmethodid", F.col("name").alias("shipmethodname"))
    return (lines.join(geo, F.col("shiptoaddressid") == F.col("addressid"), "inner")
            .join(sm, "shipmethodid", "inner")
            .groupBy("countryname", "shipmethodname").agg(F.sum("q").cast("long").alias("quantity")))


def _store_lines(src: Source, category: str) -> DataFrame:
    """Lines of a category whose customer's current store and that store's rep both exist."""
    cats = src.products.where(F.col("category") == category).select("productid")
    per_customer = (source_lines(src).join(cats, "productid", "left_semi")
                    .groupBy("customerid", "year").agg(F.sum("orderqty").alias("q")))
    stores = (src.current_buyers.select("customerid", "storeid")
              .join(src.storefronts.select(F.col("businessentityid").alias("storeid"), F.col("name").alias("store"),
                                           F.col("salespersonid").alias("repid")), "storeid", "inner")
              .join(src.sales_reps.select(F.col("businessentityid").alias("repid"),
                                          full_name(F.col("firstname"), F.col("lastname")).alias("fullname")),
                    "repid", "inner"))
    return per_customer.join(stores, "customerid", "inner")


def src_salesperson_units(src: Source, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Units of a category per year and salesperson (by rep id) of the customer's store."""
    return (_store_lines(src, category).groupBy("year", "repid", "fullname")
            .agg(F.sum("q").cast("long").alias("bikesold"))
            .select("year", "fullname", "bikesold").orderBy("year", F.col("bikesold").desc()))


def src_store_units_by_year(src: Source, category: str = DEFAULT_CATEGORY, min_qty: int = 200) -> DataFrame:
    """Stores (by id) whose yearly units of a category reach ``min_qty``."""
    return (_store_lines(src, category).groupBy("year", "storeid", "store")
            .agg(F.sum("q").cast("long").alias("bikesold"))
            .where(F.col("bikesold") >= min_qty).select("year", "store", "bikesold").orderBy("year", "store"))


def src_store_units(src: Source, category: str = DEFAULT_CATEGORY, min_qty: int = 200) -> DataFrame:
    """Stores (by id) whose all-time units of a category reach ``min_qty``, most first."""
    return (_store_lines(src, category).groupBy("storeid", "store")
            .agg(F.sum("q").cast("long").alias("bikesold"))
            .where(F.col("bikesold") >= min_qty).select("store", "bikesold")
            .orderBy(F.col("bikesold").desc(), "store"))


def _src(fn):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(Source(spark, sf_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


run_src_category_revenue_in_year = _src(src_category_revenue_in_year)
run_src_revenue_by_category_year = _src(src_revenue_by_category_year)
run_src_products_in_week = _src(src_products_in_week)
run_src_cities_with_bulk_day = _src(src_cities_with_bulk_day)
run_src_revenue_by_currency_year = _src(src_revenue_by_currency_year)
run_src_quantity_by_country_shipmethod = _src(src_quantity_by_country_shipmethod)
run_src_salesperson_units = _src(src_salesperson_units)
run_src_store_units_by_year = _src(src_store_units_by_year)
run_src_store_units = _src(src_store_units)
