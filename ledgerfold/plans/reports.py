"""Analytical reports over the warehouse.

Each report reads the aggregate it names (YC = sales by year and category,
SC = sales by country, or the fact), joins only the dimensions it needs and
sums before joining wherever a dimension only relabels a key. Rankings keep
ties (``rank``), and rank filters let Spark trim every partition to its own
top rows before any exchange, so no ranking gathers a whole table in one
task. Shares and means are rounded with exact integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions import calendar as C
from ledgerfold.functions.money import MONEY, cents, round_ratio
from ledgerfold.plans.dimensions import NO_SALESPERSON, NO_STORE, date_key
from ledgerfold.plans.warehouse import Warehouse, warehouse_for

DEFAULT_CATEGORY = "Cycles"
DEFAULT_COUNTRY = "Federated Shores"
DEFAULT_YEAR = 2021


# ------------------------------------------------------------ helpers

def _days(wh: Warehouse) -> DataFrame:
    return wh.datet.select("dateid", F.to_date("datets").alias("saledate"),
                           F.year("datets").alias("year"), "month")


def _years(wh: Warehouse) -> DataFrame:
    return wh.year.select("yearid", "year")


def _category_key(wh: Warehouse, category: str) -> DataFrame:
    return wh.category.where(F.col("category") == category).select("categoryid")


def _stores(wh: Warehouse) -> DataFrame:
    """customer key -> store name, for customers of real stores."""
    return (wh.customer.where(F.col("store").isNotNull() & (F.col("store") != NO_STORE))
            .select("customerid", "store", "salespersonid"))


def _country_key(wh: Warehouse, country: str) -> DataFrame:
    return wh.country.where(F.col("name") == country).select("countryid")


def _year_range(wh: Warehouse, year: int):
    """Fact rows of one year: the day-key range, plus the year key where the
    fact is stored by year (whole folders of other years are skipped)."""
    lo = date_key(F.lit(dt.date(year, 1, 1)), wh.calendar_start)
    hi = date_key(F.lit(dt.date(year, 12, 31)), wh.calendar_start)
    cond = F.col("dateid").between(lo, hi)
    if "yearid" in wh.sale.columns:
        cond = cond & (F.col("yearid") == F.lit(year - wh.calendar_start.year + 1))
    return cond


def _product_names(wh: Warehouse) -> DataFrame:
    return wh.product.select("productid", F.col("name").alias("product"), "categoryid")


# ------------------------------------------------------------ YC reports

def category_revenue_in_year(wh: Warehouse, year: int = DEFAULT_YEAR, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Total revenue of one category in one year (one row, NULL when none)."""
    yc = (wh.salebyyearandcategory
          .join(_years(wh).where(F.col("year") == year), "yearid", "left_semi")
          .join(_category_key(wh, category), "categoryid", "left_semi"))
    return yc.agg(F.sum("revenue").cast(MONEY).alias("totrevenue"))


def revenue_by_category_year(wh: Warehouse) -> DataFrame:
    """Revenue per category and year, sorted by both."""
    per_key = wh.salebyyearandcategory.groupBy("categoryid", "yearid").agg(F.sum("revenue").alias("r"))
    return (per_key.join(wh.category.select("categoryid", "category"), "categoryid", "left")
            .join(_years(wh), "yearid", "left")
            .groupBy("category", "year").agg(F.sum("r").cast(MONEY).alias("totrevenue"))
            .orderBy(F.col("category").asc_nulls_last(), F.col("year").asc_nulls_last()))


def _units_by_customer(wh: Warehouse, category: str, extra: list[str]) -> DataFrame:
    """YC units of one category summed per customer (and ``extra`` keys)."""
    return (wh.salebyyearandcategory
            .join(_category_key(wh, category), "categoryid", "left_semi")
            .groupBy("customerid", *extra).agg(F.sum("quantity").alias("q")))


def salesperson_units(wh: Warehouse, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Units of a category per year and real salesperson, namesakes merged."""
    per = _units_by_customer(wh, category, ["yearid"])
    reps = wh.salesperson.where(F.col("name") != NO_SALESPERSON).select("salespersonid", "name")
    return (per.join(wh.customer.select("customerid", "salespersonid"), "customerid", "inner")
            .join(reps, "salespersonid", "inner")
            .join(_years(wh), "yearid", "left")
            .groupBy("year", "name").agg(F.sum("q").cast("long").alias("bikesold"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("bikesold").desc_nulls_last(), F.col("name")))


def _store_units(wh: Warehouse, category: str, by_year: bool) -> DataFrame:
    keys = ["yearid"] if by_year else []
    per = _units_by_customer(wh, category, keys).join(_stores(wh), "customerid", "inner")
    if by_year:
        per = per.join(_years(wh), "yearid", "left")
    return per.groupBy(*(["year"] if by_year else []), "store").agg(F.sum("q").cast("long").alias("bikesold"))


def store_units_by_year(wh: Warehouse, category: str = DEFAULT_CATEGORY, min_qty: int = 200) -> DataFrame:
    """Real stores whose yearly units of a category reach ``min_qty``."""
    return (_store_units(wh, category, True).where(F.col("bikesold") >= min_qty)
            .select("year", "store", "bikesold"))


def store_units(wh: Warehouse, category: str = DEFAULT_CATEGORY, min_qty: int = 200) -> DataFrame:
    """Real stores whose all-time units of a category reach ``min_qty``, most first."""
    return (_store_units(wh, category, False).where(F.col("bikesold") >= min_qty)
            .orderBy(F.col("bikesold").desc(), F.col("store")))


def _store_revenue(wh: Warehouse) -> DataFrame:
    per = wh.salebyyearandcategory.groupBy("customerid").agg(F.sum("revenue").alias("r"))
    return (per.join(_stores(wh), "customerid", "inner")
            .groupBy("store").agg(F.sum("r").cast(MONEY).alias("totrevenue")))


def top_stores_surplus(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top-k real stores by revenue, their surplus over the mean store, and rank."""
    stores = _store_revenue(wh)
    mean = stores.agg(F.sum(cents("totrevenue")).alias("_s"), F.count("totrevenue").alias("_n"))
    ranked = (stores.withColumn("storerank", F.rank().over(Window.orderBy(F.col("totrevenue").desc_nulls_last())))
              .where(F.col("storerank") <= k))
    surplus = round_ratio(cents("totrevenue") * F.col("_n") - F.col("_s"), F.col("_n") * 100)
    return (ranked.crossJoin(F.broadcast(mean))  # one row
            .select("store", "totrevenue", surplus.cast(MONEY).alias("surplus"), F.col("storerank").cast("int"))
            .orderBy(F.col("totrevenue").desc_nulls_last(), F.col("store"))
            .limit(k))


def top_salespeople_cumulative(wh: Warehouse, k: int = 3) -> DataFrame:
    """Yearly and running revenue of the k reps with the most all-time revenue."""
    per = (wh.salebyyearandcategory.groupBy("customerid", "yearid").agg(F.sum("revenue").alias("r"))
           .join(wh.customer.select("customerid", "salespersonid"), "customerid", "inner"))
    reps = wh.salesperson.where(F.col("exid").isNotNull()).select("salespersonid", "exid", F.col("name").alias("salesperson"))
    per_year = (per.groupBy("salespersonid", "yearid").agg(F.sum("r").alias("yearrevenue"))
                .join(reps, "salespersonid", "inner"))
    totals = per_year.groupBy("salespersonid", "salesperson", "exid").agg(F.sum("yearrevenue").cast(MONEY).alias("totrevenue"))
    top = (totals.orderBy(F.col("totrevenue").desc_nulls_last(), F.col("salesperson"), F.col("exid"))
           .limit(k).select("salespersonid", "totrevenue"))
    running = Window.partitionBy("salespersonid").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (per_year.join(F.broadcast(top), "salespersonid", "inner")  # at most k rows
            .join(_years(wh), "yearid", "left")
            .select("year", "salesperson", "totrevenue", F.col("yearrevenue").cast(MONEY).alias("yearrevenue"),
                    F.sum("yearrevenue").over(running).cast(MONEY).alias("partialtot"))
            .orderBy(F.col("totrevenue").desc_nulls_last(), "year", "salesperson"))


def top_city_moving_sum(wh: Warehouse, preceding: int = 3) -> DataFrame:
    """Monthly revenue of the top city and its moving total over the last months with sales.

    The city is a label; every city member carrying the top label counts.
    """
    per_city = (wh.salebyyearandcategory.where(F.col("cityid").isNotNull())
                .groupBy("cityid").agg(F.sum("revenue").alias("r"))
                .join(wh.city.select("cityid", "name"), "cityid", "left")
                .groupBy("name").agg(F.sum("r").alias("tot")))
    top = per_city.orderBy(F.col("tot").desc_nulls_last(), F.col("name")).limit(1).select(F.col("name").alias("city"))
    members = wh.city.join(F.broadcast(top), wh.city["name"] == top["city"], "inner").select("cityid", "city")  # one label
    monthly = (wh.sale.where(F.col("revenue").isNotNull())
               .join(members, "cityid", "inner")
               .groupBy("dateid", "city").agg(F.sum("revenue").alias("r"))
               .join(_days(wh), "dateid", "left")
               .groupBy("month", "city").agg(F.sum("r").cast(MONEY).alias("monthlyrevenue")))
    frame = Window.partitionBy("city").orderBy("month").rowsBetween(-preceding, 0)
    return (monthly.withColumn("partialtot", F.sum("monthlyrevenue").over(frame).cast(MONEY))
            .select("month", "city", "monthlyrevenue", "partialtot").orderBy("month"))


def avg_store_units(wh: Warehouse, country: str = DEFAULT_COUNTRY, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Mean yearly units of a category per real store, for sales shipped to one country."""
    cities = wh.city.join(_country_key(wh, country), "countryid", "left_semi").select("cityid")
    per = (wh.salebyyearandcategory
           .join(_category_key(wh, category), "categoryid", "left_semi")
           .join(cities, "cityid", "left_semi")
           .groupBy("customerid", "yearid").agg(F.sum("quantity").alias("q"))
           .join(_stores(wh), "customerid", "inner")
           .groupBy("yearid", "store").agg(F.sum("q").alias("units")))
    return (per.groupBy("yearid").agg(F.sum("units").alias("_s"), F.count("units").alias("_n"))
            .join(_years(wh), "yearid", "left")
            .select("year", round_ratio(F.col("_s"), F.col("_n"), scale=0).cast("long").alias("avgbikesold"))
            .orderBy("year"))


def top_store_per_year(wh: Warehouse, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per year, the real store(s) with the most units of a category, ties kept."""
    per = _store_units(wh, category, True)
    best = Window.partitionBy("year").orderBy(F.col("bikesold").desc_nulls_last())
    return (per.withColumn("_r", F.rank().over(best)).where(F.col("_r") == 1)
            .select("year", "store", "bikesold").orderBy("year", "store"))


def top_cities(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k cities with the highest all-time revenue."""
    per = (wh.salebyyearandcategory.where(F.col("cityid").isNotNull())
           .groupBy("cityid").agg(F.sum("revenue").alias("r"))
           .join(wh.city.select("cityid", "name"), "cityid", "left")
           .groupBy("name").agg(F.sum("r").cast(MONEY).alias("totrevenue")))
    return per.orderBy(F.col("totrevenue").desc_nulls_last(), F.col("name")).limit(k)


# ------------------------------------------------------------ SC reports

def products_in_week(wh: Warehouse, country: str = "Valdoria", start: dt.date = dt.date(2021, 12, 18),
                     end: dt.date = dt.date(2021, 12, 25), min_revenue: float = 1500) -> DataFrame:
    """Products whose revenue shipped to a country over a period reaches a threshold."""
    in_period = F.col("dateid").between(date_key(F.lit(start), wh.calendar_start), date_key(F.lit(end), wh.calendar_start))
    per = (wh.salebycountry.where(in_period & F.col("productid").isNotNull())
           .join(_country_key(wh, country), "countryid", "left_semi")
           .groupBy("productid").agg(F.sum("revenue").alias("r"))
           .where(F.col("r") >= F.lit(min_revenue)))
    return (per.join(wh.product.select("productid", "exid", "name"), "productid", "inner")
            .select("exid", "name").orderBy("exid"))


def revenue_by_currency_year(wh: Warehouse) -> DataFrame:
    """Revenue per currency and year, from the country aggregate."""
    per = wh.salebycountry.groupBy("currencyid", "dateid").agg(F.sum("revenue").alias("r"))
    return (per.join(wh.currency.select("currencyid", "currencycode"), "currencyid", "left")
            .join(_days(wh), "dateid", "left")
            .groupBy("currencycode", "year").agg(F.sum("r").cast(MONEY).alias("totrevenue"))
            .orderBy("currencycode", "year"))


def quantity_by_country_shipmethod(wh: Warehouse) -> DataFrame:
    """Units shipped per ship-to country and ship method."""
    per = wh.salebycountry.groupBy("countryid", "shipmethodid").agg(F.sum("quantity").alias("q"))
    return (per.join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
            .join(wh.shipmethod.select("shipmethodid", F.col("name").alias("shipmethod")), "shipmethodid", "left")
            .groupBy("country", "shipmethod").agg(F.sum("q").cast("long").alias("numshipped")))


def shipmethod_share(wh: Warehouse) -> DataFrame:
    """Share of each ship method in the units shipped to each country."""
    q = quantity_by_country_shipmethod(wh)
    country_total = F.sum("numshipped").over(Window.partitionBy("country"))
    pct = round_ratio(F.col("numshipped"), country_total, scale=2, factor=100, precision=10)
    return q.select("country", "shipmethod", pct.alias("percentage")).orderBy("country", "shipmethod")


def best_year(wh: Warehouse, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The year with the highest revenue shipped to a country (earliest on a tie)."""
    per = (wh.salebycountry.join(_country_key(wh, country), "countryid", "left_semi")
           .groupBy("dateid").agg(F.sum("revenue").alias("r"))
           .join(_days(wh), "dateid", "left")
           .groupBy("year").agg(F.sum("r").cast(MONEY).alias("totrevenue"))
           .where(F.col("totrevenue").isNotNull()))
    return per.orderBy(F.col("totrevenue").desc(), F.col("year")).limit(1)


def _country_revenue(wh: Warehouse) -> DataFrame:
    per = wh.salebycountry.groupBy("countryid").agg(F.sum("revenue").alias("r"))
    return (per.join(wh.country.select("countryid", "name"), "countryid", "left")
            .groupBy("name").agg(F.sum("r").cast(MONEY).alias("totrevenue"))
            .where(F.col("totrevenue").isNotNull()))


def countries_above_median(wh: Warehouse, inclusive: bool = True) -> DataFrame:
    """Countries whose revenue is at (or above) the lower median of country revenues.

    The median is found by position (ceil(n/2) in ascending order) over the
    per-country totals, which number one per country.
    """
    totals = _country_revenue(wh)
    ordered = Window.orderBy("totrevenue")
    pos = totals.select("totrevenue", F.row_number().over(ordered).alias("_pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    median = pos.where(F.col("_pos") == F.ceil(F.col("_n") / 2)).select(F.col("totrevenue").alias("_m"))
    cond = F.col("totrevenue") >= F.col("_m") if inclusive else F.col("totrevenue") > F.col("_m")
    return (totals.crossJoin(F.broadcast(median))  # one row
            .where(cond).select("name", "totrevenue").orderBy(F.col("totrevenue").desc(), "name"))


def countries_above_approx_median(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Countries whose revenue is strictly above an approximate median of country revenues."""
    totals = _country_revenue(wh)
    median = totals.agg(F.percentile_approx("totrevenue", 0.5, accuracy).alias("_m"))
    return (totals.crossJoin(F.broadcast(median))  # one row
            .where(F.col("totrevenue") > F.col("_m")).select("name", "totrevenue")
            .orderBy(F.col("totrevenue").desc(), "name"))


def top_products_per_year(wh: Warehouse, category: str = DEFAULT_CATEGORY, n: int = 3) -> DataFrame:
    """Per year, the products of a category with the most units; ties kept."""
    prods = _product_names(wh).join(_category_key(wh, category), "categoryid", "left_semi")
    per = (wh.salebycountry.groupBy("dateid", "productid").agg(F.sum("quantity").alias("q"))
           .join(prods, "productid", "inner")
           .join(_days(wh), "dateid", "left")
           .groupBy("year", "product").agg(F.sum("q").cast("long").alias("bikesold")))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("bikesold").desc_nulls_last()))
    return (per.withColumn("_r", rank).where(F.col("_r") <= n)
            .select("year", "product", "bikesold").orderBy("year", F.col("bikesold").desc(), "product"))


def top_dates_per_country(wh: Warehouse, n: int = 3) -> DataFrame:
    """Per ship-to country, its best days by revenue; ties share a position."""
    per = (wh.salebycountry.groupBy("countryid", "dateid").agg(F.sum("revenue").alias("r"))
           .join(wh.country.select("countryid", "name"), "countryid", "left")
           .join(_days(wh), "dateid", "left")
           .groupBy("name", F.col("saledate").alias("datets")).agg(F.sum("r").cast(MONEY).alias("totrevenue"))
           .where(F.col("totrevenue").isNotNull()))
    position = F.rank().over(Window.partitionBy("name").orderBy(F.col("totrevenue").desc()))
    return (per.withColumn("position", position.cast("int")).where(F.col("position") <= n)
            .orderBy("name", "position", "datets"))


def _weekday_revenue(wh: Warehouse) -> DataFrame:
    per = wh.salebycountry.groupBy("dateid").agg(F.sum("revenue").alias("r"))
    return (per.join(_days(wh), "dateid", "left")
            .groupBy(C.weekday_from_monday("saledate").alias("_mon"))
            .agg(F.sum("r").cast(MONEY).alias("totrevenue"), F.first("saledate").alias("_d")))


def weekday_share(wh: Warehouse) -> DataFrame:
    """Share of all revenue by weekday, Monday first."""
    per = _weekday_revenue(wh)
    total = wh.salebycountry.agg(F.sum("revenue").alias("_t"))
    pct = round_ratio(cents("totrevenue"), cents("_t"), scale=2, factor=100, precision=10)
    return (per.crossJoin(F.broadcast(total))  # one row
            .orderBy("_mon").select(C.weekday_short("_d").alias("dayofweek"), pct.alias("percentage")))


def top_products_per_category(wh: Warehouse, n: int = 3) -> DataFrame:
    """Per category, the products with the most revenue; ties kept."""
    per = (wh.salebycountry.where(F.col("productid").isNotNull())
           .groupBy("productid").agg(F.sum("revenue").alias("r"))
           .join(_product_names(wh), "productid", "inner")
           .join(wh.category.select("categoryid", "category"), "categoryid", "left")
           .groupBy("category", "product").agg(F.sum("r").cast(MONEY).alias("totrevenue"))
           .where(F.col("totrevenue").isNotNull()))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("totrevenue").desc()))
    return (per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .orderBy("category", "rank", "product"))


# ------------------------------------------------------------ fact reports

def cities_with_bulk_day(wh: Warehouse, product: str | None = None, year: int = DEFAULT_YEAR,
                         min_qty: int = 8, product_id: int = 777) -> DataFrame:
    """Cities where one product (by name) sold at least ``min_qty`` units on one day of a year.

    Without a ``product`` name, the name of product ``product_id`` is used.
    """
    prods = wh.product.where(F.col("tots").isNull())
    if product is None:
        named = prods.where(F.col("exid") == product_id).select("name")
        keys = prods.join(named, "name", "left_semi").select("productid")
    else:
        keys = prods.where(F.col("name") == product).select("productid")
    per_day = (wh.sale.where(_year_range(wh, year) & F.col("cityid").isNotNull())
               .join(keys, "productid", "left_semi")
               .groupBy("dateid", "cityid").agg(F.sum("quantity").alias("q"))
               .join(wh.city.select("cityid", F.col("name").alias("city")), "cityid", "inner")
               .groupBy("dateid", "city").agg(F.sum("q").alias("q"))
               .where(F.col("q") >= min_qty))
    return per_day.select("city").distinct().orderBy("city")


def top_products_of_top_stores(wh: Warehouse, stores: int = 4, products: int = 4) -> DataFrame:
    """Best-selling products (units) of the real stores with the most revenue; ties kept at both levels."""
    per = (wh.sale.groupBy("customerid", "productid")
           .agg(F.sum("revenue").alias("r"), F.sum("quantity").alias("q"))
           .join(_stores(wh).select("customerid", "store"), "customerid", "inner"))
    store_rank = F.rank().over(Window.orderBy(F.col("rev").desc_nulls_last()))
    top = (per.groupBy("store").agg(F.sum("r").alias("rev"))
           .withColumn("_sr", store_rank).where(F.col("_sr") <= stores).select("store"))
    items = (per.where(F.col("productid").isNotNull())
             .join(top, "store", "left_semi")
             .join(_product_names(wh), "productid", "inner")
             .groupBy("store", "product").agg(F.sum("q").cast("long").alias("totquantity")))
    prank = F.rank().over(Window.partitionBy("store").orderBy(F.col("totquantity").desc_nulls_last()))
    return (items.withColumn("product_rank", prank.cast("int")).where(F.col("product_rank") <= products)
            .orderBy("store", "product_rank", "product"))


# ------------------------------------------------------------ entry points

def _wh(fn):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, sf_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


run_category_revenue_in_year = _wh(category_revenue_in_year)
run_revenue_by_category_year = _wh(revenue_by_category_year)
run_products_in_week = _wh(products_in_week)
run_cities_with_bulk_day = _wh(cities_with_bulk_day)
run_revenue_by_currency_year = _wh(revenue_by_currency_year)
run_quantity_by_country_shipmethod = _wh(quantity_by_country_shipmethod)
run_salesperson_units = _wh(salesperson_units)
run_store_units_by_year = _wh(store_units_by_year)
run_store_units = _wh(store_units)
run_shipmethod_share = _wh(shipmethod_share)
run_top_stores_surplus = _wh(top_stores_surplus)
run_top_salespeople_cumulative = _wh(top_salespeople_cumulative)
run_top_city_moving_sum = _wh(top_city_moving_sum)
run_best_year = _wh(best_year)
run_avg_store_units = _wh(avg_store_units)
run_top_store_per_year = _wh(top_store_per_year)
run_countries_above_median = _wh(countries_above_median)
run_countries_above_approx_median = _wh(countries_above_approx_median)
run_top_products_per_year = _wh(top_products_per_year)
run_top_dates_per_country = _wh(top_dates_per_country)
run_weekday_share = _wh(weekday_share)
run_top_cities = _wh(top_cities)
run_top_products_per_category = _wh(top_products_per_category)
run_top_products_of_top_stores = _wh(top_products_of_top_stores)

# The warehouse report suite, in its fixed order, with default parameters.
REPORT_SUITE = {
    "category_revenue_in_year": category_revenue_in_year,
    "revenue_by_category_year": revenue_by_category_year,
    "products_in_week": products_in_week,
    "cities_with_bulk_day": cities_with_bulk_day,
    "revenue_by_currency_year": revenue_by_currency_year,
    "quantity_by_country_shipmethod": quantity_by_country_shipmethod,
    "salesperson_units": salesperson_units,
    "store_units_by_year": store_units_by_year,
    "store_units": store_units,
    "shipmethod_share": shipmethod_share,
    "top_stores_surplus": top_stores_surplus,
    "top_salespeople_cumulative": top_salespeople_cumulative,
    "top_city_moving_sum": top_city_moving_sum,
    "best_year": best_year,
    "avg_store_units": avg_store_units,
    "top_store_per_year": top_store_per_year,
    "countries_above_median": countries_above_median,
    "top_products_per_year": top_products_per_year,
    "top_dates_per_country": top_dates_per_country,
    "weekday_share": weekday_share,
    "top_cities": top_cities,
    "top_products_per_category": top_products_per_category,
    "top_products_of_top_stores": top_products_of_top_stores,
}
