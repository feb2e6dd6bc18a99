"""The warehouse dimensions, each with a surrogate key.

Every builder takes the operational tables (a ``Source``) and returns a
DataFrame whose first column is the surrogate key. Placeholder members
('no country', 'no salesperson', 'no category', ...) stand in for missing
references so facts never point at NULL where a member is meant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.functions.calendar import CALENDAR_END, CALENDAR_START, month_label, ntz
from ledgerfold.operators.keys import dense_keys, small_keys
from ledgerfold.sources.tables import Source

NO_COUNTRY = "no country"
NO_TERRITORY = "no territory"
NO_SALESPERSON = "no salesperson"
NO_STORE = "no store"
NO_CATEGORY = "no category"
NO_SUBCATEGORY = "no subcategory"

DEFAULT_AS_OF = dt.datetime(2019, 1, 1)


def full_name(first, last):
    """First name, one blank, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def dim_year(spark: SparkSession, first: int, last: int, origin: int | None = None) -> DataFrame:
    """One row per calendar year; the key is the year's position from ``origin``, by default ``first``."""
    return (spark.range(first, last + 1)
            .select((F.col("id") - (origin or first) + 1).alias("yearid"), F.col("id").cast("int").alias("year")))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             origin: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``; the key is the day's position from ``origin``, by default ``start``.

    Keys are computed, not looked up, so the fact resolves its day with
    arithmetic instead of a join. A calendar that grows backwards keeps its
    origin and with it all keys; earlier days count down from zero.
    """
    days = (end - start).days + 1
    origin = origin or start
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, days)
            .select((F.col("id") + (start - origin).days + 1).alias("dateid"), d.alias("_d"))
            .select("dateid",
                    F.to_timestamp_ntz(F.col("_d").cast("string")).alias("datets"),
                    month_label("_d").alias("month"),
                    (F.year("_d") - origin.year + 1).cast("long").alias("yearid"),
                    F.lit(False).alias("holiday")))


def date_key(day, start: dt.date = CALENDAR_START):
    """The dim_date key of a day."""
    return (F.datediff(day, F.lit(start)) + 1).cast("long")


def dim_currency(src: Source) -> DataFrame:
    """Every currency code quoted in the rates, plus USD; the name is the code."""
    rq = src.rate_quotes
    codes = (rq.select(F.col("fromcurrencycode").alias("currencycode"))
             .union(rq.select(F.col("tocurrencycode").alias("currencycode")))
             .union(src.spark.range(1).select(F.lit("USD").alias("currencycode")))
             .where(F.col("currencycode").isNotNull())
             .distinct())
    codes = codes.withColumn("name", F.col("currencycode"))
    return small_keys(codes, ["currencycode"], "currencyid").select("currencyid", "currencycode", "name")


def dim_shipmethod(src: Source) -> DataFrame:
    sm = src.ship_methods.select("name", F.col("shipmethodid").alias("exid"))
    return small_keys(sm, ["exid"], "shipmethodid").select("shipmethodid", "name", "exid")


def dim_country(src: Source) -> DataFrame:
    """Countries found in provinces or territories, plus 'no country'."""
    pairs = (src.provinces.select(F.col("countryname").alias("name"), F.col("countryregioncode").alias("exid"))
             .union(src.territories.select(F.col("countryname").alias("name"), F.col("countryregioncode").alias("exid")))
             .distinct())
    placeholder = src.spark.range(1).select(F.lit(NO_COUNTRY).alias("name"), F.lit(None).cast("string").alias("exid"))
    return small_keys(pairs.unionByName(placeholder), ["exid", "name"], "countryid").select("countryid", "name", "exid")


def _province_countries(src: Source, country: DataFrame) -> DataFrame:
    p = src.provinces.alias("p")
    c = country.where(F.col("exid").isNotNull()).alias("c")
    return (p.join(c, (F.col("p.countryregioncode") == F.col("c.exid")) & (F.col("p.countryname") == F.col("c.name")), "left")
            .select(F.col("p.stateprovinceid"), F.col("p.stateprovincecode"), F.col("p.name").alias("province"),
                    F.col("c.countryid")))


def address_labels(src: Source, country: DataFrame) -> DataFrame:
    """Per address in a known province: its city label, province name and country key."""
    a = src.addresses.select("addressid", "city", "stateprovinceid")
    pc = _province_countries(src, country)
    label = F.concat(F.trim(F.col("city")), F.lit(", "), F.rtrim(F.col("stateprovincecode")))
    return (a.join(pc, "stateprovinceid", "inner")
            .select("addressid", label.alias("name"), "province", "countryid"))


def dim_city(src: Source, country: DataFrame) -> DataFrame:
    """One member per distinct (label, province, country); grows with the addresses."""
    cities = address_labels(src, country).select("name", "province", "countryid").distinct()
    return dense_keys(cities, ["name", "province", "countryid"], "cityid").select("cityid", "name", "province", "countryid")


def address_city_keys(src: Source, country: DataFrame, city: DataFrame) -> DataFrame:
    """addressid -> cityid for every address whose province is known."""
    labels = address_labels(src, country)
    return (labels.join(city, ["name", "province", "countryid"], "inner")
            .select("addressid", "cityid"))


def dim_salesperson(src: Source, country: DataFrame) -> DataFrame:
    """Every sales rep with territory and country, plus 'no salesperson'."""
    r = src.sales_reps.alias("r")
    t = src.territories.alias("t")
    c = country.alias("c")
    reps = (r.join(t, F.col("r.territoryid") == F.col("t.territoryid"), "left")
            .join(c, (F.col("t.countryregioncode") == F.col("c.exid")) & (F.col("t.countryname") == F.col("c.name")), "left")
            .select(F.col("r.businessentityid").alias("exid"),
                    full_name(F.col("r.firstname"), F.col("r.lastname")).alias("name"),
                    F.coalesce(F.col("t.name"), F.lit(NO_TERRITORY)).alias("territory"),
                    F.col("c.countryid").alias("countryid")))
    placeholder = src.spark.range(1).select(F.lit(None).cast("long").alias("exid"), F.lit(NO_SALESPERSON).alias("name"),
                                            F.lit(NO_TERRITORY).alias("territory"), F.lit(None).cast("long").alias("countryid"))
    no_country = country.where(F.col("exid").isNull()).select(F.col("countryid").alias("_nc"))
    reps = (reps.unionByName(placeholder).crossJoin(F.broadcast(no_country))  # one row
            .withColumn("countryid", F.coalesce("countryid", "_nc")).drop("_nc"))
    return dense_keys(reps, ["exid"], "salespersonid").select("salespersonid", "name", "territory", "countryid", "exid")


def customer_values(src: Source, salesperson: DataFrame) -> DataFrame:
    """Per account (current version): exid, name, store and the store's salesperson key.

    No store (NULL or unknown store id) gives 'no store' and the 'no
    salesperson' member; a store without a known salesperson keeps NULL.
    """
    b = src.current_buyers.select("customerid", "storeid", "firstname", "lastname").alias("b")
    s = src.storefronts.select(F.col("businessentityid").alias("sid"), F.col("name").alias("store"),
                               F.col("salespersonid").alias("repid")).alias("s")
    sp = salesperson.select(F.col("salespersonid").alias("spkey"), F.col("exid").alias("repexid"))
    placeholder = salesperson.where(F.col("exid").isNull()).select(F.col("salespersonid").alias("_ns"))
    joined = (b.join(s, F.col("b.storeid") == F.col("s.sid"), "left")
              .join(sp, F.col("s.repid") == F.col("repexid"), "left")
              .crossJoin(F.broadcast(placeholder)))  # one row
    has_store = F.col("sid").isNotNull()
    return joined.select(
        F.col("customerid").alias("exid"),
        full_name(F.col("firstname"), F.col("lastname")).alias("name"),
        F.when(has_store, F.col("store")).otherwise(F.lit(NO_STORE)).alias("store"),
        F.when(has_store, F.col("spkey")).otherwise(F.col("_ns")).alias("salespersonid"))


def dim_customer(src: Source, salesperson: DataFrame) -> DataFrame:
    """The customer dimension: one member per account, keyed in account order."""
    cust = customer_values(src, salesperson)
    return dense_keys(cust, ["exid"], "customerid").select("customerid", "name", "store", "salespersonid", "exid")


def dim_category(src: Source) -> DataFrame:
    cats = (src.products.where(F.col("productcategoryid").isNotNull() & F.col("category").isNotNull())
            .select(F.col("category"), F.col("productcategoryid").alias("exid")).distinct())
    placeholder = src.spark.range(1).select(F.lit(NO_CATEGORY).alias("category"), F.lit(None).cast("int").alias("exid"))
    return small_keys(cats.unionByName(placeholder), ["exid", "category"], "categoryid").select("categoryid", "category", "exid")


def dim_product(src: Source, category: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First version of every product: open from ``as_of``, its own master.

    A product belongs to the category member of its category name; a
    product without a category name belongs to 'no category'.
    """
    by_name = (category.where(F.col("exid").isNotNull())
               .groupBy("category").agg(F.min("categoryid").alias("_cid")))
    none_key = category.where(F.col("exid").isNull()).select(F.col("categoryid").alias("_nc"))
    p = src.products
    prod = (p.join(by_name, "category", "left")
            .crossJoin(F.broadcast(none_key))  # one row
            .select(F.col("productid").alias("exid"), F.col("name"),
                    F.coalesce(F.col("subcategory"), F.lit(NO_SUBCATEGORY)).alias("subcategory"),
                    F.coalesce(F.col("_cid"), F.col("_nc")).alias("categoryid"),
                    ntz(as_of).alias("fromts"),
                    F.lit(None).cast(T.TimestampNTZType()).alias("tots")))
    keyed = dense_keys(prod, ["exid"], "productid")
    return keyed.select("productid", "name", "subcategory", "categoryid", "fromts", "tots",
                        F.col("productid").alias("master"), "exid")
