"""The sales fact, its two aggregates, and the full warehouse rebuild.

Plan shape of the fact, chosen for large inputs:

* Order-level references (ship-to city, buyer, rate, currency, ship method)
  are resolved on the order headers, which are several times smaller than
  the lines. Small code tables join by broadcast when Spark's size checks
  allow it; buyers and addresses grow with the data and join by shuffle,
  with adaptive execution splitting the partitions of very busy buyers.
* The headers are then collapsed to one row per order and meet the lines
  in one inner join that adaptive execution may split on either side, so an
  order with a huge number of lines is spread over many tasks; orders
  without lines are found from order ids alone and join as placeholder lines.
* Measures are exact decimals rounded once per line.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerfold.functions.calendar import CALENDAR_END, CALENDAR_START
from ledgerfold.functions.money import MONEY, PRICE_SUM, line_revenue, round_money
from ledgerfold.operators.keys import deal_out
from ledgerfold.plans import dimensions as D
from ledgerfold.plans.steps import run_in_order
from ledgerfold.session import input_fingerprint, input_tag, run_folder, workspace
from ledgerfold.sources.catalog import recreate_database, save_table, stored_values
from ledgerfold.sources.tables import Source, orders_with_lines

# Warehouse tables in the order they are written: dimensions, fact, aggregates.
DIMENSION_TABLES = ("year", "datet", "currency", "shipmethod", "country", "city",
                    "salesperson", "customer", "category", "product")
FACT_TABLE = "sale"
AGGREGATE_TABLES = ("salebyyearandcategory", "salebycountry")
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,) + AGGREGATE_TABLES


@dataclass
class Warehouse:
    """Handles on the stored warehouse tables of one build."""

    spark: SparkSession
    database: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    calendar_start: dt.date = CALENDAR_START

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)


# ---------------------------------------------------------------- the fact

def order_facts(src: Source, dims: dict[str, DataFrame], calendar_start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per distinct order with every order-level key resolved.

    ``dims`` may carry a precomputed ``address_city`` (addressid -> cityid).
    """
    h = src.order_headers.select("salesorderid", "orderdate", "customerid", "shiptoaddressid",
                                 "shipmethodid", "currencyrateid")
    addr = dims.get("address_city")
    if addr is None:
        addr = D.address_city_keys(src, dims["country"], dims["city"])
    cust = dims["customer"].select(F.col("exid").alias("_cexid"), F.col("customerid").alias("customerkey"))
    rates = src.rate_quotes.select(F.col("currencyrateid").alias("_rid"), "tocurrencycode", "averagerate")
    cur = dims["currency"].select(F.col("currencycode").alias("_code"), "currencyid")
    ship = dims["shipmethod"].select(F.col("exid").alias("_smexid"), F.col("shipmethodid").alias("shipmethodkey"))
    o = (h.join(addr, h["shiptoaddressid"] == addr["addressid"], "left")
         .join(cust, h["customerid"] == cust["_cexid"], "left")
         .join(rates, h["currencyrateid"] == rates["_rid"], "left")
         .withColumn("_code", F.coalesce(F.col("tocurrencycode"), F.lit("USD")))
         .join(cur, "_code", "left")
         .join(ship, h["shipmethodid"] == ship["_smexid"], "left"))
    return (o.select("salesorderid",
                     D.date_key(F.to_date("orderdate"), calendar_start).alias("dateid"),
                     F.col("customerkey").alias("customerid"),
                     "currencyid",
                     F.col("shipmethodkey").alias("shipmethodid"),
                     "cityid",
                     "averagerate")
            .dropDuplicates(["salesorderid", "dateid"]))  # see Source.orders for the second column


def fact_sale_table(src: Source, dims: dict[str, DataFrame], calendar_start: dt.date = CALENDAR_START) -> DataFrame:
    """The stored sales fact: one row per order line, plus one per order without lines."""
    orders = order_facts(src, dims, calendar_start)
    lines = src.lines.select("salesorderid", "salesorderdetailid", "orderqty", "productid",
                             "unitprice", "unitpricediscount")
    prod = (dims["product"].where(F.col("tots").isNull())
            .select(F.col("exid").alias("_pexid"), F.col("productid").alias("productkey")))
    f = (orders_with_lines(orders, lines, True, src.order_headers, src.order_lines)
         .join(prod, F.col("productid") == F.col("_pexid"), "left"))
    revenue = round_money(line_revenue("unitprice", "unitpricediscount", "orderqty", "averagerate"))
    return f.select("salesorderid", "salesorderdetailid", "dateid", "customerid", "currencyid",
                    "shipmethodid", F.col("productkey").alias("productid"), "cityid",
                    F.col("orderqty").cast("int").alias("quantity"),
                    F.col("unitprice").alias("price"),
                    revenue.alias("revenue"))


def year_key(dateid, calendar_start: dt.date = CALENDAR_START):
    """The dim_year key of a dim_date key: years counted from the calendar's first year."""
    day = F.date_add(F.lit(calendar_start), (dateid - 1).cast("int"))
    return (F.year(day) - calendar_start.year + 1).cast("long")


def _measures():
    return [F.sum("quantity").cast("long").alias("quantity"),
            F.sum("price").cast(PRICE_SUM).alias("price"),
            F.sum("revenue").cast(MONEY).alias("revenue")]


def agg_by_year_category_table(sale: DataFrame, datet: DataFrame, product: DataFrame) -> DataFrame:
    """Sales summed by year, customer, currency, ship method, category and city (lines with a product).

    A fact stored by year already carries its year key; otherwise the day
    key is mapped through the calendar.
    """
    prods = product.select(F.col("productid"), "categoryid")
    lines = sale.where(F.col("productid").isNotNull())
    if "yearid" not in sale.columns:
        lines = lines.join(datet.select("dateid", "yearid"), "dateid", "left")
    return (lines
            .join(prods, "productid", "left")
            .groupBy("yearid", "customerid", "currencyid", "shipmethodid", "categoryid", "cityid")
            .agg(*_measures()))


def agg_by_country_table(sale: DataFrame, city: DataFrame) -> DataFrame:
    """Sales summed by day, currency, ship method, product and ship-to country.

    Few lines share a group, so they are dealt out by group before they are summed.
    """
    keys = ["dateid", "currencyid", "shipmethodid", "productid", "countryid"]
    lines = (sale.where(F.col("cityid").isNotNull())
             .join(city.select("cityid", "countryid"), "cityid", "left")
             .select(*keys, "quantity", "price", "revenue"))
    return deal_out(lines, *keys).groupBy(*keys).agg(*_measures())


# ---------------------------------------------------------------- the build

def calendar_span(src: Source, start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """Widen the calendar so every order day has a member."""
    row = src.order_headers.agg(F.min(F.to_date("orderdate")).alias("lo"),
                                F.max(F.to_date("orderdate")).alias("hi")).first()
    lo = min(start, row["lo"]) if row and row["lo"] else start
    hi = max(end, row["hi"]) if row and row["hi"] else end
    return dt.date(lo.year, 1, 1) if lo < start else lo, dt.date(hi.year, 12, 31) if hi > end else hi


def build_dimensions(spark: SparkSession, src: Source, save, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END, as_of: dt.datetime = D.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Build and store every dimension through ``save(name, df)``, each after those it refers to."""
    steps = {
        "year": ((), lambda d: save("year", D.dim_year(spark, start.year, end.year))),
        "datet": ((), lambda d: save("datet", D.dim_date(spark, start, end))),
        "currency": ((), lambda d: save("currency", D.dim_currency(src))),
        "shipmethod": ((), lambda d: save("shipmethod", D.dim_shipmethod(src))),
        "country": ((), lambda d: save("country", D.dim_country(src))),
        "category": ((), lambda d: save("category", D.dim_category(src))),
        "city": (("country",), lambda d: save("city", D.dim_city(src, d["country"]))),
        "salesperson": (("country",), lambda d: save("salesperson", D.dim_salesperson(src, d["country"]))),
        "customer": (("salesperson",), lambda d: save("customer", D.dim_customer(src, d["salesperson"]))),
        "product": (("category",), lambda d: save("product", D.dim_product(src, d["category"], as_of))),
    }
    done = run_in_order(steps)
    return {name: done[name] for name in DIMENSION_TABLES}


# Foreign keys of the stored fact and aggregates: (table, column, dimension).
KEY_REFERENCES = [
    ("sale", "dateid", "datet"), ("sale", "customerid", "customer"), ("sale", "currencyid", "currency"),
    ("sale", "shipmethodid", "shipmethod"), ("sale", "productid", "product"), ("sale", "cityid", "city"),
    ("salebyyearandcategory", "yearid", "year"), ("salebyyearandcategory", "customerid", "customer"),
    ("salebyyearandcategory", "currencyid", "currency"), ("salebyyearandcategory", "shipmethodid", "shipmethod"),
    ("salebyyearandcategory", "categoryid", "category"), ("salebyyearandcategory", "cityid", "city"),
    ("salebycountry", "dateid", "datet"), ("salebycountry", "currencyid", "currency"),
    ("salebycountry", "shipmethodid", "shipmethod"), ("salebycountry", "productid", "product"),
    ("salebycountry", "countryid", "country"),
]


def lines_of_known_orders(src: Source) -> DataFrame:
    """Order lines whose order has a header, exported copies collapsed.

    The few unknown orders are found from ids alone, so the lines themselves are
    shuffled once, to drop copies, and not again to meet the headers.
    """
    ids = src.order_lines.select("salesorderid").distinct()
    unknown = stored_values(ids.join(src.order_headers.select("salesorderid"), "salesorderid", "left_anti"))
    lines = src.order_lines.where("salesorderid IS NOT NULL").join(unknown, "salesorderid", "left_anti")
    return src.with_tables(order_lines=lines).lines


def verify_warehouse(tables: dict[str, DataFrame], src: Source) -> DataFrame:
    """Failed checks of a build, as (check, detail); empty when the build is sound.

    Every fact and aggregate key must resolve to its dimension, both
    aggregates must total to the fact rows they cover, and the fact's lines
    must total to the distinct source lines of known orders. Keys are
    collapsed to distinct values before the anti joins. Lines of unknown orders
    are sought first; then all checks run as one job.
    """
    spark = src.spark
    parts = []
    for table, col, dim in KEY_REFERENCES:
        keys = tables[table].select(col).where(F.col(col).isNotNull()).distinct()
        orphans = keys.join(tables[dim].select(col), col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(f"{table}.{col} -> {dim}").alias("check"), F.col("n").cast("string").alias("detail"),
                             (F.col("n") > 0).alias("failed")))

    def totals(df: DataFrame) -> DataFrame:
        return df.agg(F.sum("quantity").cast("long").alias("q"), F.sum("price").cast(PRICE_SUM).alias("p"),
                      F.sum("revenue").cast(MONEY).alias("r"), F.count(F.lit(1)).alias("n"))

    sale = tables[FACT_TABLE]
    for name, covered in [("salebyyearandcategory", sale.where(F.col("productid").isNotNull())),
                          ("salebycountry", sale.where(F.col("cityid").isNotNull()))]:
        a, b = totals(tables[name]).alias("a"), totals(covered).alias("b")
        same = (F.col("a.q").eqNullSafe(F.col("b.q")) & F.col("a.p").eqNullSafe(F.col("b.p"))
                & F.col("a.r").eqNullSafe(F.col("b.r")))
        parts.append(a.crossJoin(b).select(F.lit(f"{name} totals").alias("check"),  # one row each
                                           F.concat_ws(" / ", F.col("a.r").cast("string"), F.col("b.r").cast("string")).alias("detail"),
                                           (~same).alias("failed")))
    src_tot = lines_of_known_orders(src).agg(F.sum("orderqty").cast("long").alias("q"), F.sum("unitprice").cast(PRICE_SUM).alias("p"),
                                             F.count(F.lit(1)).alias("n")).alias("s")
    fact_tot = totals(sale.where(F.col("salesorderdetailid").isNotNull())).alias("f")
    same = (F.col("s.q").eqNullSafe(F.col("f.q")) & F.col("s.p").eqNullSafe(F.col("f.p")) & (F.col("s.n") == F.col("f.n")))
    parts.append(src_tot.crossJoin(fact_tot).select(F.lit("sale lines against source lines").alias("check"),  # one row each
                                                   F.concat_ws(" / ", F.col("s.n").cast("string"), F.col("f.n").cast("string")).alias("detail"),
                                                   (~same).alias("failed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("failed")).select("check", "detail")


def build_warehouse(spark: SparkSession, src: Source, database: str, root: str,
                    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                    as_of: dt.datetime = D.DEFAULT_AS_OF) -> Warehouse:
    """Rebuild the warehouse in full under ``root`` and register it as ``database``.

    Dimensions are written before the fact and the fact before the
    aggregates; every later step reads the stored tables, so each one starts
    from a short lineage.
    """
    start, end = calendar_span(src, start, end)
    recreate_database(spark, database, f"{root}/catalog")

    def save(name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        return save_table(df, database, name, f"{root}/{name}", sort_by)

    stored = build_dimensions(spark, src, save, start, end, as_of)
    fact = fact_sale_table(src, stored, start).withColumn("yearid", year_key(F.col("dateid"), start))
    sale = stored[FACT_TABLE] = save_table(fact, database, FACT_TABLE, f"{root}/{FACT_TABLE}",
                                           sort_by=["dateid"], partition_by=["yearid"])
    aggregates = run_in_order({
        "salebyyearandcategory": ((), lambda d: save(
            "salebyyearandcategory", agg_by_year_category_table(sale, stored["datet"], stored["product"]))),
        "salebycountry": ((), lambda d: save(
            "salebycountry", agg_by_country_table(sale, stored["city"]), sort_by=["dateid"])),
    })
    stored.update(aggregates)
    failed = verify_warehouse(stored, src).collect()  # one row per failed check, at most a few dozen
    if failed:
        raise ValueError("warehouse checks failed: " + "; ".join(f"{r.check} ({r.detail})" for r in failed))
    return Warehouse(spark, database, stored, start)


def warehouse_database(sf_dir: str) -> str:
    return f"sales_wh_{input_tag(sf_dir)}"


_BUILT: dict[tuple[str, str], tuple[str, Warehouse]] = {}
_BUILDING = threading.RLock()  # one build per input at a time, even when queries run in threads


def _build_revision() -> str:
    """A digest of the code that shapes the stored tables; a new revision never reuses an old build."""
    h = hashlib.sha1()
    for name in ("ledgerfold.plans.warehouse", "ledgerfold.plans.dimensions", "ledgerfold.operators.keys",
                 "ledgerfold.functions.money", "ledgerfold.functions.calendar", "ledgerfold.sources.tables",
                 "ledgerfold.sources.schemas"):
        with open(sys.modules[name].__file__, "rb") as f:
            h.update(f.read())
    return h.hexdigest()[:10]


def _marker_name(spark: SparkSession, sf_dir: str) -> str:
    return f"complete-{input_fingerprint(spark, sf_dir)}-{_build_revision()}"


MARKER_SCHEMA = "built timestamp, run string, tablename string, path string, calendar_start string"


def _record(wh: Warehouse, marker: str, root: str) -> None:
    """Note a finished build inside its run folder, so later sessions reuse it."""
    built = dt.datetime.now()
    rows = [(built, root, name, f"{root}/{name}", wh.calendar_start.isoformat()) for name in WAREHOUSE_TABLES]
    (wh.spark.createDataFrame(rows, MARKER_SCHEMA)
     .coalesce(1).write.mode("errorifexists").json(f"{root}/{marker}"))


def _reuse(spark: SparkSession, sf_dir: str, marker: str) -> Warehouse | None:
    """The latest finished build of unchanged inputs, registered in this session's catalog."""
    pattern = workspace(spark, "warehouse", input_tag(sf_dir), "run-*", marker)
    try:
        marks = spark.read.schema(MARKER_SCHEMA).json(pattern)
        latest = marks.agg(F.max_by("run", F.struct("built", "run"))).first()[0]
    except AnalysisException:
        return None
    rows = marks.where(F.col("run") == latest).collect()  # one row per warehouse table
    if sorted(r.tablename for r in rows) != sorted(WAREHOUSE_TABLES):
        return None
    database = warehouse_database(sf_dir)
    location = workspace(spark, "warehouse", input_tag(sf_dir), "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    tables = {}
    for r in rows:
        name = f"{database}.{r.tablename}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        tables[r.tablename] = spark.read.parquet(r.path)
        if r.tablename == FACT_TABLE:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{r.path}'")
            spark.catalog.recoverPartitions(name)
        else:
            spark.catalog.createTable(name, path=r.path, source="parquet")
    return Warehouse(spark, database, tables, dt.date.fromisoformat(rows[0].calendar_start))


def rebuild(spark: SparkSession, sf_dir: str, **params) -> Warehouse:
    """Rebuild the warehouse of an input folder into a fresh run folder."""
    marker = _marker_name(spark, sf_dir)  # of the files as they are before they are read
    root = run_folder(spark, "warehouse", input_tag(sf_dir))
    wh = build_warehouse(spark, Source(spark, sf_dir), warehouse_database(sf_dir), root, **params)
    if not params:
        _record(wh, marker, root)
    _BUILT[(spark.sparkContext.applicationId, sf_dir)] = marker, wh
    return wh


def warehouse_for(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse of an input folder: built once, then reused by later
    queries of this session and by later sessions while the inputs are unchanged."""
    key = (spark.sparkContext.applicationId, sf_dir)
    with _BUILDING:
        marker = _marker_name(spark, sf_dir)
        known, wh = _BUILT.get(key, ("", None))
        if known == marker and spark.catalog.databaseExists(wh.database):
            return wh
        wh = _reuse(spark, sf_dir, marker)
        if wh is None:
            return rebuild(spark, sf_dir)
        _BUILT[key] = marker, wh
        return wh


def table_counts(wh: Warehouse) -> DataFrame:
    """(tablename, rowcount) of every stored warehouse table."""
    parts = [wh.tables[t].select(F.lit(t).alias("tablename"), F.count(F.lit(1)).alias("rowcount"))
             for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_sales_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the whole warehouse and report the rows of each stored table."""
    return table_counts(rebuild(spark, sf_dir))


# ------------------------------------------------- the tables, with names

def fact_sale_named(wh: Warehouse) -> DataFrame:
    """The fact with dimension keys replaced by their names and source keys."""
    f = wh.sale
    return (f.join(wh.datet.select("dateid", F.to_date("datets").alias("saledate")), "dateid", "left")
            .join(wh.customer.select("customerid", F.col("exid").alias("_cust")), "customerid", "left")
            .join(wh.currency.select("currencyid", "currencycode"), "currencyid", "left")
            .join(wh.shipmethod.select("shipmethodid", F.col("name").alias("shipmethod")), "shipmethodid", "left")
            .join(wh.product.select("productid", F.col("exid").alias("_prod")), "productid", "left")
            .join(wh.city.select("cityid", F.col("name").alias("city")), "cityid", "left")
            .select("salesorderid", "salesorderdetailid", "saledate",
                    F.col("_cust").alias("customerid"), "currencycode", "shipmethod",
                    F.col("_prod").alias("productid"), "city", "quantity", "price", "revenue"))


def _per_name(named: DataFrame) -> DataFrame:
    """One row per combination of names: members that share a name are summed."""
    measures = {"quantity": "long", "price": PRICE_SUM, "revenue": MONEY}
    return (named.groupBy(*(c for c in named.columns if c not in measures))
            .agg(*(F.sum(m).cast(kind).alias(m) for m, kind in measures.items())))


def yc_named(wh: Warehouse) -> DataFrame:
    """agg_sale_by_year_category with names in place of keys."""
    y = wh.salebyyearandcategory
    return _per_name(y.join(wh.year.select("yearid", "year"), "yearid", "left")
            .join(wh.customer.select("customerid", F.col("exid").alias("_cust")), "customerid", "left")
            .join(wh.currency.select("currencyid", "currencycode"), "currencyid", "left")
            .join(wh.shipmethod.select("shipmethodid", F.col("name").alias("shipmethod")), "shipmethodid", "left")
            .join(wh.category.select("categoryid", "category"), "categoryid", "left")
            .join(wh.city.select("cityid", F.col("name").alias("city")), "cityid", "left")
            .select("year", F.col("_cust").alias("customerid"), "currencycode", "shipmethod", "category",
                    "city", "quantity", "price", "revenue"))


def sc_named(wh: Warehouse) -> DataFrame:
    """agg_sale_by_country with names in place of keys."""
    s = wh.salebycountry
    return _per_name(s.join(wh.datet.select("dateid", F.to_date("datets").alias("saledate")), "dateid", "left")
            .join(wh.currency.select("currencyid", "currencycode"), "currencyid", "left")
            .join(wh.shipmethod.select("shipmethodid", F.col("name").alias("shipmethod")), "shipmethodid", "left")
            .join(wh.product.select("productid", F.col("exid").alias("_prod")), "productid", "left")
            .join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
            .select("saledate", "currencycode", "shipmethod", F.col("_prod").alias("productid"), "country",
                    "quantity", "price", "revenue"))


def fact_sale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sales fact, one row per order line (and per order without lines)."""
    return fact_sale_named(warehouse_for(spark, sf_dir))


def agg_sale_by_year_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales summed by year, customer, currency, ship method, category and city."""
    return yc_named(warehouse_for(spark, sf_dir))


def agg_sale_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales summed by day, currency, ship method, product and ship-to country."""
    return sc_named(warehouse_for(spark, sf_dir))
