"""A stored sales warehouse that takes in new orders, lines and accounts.

The fact and both aggregates are kept in one part per year. A refresh derives the
fact rows of the orders that the new rows touch, compares them with the stored ones
and rewrites only years in which they differ. One published list names the parts of
all tables, so readers see the whole warehouse before or after a refresh, and a
refresh that stops halfway changes nothing.

Members keep their surrogate keys: accounts get new values in place, new accounts
take keys above all earlier ones, and the calendar grows at either end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import CALENDAR_END, CALENDAR_START, ntz
from ledgerfold.plans import dimensions as D
from ledgerfold.plans.maintenance import overwrite_customers
from ledgerfold.plans.warehouse import (AGGREGATE_TABLES, DIMENSION_TABLES, FACT_TABLE, Warehouse, agg_by_country_table,
                                        agg_by_year_category_table, build_dimensions, calendar_span, fact_sale_table,
                                        table_counts, year_key)
from ledgerfold.session import input_tag, run_folder
from ledgerfold.sources.parts import current_parts, publish, write_parts
from ledgerfold.sources.tables import Source

DEFAULT_CUT = dt.datetime(2022, 10, 1)
#: The tables whose rows arrive over time.
ARRIVING = ("order_headers", "order_lines", "buyers")


def differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other; null values are equal."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    return signed.groupBy(*new.columns).agg(F.sum("_sign").alias("_sign")).where("_sign != 0").drop("_sign")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _store_years(facts: DataFrame, dims: dict[str, DataFrame], start: dt.date) -> dict[str, str]:
    """Stores fact rows of whole years, and both aggregates of them, by year."""
    years = write_parts(facts, "yearid", ["dateid"])
    if not years:
        return {}
    sale = facts.sparkSession.read.schema(facts.schema).parquet(*years.values())
    stored = {f"{FACT_TABLE}/{year}": path for year, path in years.items()}
    by_country = agg_by_country_table(sale, dims["city"]).withColumn("yearid", year_key(F.col("dateid"), start))
    for name, table in (("salebyyearandcategory", agg_by_year_category_table(sale, dims["datet"], dims["product"])),
                        ("salebycountry", by_country)):
        stored |= {f"{name}/{year}": path for year, path in write_parts(table, "yearid").items()}
    return stored


def store_warehouse(src: Source, root: str) -> None:
    """Builds the warehouse of ``src`` and publishes it under ``root``."""
    spark, run = src.spark, run_folder(src.spark, "refresh")
    start, end = calendar_span(src, CALENDAR_START, CALENDAR_END)
    dims = build_dimensions(spark, src, lambda name, df: _save(df, f"{run}/{name}"), start, end)
    parts = {name: f"{run}/{name}" for name in DIMENSION_TABLES}
    facts = fact_sale_table(src, dims, start).withColumn("yearid", year_key(F.col("dateid"), start))
    empty = facts.limit(0)  # gives each table its columns, even without a single year
    for name, table in ((FACT_TABLE, empty), ("salebyyearandcategory", agg_by_year_category_table(empty, dims["datet"], dims["product"])),
                        ("salebycountry", agg_by_country_table(empty, dims["city"]).withColumn("yearid", F.lit(None).cast("long")))):
        parts[f"{name}/columns"] = f"{run}/{name}"
        _save(table, f"{run}/{name}")
    publish(spark, root, current_parts(spark, root)[0] + 1, parts | _store_years(facts, dims, start))


def open_warehouse(spark: SparkSession, parts: dict[str, str]) -> Warehouse:
    """The warehouse made of ``parts``, as ``current_parts`` returns them."""
    tables = {name: spark.read.parquet(parts[name]) for name in DIMENSION_TABLES}
    for name in (FACT_TABLE, *AGGREGATE_TABLES):
        schema = spark.read.parquet(parts[f"{name}/columns"]).schema
        tables[name] = spark.read.schema(schema).parquet(*(path for part, path in parts.items() if part.startswith(f"{name}/")))
    tables["salebycountry"] = tables["salebycountry"].drop("yearid")
    return Warehouse(spark, "", tables, tables["datet"].where("dateid = 1").first().datets.date())


def refresh_warehouse(src: Source, arrived: dict[str, DataFrame], root: str) -> list[str]:
    """Brings the warehouse under ``root`` up to date and returns the names of the parts that changed.

    ``src`` holds all rows, ``arrived`` those of the tables in ``ARRIVING`` that are new since
    the last refresh. Rows that were taken in before change nothing.
    """
    spark, run = src.spark, run_folder(src.spark, "refresh")
    version, old = current_parts(spark, root)
    wh, parts = open_warehouse(spark, old), dict(old)
    start, dims = wh.calendar_start, {name: wh.tables[name] for name in DIMENSION_TABLES}

    def exchange(name: str, df: DataFrame) -> None:
        dims[name], parts[name] = _save(df, f"{run}/{name}"), f"{run}/{name}"

    customer = _save(overwrite_customers(src, wh.customer, wh.salesperson), f"{run}/customer")
    if not differences(customer, wh.customer).isEmpty():
        dims["customer"], parts["customer"] = customer, f"{run}/customer"
    known = wh.datet.agg(F.min("datets").alias("first"), F.max("datets").alias("last")).first()
    span = known.first.date(), known.last.date()
    first, last = calendar_span(src.with_tables(order_headers=arrived["order_headers"]), *span)
    if (first, last) != span:
        exchange("year", D.dim_year(spark, first.year, last.year, start.year))
        exchange("datet", D.dim_date(spark, first, last, start))

    new_accounts = customer.join(wh.customer, "exid", "left_anti").select(F.col("exid").alias("customerid"))
    touched = _save(arrived["order_headers"].select("salesorderid").union(arrived["order_lines"].select("salesorderid"))
                    .union(src.order_headers.join(new_accounts, "customerid", "left_semi").select("salesorderid"))
                    .distinct(), f"{run}/touched")

    def of_touched(df: DataFrame) -> DataFrame:
        return df.join(touched, "salesorderid", "left_semi")

    orders = src.with_tables(order_headers=of_touched(src.order_headers), order_lines=of_touched(src.order_lines))
    fresh = _save(fact_sale_table(orders, dims, start).withColumn("yearid", year_key(F.col("dateid"), start)), f"{run}/facts")
    year = F.coalesce(F.col("yearid").cast("string"), F.lit("null"))
    changed = {r.year for r in differences(fresh, of_touched(wh.sale)).select(year.alias("year")).distinct().collect()}  # one row per year
    if changed:
        stored = [old[f"{FACT_TABLE}/{y}"] for y in changed if f"{FACT_TABLE}/{y}" in old]
        rows = fresh.where(year.isin(*changed))
        if stored:
            rows = rows.unionByName(spark.read.schema(wh.sale.schema).parquet(*stored).join(touched, "salesorderid", "left_anti"))
        parts = {part: path for part, path in parts.items() if part.partition("/")[2] not in changed} | _store_years(rows, dims, start)
    if parts != old:
        publish(spark, root, version + 1, parts)
    return sorted(part for part in parts.keys() | old.keys() if parts.get(part) != old.get(part))


def run_refresh_sales_warehouse(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Rows per table of a warehouse built from what was known at ``cut``, and after it took in the rest."""
    src, root = Source(spark, folder), run_folder(spark, "refreshed", input_tag(folder))
    known = F.coalesce(F.col("modifieddate") < ntz(cut), F.lit(False))
    store_warehouse(src.with_tables(**{name: src.table(name).where(known) for name in ARRIVING}), root)
    before = table_counts(open_warehouse(spark, current_parts(spark, root)[1])).withColumnRenamed("rowcount", "rowsbefore")
    refresh_warehouse(src, {name: src.table(name).where(~known) for name in ARRIVING}, root)
    return before.join(table_counts(open_warehouse(spark, current_parts(spark, root)[1])), "tablename")
