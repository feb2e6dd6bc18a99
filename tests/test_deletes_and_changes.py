"""Cascading deletes, corrected ship dates and line reconciliation against brute force and their own laws."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

import oracle
from ledgerfold.plans import deletes
from ledgerfold.plans.reconcile import reconcile_lines
from ledgerfold.sources.catalog import write_split
from ledgerfold.sources.tables import Source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def brute_deletes(folder, table, keys, values):
    """Counts per table after deleting by plain SQL until nothing changes."""
    con = duckdb.connect()
    for t in deletes.TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT *, false AS gone FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    con.execute(f"UPDATE {table} SET gone = true WHERE {keys} IN ({values})")
    before = -1
    while (total := sum(con.execute(f"SELECT count(*) FROM {t} WHERE gone").fetchone()[0] for t in deletes.TABLES)) > before:
        before = total
        for child, columns, parent, parent_keys in deletes.REFERENCES:
            same = " AND ".join(f"c.{c} = p.{p}" for c, p in zip(columns, parent_keys))
            con.execute(f"UPDATE {child} c SET gone = true WHERE NOT gone AND EXISTS (SELECT 1 FROM {parent} p WHERE p.gone AND {same})")
    return {t: con.execute(f"SELECT count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM {t}").fetchone() for t in deletes.TABLES}


def test_deleting_accounts_takes_all_that_refers_to_them(spark, folder):
    latest = "SELECT customerid FROM buyers GROUP BY 1 HAVING max(modifieddate) < TIMESTAMP '2018-01-01'"
    got = {r.tablename: (r.rowsdeleted, r.rowskept) for r in deletes.run_delete_accounts_cascade(spark, folder).collect()}
    assert got == brute_deletes(folder, "buyers", "customerid", latest)


def test_deleting_products_reaches_lines_in_two_ways(spark, folder, scratch):
    src = Source(spark, folder)
    got = {r.tablename: (r.rowsdeleted, r.rowskept) for r in deletes.delete_where(src, "products", F.col("productid") % 7 == 0, scratch + "/a").collect()}
    assert got == brute_deletes(folder, "products", "productid", "SELECT productid FROM products WHERE productid % 7 = 0")
    assert got["order_lines"][0] > 0 and got["offer_products"][0] > 0


def test_one_altered_line_is_found(spark):
    fresh = spark.range(200_000).select(F.col("id").alias("salesorderid"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("salesorderdetailid"),
                                        F.lit(2).cast("decimal(38,2)").alias("revenue"), F.lit("x").alias("city"))
    assert reconcile_lines(fresh, fresh).isEmpty()
    changed = fresh.withColumn("city", F.when(F.col("salesorderid") == 70_000, None).otherwise(F.col("city")))
    assert [tuple(r)[:3] for r in reconcile_lines(changed, fresh).collect()] == [(70_000, None, "changed")]


def test_compared_facts_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def city(order):
        computed.add(1)
        return "x"

    fresh = spark.range(100).select(F.col("id").alias("salesorderid"), F.col("id").alias("salesorderdetailid"),
                                    F.lit(2).cast("decimal(38,2)").alias("revenue"), F.lit("x").alias("city"))
    changed = fresh.where("salesorderid != 7").withColumn("city", city("salesorderid"))
    assert [tuple(r)[:3] for r in reconcile_lines(changed, fresh).collect()] == [(7, 7, "missing")]
    assert computed.value == 99


def test_rows_are_split_without_a_sort(spark, scratch, monkeypatch):
    """Spark sorts the rows of a task by the folder's column unless it may keep several files open."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before, rows = spark.conf.get(setting), spark.range(10).withColumn("deleted", F.col("id") % 2 == 0)
    write_split(rows, "deleted", f"{scratch}/split")
    deletes.delete_cascade({"products": rows.select("id")}, "products", ("id",), rows.where("deleted").select("id"), f"{scratch}/cascade")
    assert len(seen) == 2 and min(seen) >= 2 and spark.conf.get(setting) == before
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/split/deleted=true").collect()) == [0, 2, 4, 6, 8]
