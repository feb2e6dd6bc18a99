"""Product versions, customer overwrites, cube profiles, slicing and reconciliation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerfold.plans import cube, cube_sql, maintenance, maintenance_sql, reconcile
from ledgerfold.plans import dimensions as D
from ledgerfold.plans import warehouse as W
from ledgerfold.sources.tables import Source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_product_versions(spark, folder):
    oracle.assert_same(maintenance.run_apply_product_versions(spark, folder), oracle.duck(folder),
                       maintenance_sql.APPLY_PRODUCT_VERSIONS_SQL)


def test_product_versions_laws(spark, folder):
    src = Source(spark, folder)
    category = D.dim_category(src).checkpoint()
    once = maintenance.apply_product_versions(src, D.dim_product(src, category), category).checkpoint()
    twice = maintenance.apply_product_versions(src, once, category).checkpoint()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    open_rows = once.groupBy("exid").agg(F.count_if(F.col("tots").isNull()).alias("n"))
    assert open_rows.where("n <> 1").count() == 0
    masters = once.groupBy("exid").agg(F.countDistinct("master").alias("m"))
    assert masters.where("m <> 1").count() == 0
    chained = (once.alias("a").join(once.alias("b"), (F.col("a.exid") == F.col("b.exid")) & (F.col("a.tots") == F.col("b.fromts")))
               .count())
    assert chained == once.where(F.col("tots").isNotNull()).count()


def test_overwrite_customers(spark, folder):
    oracle.assert_same(maintenance.run_overwrite_customers(spark, folder), oracle.duck(folder),
                       maintenance_sql.OVERWRITE_CUSTOMERS_SQL)


def test_overwrite_keeps_keys(spark, folder):
    src = Source(spark, folder)
    salesperson = D.dim_salesperson(src, D.dim_country(src)).checkpoint()
    cut = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    old = D.dim_customer(Source(spark, folder, {"buyers": src.buyers.where(F.col("modifieddate") < cut)}),
                         salesperson).checkpoint()
    new = maintenance.overwrite_customers(src, old, salesperson).checkpoint()
    again = maintenance.overwrite_customers(src, old, salesperson).checkpoint()
    kept = old.select("exid", F.col("customerid").alias("k0")).join(new, "exid")
    assert kept.where(F.col("k0") != F.col("customerid")).count() == 0
    assert new.groupBy("customerid").count().where("count > 1").count() == 0
    top = old.agg(F.max("customerid")).first()[0] or 0
    fresh = new.join(old.select("exid"), "exid", "left_anti")
    assert fresh.where(F.col("customerid") <= top).count() == 0
    assert sorted(map(tuple, new.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_profile_and_slice(spark, folder):
    con = oracle.duck(folder)
    oracle.assert_same(cube.run_profile_cube(spark, folder), con, cube_sql.PROFILE_CUBE_SQL)
    oracle.assert_same(cube.run_slice_sales(spark, folder), con, cube_sql.SLICE_SALES_SQL)
    oracle.assert_same(reconcile.run_reconcile_reports(spark, folder), con, cube_sql.RECONCILE_REPORTS_SQL)
    oracle.assert_same(cube.run_revenue_by_seller_country_year(spark, folder), con,
                       cube_sql.REVENUE_BY_SELLER_COUNTRY_YEAR_SQL, ordered=True)


def test_approx_profile_within_bounds(spark, folder):
    got = cube.run_approx_profile_cube(spark, folder).first().asDict()
    con = oracle.duck(folder)
    exact = con.execute(cube_sql._WITH + """
        SELECT count(*), count(DISTINCT productid), count(DISTINCT saledate), count(DISTINCT shipmethod),
               count(DISTINCT customerid), count(DISTINCT currencycode), count(DISTINCT city) FROM fact""").fetchone()
    names = ["facts", "products", "dates", "shipmethods", "customers", "currencies", "cities"]
    assert got["facts"] == exact[0]
    for name, x in zip(names[1:], exact[1:]):
        assert abs(got[name] - x) <= max(0.05 * x, 2), name


def test_slice_levels(spark, sf_small):
    wh = W.warehouse_for(spark, sf_small)
    total = wh.sale.agg(F.sum("revenue")).first()[0]
    by_year = cube.slice_sales(wh, by=["year"], measures=["revenue"]).agg(F.sum("revenue")).first()[0]
    assert by_year == total
    by_seller = cube.slice_sales(wh, by=["seller_country", "store"], measures=["quantity"])
    assert set(by_seller.columns) == {"seller_country", "store", "quantity"}
    with pytest.raises(ValueError):
        cube.slice_sales(wh, by=["galaxy"])
