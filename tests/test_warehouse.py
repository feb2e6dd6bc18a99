"""The warehouse tables, reports and dashboards against reference SQL, plus build invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerfold.plans import dashboards, dimension_queries, reports
from ledgerfold.plans import warehouse as W
from ledgerfold.plans import warehouse_sql as S

DIMENSIONS = ["dim_currency", "dim_shipmethod", "dim_country", "dim_city", "dim_salesperson",
              "dim_customer", "dim_category", "dim_product"]
DASHBOARDS = ["dash_category_trend", "dash_top_stores", "dash_top_stores_per_country", "dash_shipmethod_share",
              "dash_top_products", "dash_weekday_revenue"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, W.warehouse_for(spark, folder), oracle.duck(folder)


def test_fact_and_aggregates(built):
    folder, wh, con = built
    oracle.assert_same(W.fact_sale_named(wh), con, S.FACT_SALE_SQL)
    oracle.assert_same(W.yc_named(wh), con, S.AGG_SALE_BY_YEAR_CATEGORY_SQL)
    oracle.assert_same(W.sc_named(wh), con, S.AGG_SALE_BY_COUNTRY_SQL)


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimensions(built, spark, name):
    folder, wh, con = built
    oracle.assert_same(getattr(dimension_queries, name)(spark, folder), con, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", list(reports.REPORT_SUITE))
def test_reports(built, name):
    folder, wh, con = built
    oracle.assert_same(reports.REPORT_SUITE[name](wh), con, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboards(built, name):
    folder, wh, con = built
    oracle.assert_same(getattr(dashboards, name)(wh), con, getattr(S, name.upper() + "_SQL"))


def test_ordered_reports(built):
    folder, wh, con = built
    oracle.assert_same(reports.revenue_by_category_year(wh), con, S.REVENUE_BY_CATEGORY_YEAR_SQL, ordered=True)
    oracle.assert_same(dashboards.dash_category_trend(wh), con, S.DASH_CATEGORY_TREND_SQL, ordered=True)
    oracle.assert_same(dashboards.dash_weekday_revenue(wh), con, S.DASH_WEEKDAY_REVENUE_SQL, ordered=True)
    oracle.assert_same(reports.weekday_share(wh), con, S.WEEKDAY_SHARE_SQL, ordered=True)
    oracle.assert_same(reports.top_city_moving_sum(wh), con, S.TOP_CITY_MOVING_SUM_SQL, ordered=True)
    days = [r.dayofweek for r in reports.weekday_share(wh).collect()]
    assert days == [d for d in ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"] if d in days]


def test_invariants(built):
    folder, wh, con = built
    lines, no_lines = con.execute("""
        WITH h AS (SELECT DISTINCT salesorderid FROM order_headers),
             l AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_lines)
        SELECT (SELECT count(*) FROM l JOIN h USING (salesorderid)),
               (SELECT count(*) FROM h WHERE salesorderid NOT IN (SELECT salesorderid FROM l))""").fetchone()
    assert wh.sale.count() == lines + no_lines
    fact = wh.sale.agg(F.sum("quantity"), F.sum("revenue")).first()
    with_product = wh.sale.where(F.col("productid").isNotNull()).agg(F.sum("quantity"), F.sum("revenue")).first()
    with_city = wh.sale.where(F.col("cityid").isNotNull()).agg(F.sum("quantity"), F.sum("revenue")).first()
    yc = wh.salebyyearandcategory.agg(F.sum("quantity"), F.sum("revenue")).first()
    sc = wh.salebycountry.agg(F.sum("quantity"), F.sum("revenue")).first()
    assert tuple(yc) == tuple(with_product)
    assert tuple(sc) == tuple(with_city)
    assert fact[0] >= with_product[0]
    for dim, key in [("customer", "customerid"), ("city", "cityid"), ("product", "productid"),
                     ("currency", "currencyid"), ("shipmethod", "shipmethodid"), ("datet", "dateid")]:
        orphans = (wh.sale.where(F.col(key).isNotNull()).select(key).distinct()
                   .join(wh.tables[dim].select(key), key, "left_anti").count())
        assert orphans == 0, dim
        assert wh.tables[dim].groupBy(key).count().where("count > 1").count() == 0, dim


def test_rebuild_is_repeatable(spark, sf_small):
    first = {r.tablename: r.rowcount for r in W.build_sales_warehouse(spark, sf_small).collect()}
    second = {r.tablename: r.rowcount for r in W.build_sales_warehouse(spark, sf_small).collect()}
    assert first == second
    assert list(first) == list(W.WAREHOUSE_TABLES)


def test_reuse_in_a_later_session(spark, sf_small):
    first = W.warehouse_for(spark, sf_small)
    W._BUILT.clear()
    again = W.warehouse_for(spark, sf_small)
    for name in W.WAREHOUSE_TABLES:
        assert again.tables[name].count() == first.tables[name].count(), name
    stored = spark.table(f"{again.database}.sale")
    assert stored.count() == first.sale.count()
    assert set(again.sale.columns) == set(first.sale.columns)


def test_verification_passes_and_catches(built):
    from ledgerfold.sources.tables import Source
    folder, wh, con = built
    src = Source(wh.spark, folder)
    assert W.verify_warehouse(wh.tables, src).count() == 0
    broken = dict(wh.tables)
    broken["salebycountry"] = wh.salebycountry.limit(max(wh.salebycountry.count() - 1, 0))
    used = wh.sale.where(F.col("cityid").isNotNull()).select("cityid").first()[0]
    broken["city"] = wh.city.where(F.col("cityid") != used)
    checks = {r.check for r in W.verify_warehouse(broken, src).collect()}
    assert "salebycountry totals" in checks and any(c.endswith("-> city") for c in checks)
