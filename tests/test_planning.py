"""Sizes of candidate aggregates against exact counts, and forecasts against what was sold."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerfold.plans import planning, warehouse_sql
from ledgerfold.plans.warehouse import warehouse_for

LEVELS_SQL = f"""
WITH fact AS ({warehouse_sql.FACT_SALE_SQL}),
category AS (SELECT DISTINCT productid, coalesce(category, 'no category') AS category FROM products)
SELECT f.productid AS product, c.category, f.saledate AS day, date_trunc('month', f.saledate) AS month, year(f.saledate) AS year,
       f.customerid AS customer, f.city, f.currencycode AS currency, f.shipmethod
FROM fact f LEFT JOIN category c USING (productid)"""


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_sizes_are_close_to_exact_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    con = oracle.duck(folder)
    con.execute(f"CREATE TEMP TABLE sales AS {LEVELS_SQL}")
    got = planning.run_size_candidate_aggregates(spark, folder).collect()
    assert len({r[:6] for r in got}) == len(got) == 288
    for *levels, n in got:
        if "country" in levels:
            continue
        kept = [level for level in levels if level != "all"]
        exact = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(kept)} FROM sales)").fetchone()[0] if kept else 1
        assert abs(n - exact) <= max(0.05 * exact, 2), levels


def test_country_groups_are_counted_by_name(spark, sf_small):
    wh = warehouse_for(spark, sf_small)
    country = wh.city.join(wh.country.withColumnRenamed("name", "country"), "countryid", "left").select("cityid", "country")
    exact = wh.sale.join(country, "cityid", "left").select("country", "customerid").distinct().count()
    got = planning.size_candidate_aggregates(wh).where(
        "product = 'all' AND date = 'all' AND customer = 'customer' AND city = 'country' AND currency = 'all' AND shipmethod = 'all'")
    assert abs(got.first()["rowcount"] - exact) <= max(0.05 * exact, 2)


def test_groups_that_fit_a_sketch_are_counted_exactly(spark, sf_small):
    wh = warehouse_for(spark, sf_small)
    got = {tuple(r)[:6]: r["rowcount"] for r in planning.size_candidate_aggregates(wh, lg_k=13).collect()}
    for levels, columns in {("product", "day", "customer", "all", "all", "all"): ["productid", "dateid", "customerid"],
                            ("product", "all", "customer", "all", "all", "all"): ["productid", "customerid"],
                            ("product", "day", "all", "all", "all", "all"): ["productid", "dateid"]}.items():
        exact = wh.sale.select(*columns).distinct().count()
        assert 1000 < exact < 2**13 and got[levels] == exact


def test_an_empty_fact_has_no_groups(spark, sf_small):
    wh = warehouse_for(spark, sf_small)
    empty = replace(wh, tables=wh.tables | {"sale": wh.sale.limit(0)})
    assert {r["rowcount"] for r in planning.size_candidate_aggregates(empty).collect()} == {0}
    assert planning.forecast_category_units(empty).count() == 0


def _units(wh) -> dict[tuple[str, str], int]:
    named = (wh.sale.join(wh.product.select("productid", "categoryid"), "productid").join(wh.category.select("categoryid", "category"), "categoryid")
             .join(wh.datet.select("dateid", "month"), "dateid"))
    return {(r["category"], r["month"]): r["units"] for r in named.groupBy("category", "month").agg(F.sum("quantity").alias("units")).collect()}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_years_units(spark, data_root, name):
    wh = warehouse_for(spark, os.path.join(data_root, name))
    sold = _units(wh)
    got = planning.forecast_category_units(wh).collect()
    assert len(got) == 12 * len({c for c, m in sold if m < "2022"}) and all(r["quantity"] >= 0 for r in got)
    error = sum(abs(r["quantity"] - sold.get((r["category"], r["month"]), 0)) for r in got)
    repeated = sum(abs(sold.get((r["category"], "2021" + r["month"][4:]), 0) - sold.get((r["category"], r["month"]), 0)) for r in got)
    assert error < repeated


def test_forecast_uses_earlier_sales_only(spark, sf_small):
    wh = warehouse_for(spark, sf_small)
    first = dt.date(2021, 7, 1)
    later = wh.datet.where(F.col("datets") >= F.lit("2021-07-01").cast("timestamp_ntz")).select("dateid")
    cut = replace(wh, tables=wh.tables | {"sale": wh.sale.join(later, "dateid", "left_anti")})
    want = sorted(map(tuple, planning.forecast_category_units(wh, first).collect()))
    assert want and sorted(map(tuple, planning.forecast_category_units(cut, first).collect())) == want
    assert {m for _, m, _ in want} == {f"2021 {m:02}" for m in range(7, 13)} | {f"2022 {m:02}" for m in range(1, 7)}
