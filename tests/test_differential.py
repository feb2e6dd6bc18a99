"""The operational-table answers against the warehouse answers.

The warehouse rounds each line's revenue, the operational reports round
each group once, so a group may differ by half a cent per line and no more.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfold.plans import reports, source_reports
from ledgerfold.plans import warehouse as W
from ledgerfold.sources.tables import Source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return Source(spark, folder), W.warehouse_for(spark, folder)


def _lines(wh, category, year):
    ids = wh.product.join(wh.category.where(F.col("category") == category), "categoryid").select("productid")
    days = wh.datet.where(F.year("datets") == year).select("dateid")
    return wh.sale.join(ids, "productid", "left_semi").join(days, "dateid", "left_semi").count()


@pytest.mark.parametrize("category,year", [("Cycles", 2021), ("Gear", 2020), ("Apparel", 2022)])
def test_category_revenue(both, category, year):
    src, wh = both
    a = source_reports.src_category_revenue_in_year(src, year, category).first()[0]
    b = reports.category_revenue_in_year(wh, year, category).first()[0]
    assert (a is None) == (b is None)
    if a is not None:
        assert abs(a - b) <= Decimal("0.005") * _lines(wh, category, year)


def test_units_by_country_and_method(both):
    src, wh = both
    a = {(r.countryname, r.shipmethodname): r.quantity
         for r in source_reports.src_quantity_by_country_shipmethod(src).collect()}
    b = {(r.country, r.shipmethod): r.numshipped
         for r in reports.quantity_by_country_shipmethod(wh).collect() if r.shipmethod is not None}
    assert a == b


def test_revenue_by_category_year(both):
    src, wh = both
    a = {(r.category or "no category", r.year): r.revenue for r in source_reports.src_revenue_by_category_year(src).collect()}
    b = {(r.category, r.year): r.totrevenue for r in reports.revenue_by_category_year(wh).collect()}
    known = {k for k in b if k[0] != "no category"}
    for k in known:
        assert abs(a[k] - b[k]) <= Decimal("0.005") * _lines(wh, k[0], k[1])
