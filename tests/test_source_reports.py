"""Reports on the operational tables against reference SQL."""

from __future__ import annotations

import os

import pytest

import oracle
from ledgerfold.plans import source_reports as SR
from ledgerfold.plans import source_reports_sql as S
from ledgerfold.sources.tables import Source

NAMES = ["src_category_revenue_in_year", "src_revenue_by_category_year", "src_products_in_week",
         "src_cities_with_bulk_day", "src_revenue_by_currency_year", "src_quantity_by_country_shipmethod",
         "src_salesperson_units", "src_store_units_by_year", "src_store_units"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return Source(spark, folder), oracle.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_source_report(source, name):
    src, con = source
    oracle.assert_same(getattr(SR, name)(src), con, getattr(S, name.upper() + "_SQL"))
