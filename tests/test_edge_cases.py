"""Hand-made tables with the awkward cases, checked against reference SQL
and against values worked out by hand.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

import oracle
from ledgerfold.plans import dashboards, reports
from ledgerfold.plans import warehouse as W
from ledgerfold.plans import warehouse_sql as S
from ledgerfold.sources.schemas import OPERATIONAL_SCHEMAS

TS = dt.datetime(2020, 1, 1)


def _day(y, m, d):
    return dt.datetime(y, m, d)


TABLES = {
    # two provinces share a city name; three countries plus one without territory (even count of four)
    "provinces": [
        (1, "AA ", "US", "Federated Shores", False, "Prov A", 1),
        (2, "BB ", "US", "Federated Shores", False, "Prov B", 1),
        (3, "VV ", "VL", "Valdoria", False, "Prov V", 2),
        (4, "NN ", "NA", "Nalora", False, "Prov N", None),
        (5, "KK ", "KE", "Kelmar", False, "Prov K", None),
    ],
    "territories": [(1, "Shores", "US", "Federated Shores", "West"), (2, "Valdoria", "VL", "Valdoria", "Mid")],
    # a rep without territory
    "sales_reps": [
        (10, 1, "Ann", "Lee", D("100.0000"), D("0.0100"), TS),
        (11, None, "Bob", "Ray", None, D("0.0000"), TS),
    ],
    # two stores share a name; one store has no salesperson
    "storefronts": [
        (100, "Shop A", 10, None, TS),
        (101, "Shop A", 11, None, TS),
        (102, "Shop B", None, None, TS),
        (103, "Shop C", 10, None, TS),
    ],
    # customer 5 has no store; customer 2 moved store in a later version
    "buyers": [
        (1, None, 100, None, "AC1", "Ada", "One", TS),
        (2, None, 100, None, "AC2", "Ben", "Two", TS),
        (2, None, 101, None, "AC2", "Ben", "Two", _day(2021, 6, 1)),
        (3, None, 102, None, "AC3", "Cy", "Three", TS),
        (4, None, 103, None, "AC4", "Di", "Four", TS),
        (5, 55, None, None, "AC5", "Ed", None, TS),
    ],
    "addresses": [
        (1, "1 Road", None, "Town", 1, "11", TS),
        (2, "2 Road", None, "Town", 2, "22", TS),
        (3, "3 Road", None, " Vale ", 3, "33", TS),
        (4, "4 Road", None, "Nook", 4, "44", TS),
        (5, "5 Road", None, "Keep", 5, "55", TS),
    ],
    # product 777 shares its name with product 778; product 3 has no subcategory
    "products": [
        (777, "Bike", "BK-1", D("10.0000"), 1, "Road", 1, "Cycles", "6AC0", TS),
        (778, "Bike", "BK-2", D("10.0000"), 1, "Road", 1, "Cycles", None, TS),
        (779, "Frame", "FR-1", D("5.0000"), 2, "Parts", 2, "Components", "F0", TS),
        (3, "Thing", "TH-1", D("1.0000"), None, None, None, None, None, TS),
    ],
    "product_changes": [(1, 777, _day(2021, 2, 1), "Bike Pro", 1, D("11.0000"))],
    "ship_methods": [(1, "ROAD PARCEL 1", D("1.0000"), D("1.0000")), (5, "SEA CARGO 5", D("1.0000"), D("1.0000"))],
    "rate_quotes": [(1, _day(2021, 1, 5), "USD", "VLK", D("2.0000"), D("2.0000"))],
    "order_headers": [
        # salesorderid, rev, orderdate, due, ship, status, online, po, customer, rep, territory,
        # bill, shipto, shipmethod, ccode, rate, tax, freight, comment, modified
        (1, 1, _day(2021, 1, 5), _day(2021, 1, 9), _day(2021, 1, 6), 5, False, "PO1", 1, 10, 1, 1, 1, 1, None, None,
         D("1.0000"), D("1.0000"), None, TS),
        (2, 1, _day(2021, 1, 5), _day(2021, 1, 9), _day(2021, 1, 6), 5, False, "PO2", 2, 11, 1, 2, 2, 5, None, 1,
         D("1.0000"), D("1.0000"), None, TS),
        (3, 1, _day(2021, 3, 10), _day(2021, 3, 12), _day(2021, 3, 11), 5, False, "PO3", 3, None, 2, 3, 3, 1, None,
         None, D("1.0000"), D("1.0000"), None, TS),
        (4, 1, _day(2021, 3, 11), _day(2021, 3, 12), _day(2021, 3, 11), 5, True, None, 4, None, None, 4, 4, 1, None,
         None, D("1.0000"), D("1.0000"), None, TS),  # no lines
        (5, 1, _day(2021, 12, 20), _day(2021, 12, 22), _day(2021, 12, 21), 5, True, None, 5, None, 2, 3, 3, 5, None,
         None, D("1.0000"), D("1.0000"), None, TS),
        (6, 1, _day(2022, 5, 1), _day(2022, 5, 3), _day(2022, 5, 2), 5, True, None, 4, None, None, 5, 5, 1, None,
         None, D("1.0000"), D("1.0000"), None, TS),
        (6, 1, _day(2022, 5, 1), _day(2022, 5, 3), _day(2022, 5, 2), 5, True, None, 4, None, None, 5, 5, 1, None,
         None, D("1.0000"), D("1.0000"), None, TS),  # exported twice
        (7, 1, _day(2022, 6, 1), _day(2022, 6, 3), _day(2022, 6, 2), 5, True, None, 5, None, None, 4, 4, 1, None,
         None, D("1.0000"), D("1.0000"), None, TS),
    ],
    "order_lines": [
        # salesorderid, detail, tracking, qty, product, offer, unitprice, discount, modified
        (1, 1, None, 1, 777, 1, D("0.0050"), D("0.0000"), TS),  # worth exactly half a cent
        (1, 2, None, 300, 777, 1, D("10.0000"), None, TS),  # NULL discount counts as 0
        (2, 3, None, 300, 778, 1, D("10.0000"), D("0.5000"), TS),  # rate 2: same revenue as line 2
        (3, 4, None, 150, 777, 1, D("20.0000"), D("0.0000"), TS),
        (3, 5, None, 150, 777, 1, D("20.0000"), D("0.0000"), TS),  # same order, same product
        (5, 6, None, 10, 779, 1, D("200.0000"), D("0.0000"), TS),
        (5, 7, None, 2, 3, 1, D("1.0000"), D("0.0000"), TS),
        (6, 8, None, 600, 777, 1, D("10.0000"), D("0.0000"), TS),
        (6, 8, None, 600, 777, 1, D("10.0000"), D("0.0000"), TS),  # exported twice
        (99, 9, None, 5, 777, 1, D("1.0000"), D("0.0000"), TS),  # line of an unknown order
        (7, 10, None, 10, 779, 1, D("10.0000"), D("0.0000"), TS),
    ],
}


CHANGES_AND_OFFERS = {
    "shipment_changes": "changeid long, salesorderid long, changedat timestamp_ntz, shipdate timestamp_ntz",
    "offer_products": "specialofferid long, productid long, modifieddate timestamp_ntz"}


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, OPERATIONAL_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name, schema in CHANGES_AND_OFFERS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, W.warehouse_for(spark, folder), oracle.duck(folder)


def test_everything_matches_reference_sql(edge):
    folder, wh, con = edge
    oracle.assert_same(W.fact_sale_named(wh), con, S.FACT_SALE_SQL)
    oracle.assert_same(W.yc_named(wh), con, S.AGG_SALE_BY_YEAR_CATEGORY_SQL)
    oracle.assert_same(W.sc_named(wh), con, S.AGG_SALE_BY_COUNTRY_SQL)
    for name, fn in reports.REPORT_SUITE.items():
        oracle.assert_same(fn(wh), con, getattr(S, name.upper() + "_SQL"))
    for name in ["dash_top_stores", "dash_top_stores_per_country", "dash_weekday_revenue", "dash_category_trend"]:
        oracle.assert_same(getattr(dashboards, name)(wh), con, getattr(S, name.upper() + "_SQL"))


def test_hand_worked_values(edge):
    folder, wh, con = edge
    fact = {(r.salesorderid, r.salesorderdetailid): r for r in W.fact_sale_named(wh).collect()}
    assert fact[(1, 1)].revenue == D("0.01")  # half a cent rounds away from zero
    assert fact[(1, 2)].revenue == D("3000.00")
    assert fact[(2, 3)].revenue == D("3000.00") and fact[(2, 3)].currencycode == "VLK"
    assert fact[(4, None)].productid is None and fact[(4, None)].quantity is None
    assert fact[(3, 4)].city == "Vale, VV"
    assert (99, 9) not in fact and sum(1 for k in fact if k[0] == 6) == 1
    assert fact[(5, 7)].productid == 3
    # Shop A merges two stores (6000.01); Shop B and Shop C tie at 6000.00 and share rank 2
    top = [(r.store, r.totrevenue, r.storerank) for r in reports.top_stores_surplus(wh).collect()]
    assert top == [("Shop A", D("6000.01"), 1), ("Shop B", D("6000.00"), 2), ("Shop C", D("6000.00"), 2)]
    surplus = {r.store: r.surplus for r in reports.top_stores_surplus(wh).collect()}
    assert surplus["Shop A"] == D("0.01")  # 6000.01 - 18000.01 / 3 = 0.00666.. -> 0.01
    # both products named Bike count for the bulk day; one city name in two provinces stays two cities
    cities = [r.city for r in reports.cities_with_bulk_day(wh).collect()]
    assert cities == ["Town, AA", "Town, BB", "Vale, VV"]
    # the moving sum skips the month without sales
    months = [r.month for r in reports.top_city_moving_sum(wh).collect()]
    assert "2021 02" not in months
    # four countries with revenue (100.00, 6000.00, 6000.01, 8002.00): the lower median is 6000.00
    above = {r.name for r in reports.countries_above_median(wh).collect()}
    assert above == {"Kelmar", "Federated Shores", "Valdoria"}
