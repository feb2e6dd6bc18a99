"""Running reference SQL on DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

OPERATIONAL = ("order_headers", "order_lines", "buyers", "storefronts", "addresses", "products",
               "product_changes", "provinces", "territories", "sales_reps", "ship_methods", "rate_quotes",
               "shipment_changes", "offer_products")


def duck(folder: str):
    con = duckdb.connect()
    for t in OPERATIONAL:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset (or a list when ``ordered``)."""
    got = rows(df)
    want = sql_rows(con, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
