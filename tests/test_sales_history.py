"""Ordered sales questions against reference SQL."""

from __future__ import annotations

import pytest

import oracle
from ledgerfold.plans import sales_history, sales_history_sql


@pytest.mark.parametrize("name", ["customer_order_history", "customer_revenue_ranking", "unusual_quantities", "line_revenue_quantiles"])
def test_matches_reference_sql(spark, sf_mid, name):
    df = getattr(sales_history, f"run_{name}")(spark, sf_mid)
    oracle.assert_same(df, oracle.duck(sf_mid), getattr(sales_history_sql, f"{name.upper()}_SQL"))
