"""Questions over a loaded order sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_by_priority(sheet: DataFrame, priority: str = "SEA CARGO 5") -> DataFrame:
    """Sheet rows of one priority, matched exactly."""
    return sheet.where(F.col("order_priority") == priority)


def orders_in_period(sheet: DataFrame, start: dt.date = dt.date(2021, 11, 1),
                     end: dt.date = dt.date(2022, 2, 28)) -> DataFrame:
    """Sheet rows dated within [start, end], compared as dates."""
    return sheet.where(F.col("order_date").between(F.lit(start), F.lit(end)))


def top_orders_by_profit(sheet: DataFrame, k: int = 5, start: dt.date = dt.date(2021, 11, 1),
                         end: dt.date = dt.date(2022, 2, 28)) -> DataFrame:
    """The k most profitable orders of a period (profit as a number, NULL last, then order id)."""
    return (orders_in_period(sheet, start, end)
            .orderBy(F.col("profit").desc_nulls_last(), F.col("order_id").asc_nulls_last()).limit(k))
