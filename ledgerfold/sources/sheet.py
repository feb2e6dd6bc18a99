"""Loading an order sheet: comma-separated text with a header row of spaced names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the order sheet: header name -> (column name, type).
ORDER_SHEET_COLUMNS = {
    "Order ID": ("order_id", T.LongType()),
    "Order Date": ("order_date", T.DateType()),
    "Order Priority": ("order_priority", T.StringType()),
    "Profit": ("profit", T.DecimalType(19, 2)),
}


def snake_name(header: str) -> str:
    """'Order Priority' -> 'order_priority'."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def load_header_csv(spark: SparkSession, path: str,
                    columns: dict[str, tuple[str, T.DataType]] | None = None) -> DataFrame:
    """A header CSV with typed columns; an empty field is NULL.

    Fields are read as text under their header names and cast explicitly
    (dates as yyyy-MM-dd), so numbers sort as numbers and dates compare as
    dates; a field that does not parse becomes NULL.
    """
    columns = columns or ORDER_SHEET_COLUMNS
    text = T.StructType([T.StructField(h, T.StringType()) for h in columns])
    raw = (spark.read.option("header", "true").option("nullValue", "").option("emptyValue", "")
           .option("enforceSchema", "false").schema(text).csv(path))
    out = []
    for header, (name, dtype) in columns.items():
        c = F.col(f"`{header}`")
        if isinstance(dtype, T.DateType):
            typed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date")
        else:
            typed = c.try_cast(dtype)
        out.append(typed.alias(name))
    return raw.select(*out)
