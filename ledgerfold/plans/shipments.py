"""Order headers with corrected ship dates, stored by order year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import ntz
from ledgerfold.session import input_tag, run_folder
from ledgerfold.sources.parts import read_parts, replace_parts
from ledgerfold.sources.tables import Source

DEFAULT_CUT = dt.datetime(2022, 10, 1)


def corrected(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with the ship date of each order's latest change, even a null one, and ``changed``: whether it differs.

    The changes are brought down to one per order before they meet the orders.
    """
    latest = changes.groupBy("salesorderid").agg(
        F.max_by(F.struct(F.col("shipdate").cast("timestamp_ntz").alias("new")), F.struct("changedat", "changeid")).alias("_change"))
    shipdate = F.when(F.col("_change").isNull(), F.col("shipdate")).otherwise(F.col("_change.new"))
    return (orders.join(latest, "salesorderid", "left").withColumn("_new", shipdate)
            .select(*(F.col("_new" if c == "shipdate" else c).alias(c) for c in orders.columns),
                    (~F.col("_new").eqNullSafe(F.col("shipdate"))).alias("changed")))


def _by_year(orders: DataFrame, root: str) -> dict[str, str]:
    return replace_parts(orders.withColumn("_year", F.year("orderdate")).repartition("_year", F.col("salesorderid") % 8).drop("_year")
                         .withColumn("orderyear", F.year("orderdate")), "orderyear", root)


def apply_changes(spark: SparkSession, root: str, schema, changes: DataFrame) -> list[str]:
    """Applies ship date changes to the stored table and returns the years rewritten.

    Only years in which a ship date really changes are read again and rewritten.
    """
    touched = corrected(read_parts(spark, root, schema), changes).where("changed").select(F.year("orderdate").cast("string").alias("year"))
    years = sorted(r.year for r in touched.distinct().collect())  # one row per year
    if years:
        _by_year(corrected(read_parts(spark, root, schema, years), changes).drop("changed"), root)
    return years


def run_apply_shipment_changes(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The order headers stored with the changes before ``cut``, after those since have been applied."""
    src, root = Source(spark, folder), run_folder(spark, "order-headers", input_tag(folder))
    changes = src.table("shipment_changes")
    orders = src.orders
    early = F.col("changedat") < ntz(cut)
    _by_year(corrected(orders, changes.where(early)).drop("changed"), root)
    apply_changes(spark, root, orders.schema, changes.where(~early))
    return read_parts(spark, root, orders.schema)
