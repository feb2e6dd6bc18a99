"""Reading the operational tables and collapsing their exported copies.

The order system exports some rows more than once (identical copies) and
keeps several versions of a customer account. The helpers here give the
one-row-per-key views every job starts from.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.keys import deal_out
from ledgerfold.sources.schemas import OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One operational table stored as ``<folder>/<name>.parquet``, in declared column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = OPERATIONAL_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Source:
    """Lazy handles on the operational tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._given = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._given:
            self._given[name] = read_table(self.spark, self.folder, name)
        return self._given[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in OPERATIONAL_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> Source:
        """The same source with some tables exchanged."""
        return Source(self.spark, self.folder, {**self._given, **tables})

    # -- one row per key --------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Order headers, exported copies collapsed (copies agree on every column).

        The second column changes no result. It keeps Spark from reusing this
        exchange for a later join on the order id, whose own exchange adaptive
        execution can then split where one order has a huge number of lines.
        """
        return self.table("order_headers").dropDuplicates(["salesorderid", "modifieddate"])

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines, exported copies collapsed by line id.

        Copies are few, so the lines are dealt out by id before they are compared.
        """
        return deal_out(self.table("order_lines"), "salesorderdetailid").dropDuplicates(["salesorderdetailid"])

    @cached_property
    def current_buyers(self) -> DataFrame:
        """The latest version of each customer account (largest modifieddate)."""
        b = self.table("buyers")
        cols = [c for c in b.columns if c != "customerid"]
        latest = F.max_by(F.struct(*cols), F.col("modifieddate")).alias("v")
        return b.groupBy("customerid").agg(latest).select("customerid", "v.*")


def orders_with_lines(orders: DataFrame, lines: DataFrame, keep_orders_without_lines: bool,
                      all_orders: DataFrame | None = None, all_lines: DataFrame | None = None) -> DataFrame:
    """Orders joined to their lines; optionally one row (NULL line columns)
    per order without lines.

    There is exactly one join, an inner join, whose partitions adaptive
    execution can split on either side, so an order with a huge number of
    lines does not end up in one task. Orders without lines are found from
    the order ids of the tables as exported (``all_orders``, ``all_lines``),
    where copies do no harm, and enter the join as placeholder line rows, so
    ``orders`` and ``lines`` are computed once.
    """
    if keep_orders_without_lines:
        ids = (orders if all_orders is None else all_orders).select("salesorderid").distinct()
        with_lines = (lines if all_lines is None else all_lines).select("salesorderid").distinct()
        lonely = ids.join(with_lines, "salesorderid", "left_anti")
        lines = lines.unionByName(lonely, allowMissingColumns=True)
    return orders.join(lines, "salesorderid", "inner")

