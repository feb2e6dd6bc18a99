"""Deleting rows together with everything that refers to them, through all declared references."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.functions.calendar import ntz
from ledgerfold.session import input_tag, run_folder
from ledgerfold.sources.catalog import write_split
from ledgerfold.sources.schemas import COMPOSITE_FOREIGN_KEYS, FOREIGN_KEYS, OPERATIONAL_TABLES, PRIMARY_KEYS
from ledgerfold.sources.tables import Source

#: References that are followed: (child table, columns, parent table, columns).
REFERENCES = [*((child, (column,), parent, (key,)) for child, column, parent, key in FOREIGN_KEYS), *COMPOSITE_FOREIGN_KEYS,
              ("shipment_changes", ("salesorderid",), "order_headers", ("salesorderid",)),
              ("offer_products", ("productid",), "products", ("productid",))]
TABLES = (*OPERATIONAL_TABLES, "shipment_changes", "offer_products")
#: Accounts last changed before this day are deleted by default.
DEFAULT_DELETE_BEFORE = dt.datetime(2018, 1, 1)


def _reach(table: str) -> set[str]:
    """Every table that refers to ``table``, directly or through others."""
    found, new = set(), {table}
    while new:
        new = {child for child, _, parent, _ in REFERENCES if parent in new} - found
        found |= new
    return found


def _mark(rows: DataFrame, gone: list[tuple[tuple[str, ...], DataFrame]]) -> DataFrame:
    """``rows`` with ``deleted``: whether any of the values in ``gone`` stands in their columns.

    A value shared by a huge number of rows meets a single row, so Spark may split it.
    """
    marked = rows.withColumn("deleted", F.lit(False))
    for columns, values in gone:
        found = values.distinct().withColumn("_found", F.lit(True))
        marked = (marked.join(found, list(columns), "left")
                  .withColumn("deleted", F.col("deleted") | F.col("_found").isNotNull()).drop("_found"))
    return marked.select(*rows.columns, "deleted")


def delete_cascade(tables: dict[str, DataFrame], table: str, keys: tuple[str, ...], values: DataFrame, root: str) -> dict[str, DataFrame]:
    """The tables that lose rows, each stored with ``deleted`` telling which.

    First the rows of ``table`` go that hold one of ``values`` in ``keys``, then those
    that refer to a deleted row, until none is left. Null references, and those to rows
    that never existed, delete nothing. A table waits until every table it depends on is
    done, so it is stored once; only references in a circle take more rounds. Remaining
    and deleted rows lie in the folders ``deleted=false`` and ``deleted=true``.
    """
    spark = values.sparkSession
    gone: dict[str, dict[tuple, tuple[tuple[str, ...], DataFrame]]] = {table: {(): (keys, values)}}
    marked: dict[str, DataFrame] = {}
    lost: dict[str, int] = {}
    waiting, step = {table}, 0
    while waiting:
        ready = {t for t in waiting if not any(t in _reach(other) for other in waiting - {t})} or set(waiting)
        waiting, step = waiting - ready, step + 1
        for name in sorted(ready):
            rows, path = tables[name], f"{root}/step-{step}/{name}"
            write_split(_mark(rows, list(gone[name].values())), "deleted", path)
            stored = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("deleted", T.BooleanType())])).parquet(path)
            n = stored.where("deleted").count()
            if n == lost.get(name, 0):
                continue
            marked[name], lost[name] = stored, n
            for child, columns, parent, parent_keys in REFERENCES:
                if parent == name and child in tables:
                    dead = stored.where("deleted").select(*(F.col(k).alias(c) for k, c in zip(parent_keys, columns))).dropna()
                    gone.setdefault(child, {})[parent, columns] = columns, dead
                    waiting.add(child)
    return marked


def delete_where(src: Source, table: str, condition: Column, root: str) -> DataFrame:
    """Deletes the rows of ``table`` that meet ``condition`` with all that refer to them; counts per table.

    Of a customer account the latest row decides, and all its rows go.
    """
    keys = next(k for t, k in PRIMARY_KEYS if t == table)
    chosen = (src.current_buyers if table == "buyers" else src.table(table)).where(condition).select(*keys)
    tables = {name: src.table(name) for name in TABLES}
    marked = delete_cascade(tables, table, keys, chosen, root)
    counts = []
    for name, rows in tables.items():
        deleted = F.count_if("deleted") if name in marked else F.lit(0)
        counts.append(marked.get(name, rows).agg(F.count(F.lit(1)).alias("n"), deleted.cast("long").alias("rowsdeleted"))
                      .select(F.lit(name).alias("tablename"), "rowsdeleted", (F.col("n") - F.col("rowsdeleted")).alias("rowskept")))
    return reduce(DataFrame.unionByName, counts)


def run_delete_accounts_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Rows deleted and kept in every table once old accounts and all that refers to them are gone."""
    before = F.col("modifieddate") < ntz(DEFAULT_DELETE_BEFORE)
    return delete_where(Source(spark, folder), "buyers", before, run_folder(spark, "delete-accounts", input_tag(folder)))
