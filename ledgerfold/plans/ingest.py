"""Loading the order system's tab-separated exports into catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.plans.steps import run_in_order
from ledgerfold.sources.catalog import save_table
from ledgerfold.sources.delimited import load_delimited
from ledgerfold.sources.schemas import OPERATIONAL_SCHEMAS


def ingest_exports(spark: SparkSession, export_root: str, database: str, root: str,
                   schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Load ``<export_root>/<table>/`` for every table into ``database.<table>``.

    Each table is cleaned, decoded, cast to its declared types and written
    over the earlier catalog table. Lines that fail their types go to
    ``database.rejected_lines`` with table, file, line number and reason.
    Returns the stored tables.
    """
    schemas = schemas or OPERATIONAL_SCHEMAS
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    rejects: dict[str, DataFrame] = {}

    def load(name: str, schema: T.StructType) -> DataFrame:
        rows, bad = load_delimited(spark, f"{export_root}/{name}", schema)
        rejects[name] = bad.select(F.lit(name).alias("tablename"), "*")
        return save_table(rows, database, name, f"{root}/{name}")

    stored = run_in_order({name: ((), lambda done, n=name, s=schema: load(n, s)) for name, schema in schemas.items()})
    save_table(reduce(lambda a, b: a.unionByName(b), [rejects[n] for n in schemas]), database, "rejected_lines",
               f"{root}/rejected_lines")
    return stored
