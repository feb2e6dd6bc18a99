"""Copying operational tables from a relational database over JDBC.

Each table is read in parallel key ranges: the bounds of its leading
numeric key come from one small aggregate query pushed to the database,
and Spark splits that range over ``partitions`` concurrent reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.catalog import save_table
from ledgerfold.sources.schemas import OPERATIONAL_TABLES, PRIMARY_KEYS


def load_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read one table; with ``partition_column`` the read is split into key ranges."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(partitions, hi - lo + 1)), properties=props)


def leading_keys() -> dict[str, str]:
    """The first primary-key column of each operational table."""
    out: dict[str, str] = {}
    for table, keys in PRIMARY_KEYS:
        out.setdefault(table, keys[0])
    return out


def import_all_tables(spark: SparkSession, url: str, database: str, root: str,
                      tables: list[str] | tuple[str, ...] = OPERATIONAL_TABLES,
                      properties: dict[str, str] | None = None, partitions: int = 8) -> DataFrame:
    """Copy every listed table into ``database``, replacing earlier copies.

    Returns (tablename, rowcount) counted from the stored copies.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    keys = leading_keys()
    counts = []
    for name in tables:
        df = load_jdbc(spark, url, name, properties, keys.get(name.lower()), partitions)
        df = df.toDF(*[c.lower() for c in df.columns])
        stored = save_table(df, database, name.lower(), f"{root}/{name.lower()}")
        counts.append(stored.select(F.lit(name.lower()).alias("tablename"), F.count(F.lit(1)).alias("rowcount")))
    return reduce(lambda a, b: a.unionByName(b), counts)
