"""Writing tables to the catalog and to clustered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import run_folder


def recreate_database(spark: SparkSession, database: str, location: str) -> None:
    """Drop a database with its table entries and create it empty.

    Tables are registered as external tables on run folders, so dropping the
    entries leaves every earlier run's files in place.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")


def save_table(df: DataFrame, database: str, name: str, path: str,
               sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, register it as ``database.name``
    (replacing an earlier entry) and return the stored table.

    ``partition_by`` stores one folder per value, so filters on those
    columns skip whole folders; ``sort_by`` orders rows inside each file so
    Parquet statistics skip row groups.
    """
    spark = df.sparkSession
    if sort_by:
        df = df.sortWithinPartitions(*((partition_by or []) + sort_by))
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to an existing catalog table, matching columns by name."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.mode("append").insertInto(table)


def insert_values(spark: SparkSession, table: str, rows: list[tuple]) -> None:
    """Append literal rows (text may span lines) to an existing catalog table."""
    target = spark.table(table)
    spark.createDataFrame(rows, target.schema).write.mode("append").insertInto(table)


def write_clustered(df: DataFrame, path: str, keys: list[str], partitions: int | None = None) -> None:
    """Store rows in key order: files hold disjoint, ascending key ranges and
    rows inside each file are sorted, so readers can skip files by key range
    through the Parquet min/max statistics."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    (ranged.sortWithinPartitions(*order)
       .write.mode("errorifexists").parquet(path))


def write_split(df: DataFrame, by: str, path: str, values: int = 2) -> None:
    """Store rows in one folder for each of the few ``values`` of column ``by``.

    Each task keeps a file open per value. Spark would otherwise sort its rows by
    the column first and hold all of them in memory for that.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(values))
    try:
        df.write.partitionBy(by).parquet(path)
    finally:
        conf.set(setting, before)


def stored_values(values: DataFrame) -> DataFrame:
    """``values`` from a new folder of their own.

    Spark then knows their size before it plans a join. A few values are sent to the
    rows they are sought in; otherwise all those rows would be shuffled to meet them.
    """
    path = run_folder(values.sparkSession, "values")
    values.hint("rebalance").write.parquet(path)
    return values.sparkSession.read.schema(values.schema).parquet(path)
