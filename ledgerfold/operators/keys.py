"""Dense surrogate keys for tables of any size.

A global ``row_number()`` window sends every row to one task. Instead the
rows are range-partitioned on the natural key, numbered inside each
partition, and shifted by the sizes of all earlier partitions. Only one row
per partition travels to the offset computation, so the broadcast offset
table is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.session import checkpoint_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_keys(df: DataFrame, order_cols: list[str], id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending order of ``order_cols`` (nulls first).

    ``df`` must hold one row per value of ``order_cols``. Without
    ``partitions`` adaptive execution sizes the ranges from the data
    (coalesced ranges stay in order). The numbered rows are
    checkpointed to the session's checkpoint folder once, so the partition
    sizes and the numbering always come from the same materialisation, also
    when executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id().cast("long"))
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS))
    tagged = tagged.drop("_mid").checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_local") + F.col("_off") + 1).cast("long").alias(id_col)))


def small_keys(df: DataFrame, order_cols: list[str], id_col: str = "id") -> DataFrame:
    """``row_number`` keys for a table whose size is bounded by its definition
    (a calendar, a code list); one task numbers it."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(id_col, F.row_number().over(w).cast("long"))


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, ready to be grouped by them.

    For groups of few rows each. Grouping alone would first collect the groups of
    every input split in memory, where hardly any two rows meet. The number of
    partitions is the session's, so what one task holds grows no faster than the input.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
