"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.session import run_folder


def _stored(df: DataFrame) -> DataFrame:
    df.write.parquet(path := run_folder(df.sparkSession, "components"))
    return df.sparkSession.read.parquet(path)


def _star(links: DataFrame) -> DataFrame:
    """Links every neighbour of a node, and the node itself, to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return (links.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of each linked node, as (node, component).

    ``links`` has two columns of the same type, one row per link in either
    direction; nodes without links don't appear. Each pass ties all neighbours
    of a node to the smallest one, first over links in both directions and then
    over those to smaller nodes, which at least halves long chains; it ends when
    every node points at a node that points nowhere. Passes are stored in the
    shared work folder, so a lost executor costs one pass at most.
    """
    a, b = links.columns
    ties = _stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    while True:
        inner = ties.select(F.col("b").alias("a")).distinct().join(ties, "a", "left_semi")
        twice = ties.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        if inner.union(twice).isEmpty():
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                ties.select("b", "b").distinct())
        both = ties.union(ties.select("b", "a"))
        ties = _stored(_star(_star(both)))
