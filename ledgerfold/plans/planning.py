"""Questions that plan ahead: which aggregates are worth storing, and how much will be sold."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import month_label
from ledgerfold.plans.warehouse import Warehouse, warehouse_for

#: Levels at which an aggregate may keep each dimension; "all" leaves it out.
AGGREGATE_LEVELS = {
    "product": ("product", "category", "all"),
    "date": ("day", "month", "year", "all"),
    "customer": ("customer", "all"),
    "city": ("city", "country", "all"),
    "currency": ("currency", "all"),
    "shipmethod": ("shipmethod", "all"),
}
#: Every combination of levels, one level of each dimension.
COMBINATIONS = list(product(*AGGREGATE_LEVELS.values()))
#: Tasks whose sketches are merged first.
MERGED_TASKS = 64


def _sales_by_level(wh: Warehouse) -> DataFrame:
    """Every fact row with a number for its member at each level; rows without a member share one number.

    Levels whose members may share a name are numbered by name, the others by key.
    """
    products = (wh.product.join(wh.category.select("categoryid", "category"), "categoryid", "left")
                .select("productid", F.xxhash64("category").alias("category")))
    cities = (wh.city.join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
              .select("cityid", F.xxhash64("name").alias("city"), F.xxhash64("country").alias("country")))
    days = wh.datet.select("dateid", F.xxhash64("month").alias("month"), F.year("datets").cast("long").alias("year"))
    methods = wh.shipmethod.select("shipmethodid", F.xxhash64("name").alias("shipmethod"))
    named = (wh.sale.select("productid", "dateid", "customerid", "cityid", "currencyid", "shipmethodid")
             .join(products, "productid", "left").join(cities, "cityid", "left")
             .join(days, "dateid", "left").join(methods, "shipmethodid", "left")
             .withColumnsRenamed({"productid": "product", "dateid": "day", "customerid": "customer", "currencyid": "currency"}))
    levels = dict.fromkeys(level for levels in AGGREGATE_LEVELS.values() for level in levels if level != "all")
    return named.select(*(F.coalesce(F.col(level).cast("long"), F.lit(-1)).alias(level) for level in levels))


def _smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest distinct hashes in ascending order; sorting is several times faster than ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])][:size] if len(hashes) else hashes


def _sketch_groups(size: int):
    """A ``mapInArrow`` function: the ``size`` smallest distinct group hashes of every combination among a task's rows.

    A group's hash is the sum of its members' hashes, so a combination costs one addition a row.
    """
    def sketch(batches):
        kept = [np.empty(0, np.uint64) for _ in COMBINATIONS]
        full = [False] * len(COMBINATIONS)
        for batch in batches:
            sums = [np.zeros(batch.num_rows, np.uint64)]
            for levels in AGGREGATE_LEVELS.values():
                members = [None if level == "all" else batch.column(level).to_numpy().view(np.uint64) for level in levels]
                sums = [s if m is None else s + m for s in sums for m in members]
            for i, hashes in enumerate(sums):
                if full[i]:
                    hashes = hashes[hashes < kept[i][size - 1]]
                kept[i] = np.concatenate([kept[i], hashes])
                if len(kept[i]) > 2 * size:
                    kept[i] = _smallest(kept[i], size)
                    full[i] = len(kept[i]) == size
        part = TaskContext.get().partitionId() // MERGED_TASKS
        for i, hashes in enumerate(kept):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "part": pa.array([part], pa.int32()),
                                              "hashes": pa.array([_smallest(hashes, size).tobytes()], pa.binary())})
    return sketch


def _merge_sketches(size: int):
    """An ``applyInPandas`` function: one sketch of all the rows that a combination's sketches cover."""
    def merge(sketches: pd.DataFrame) -> pd.DataFrame:
        hashes = _smallest(np.frombuffer(b"".join(sketches["hashes"]), np.uint64), size)
        groups = len(hashes) if len(hashes) < size else round((size - 1) * 2.0**64 / float(hashes[-1]))
        return pd.DataFrame({"i": sketches["i"].iloc[:1], "hashes": [hashes.tobytes()], "rowcount": [groups]})
    return merge


def size_candidate_aggregates(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """The estimated rows of the sales fact grouped at every combination of levels.

    One pass over the fact feeds a sketch per combination: the 2^lg_k smallest
    hashes of its groups. Fewer groups are counted exactly; of more, the largest
    hash kept tells their number with about 0.8 % relative error. Sketches of a few
    tasks are merged first, so that no task has to read those of all others.
    """
    size = 2**lg_k
    sales = _sales_by_level(wh)
    hashed = sales.select(*(F.xxhash64(F.lit(level), F.col(level)).alias(level) for level in sales.columns))
    sketches = hashed.mapInArrow(_sketch_groups(size), "i int, part int, hashes binary")
    merged = sketches.groupBy("i", "part").applyInPandas(_merge_sketches(size), "i int, hashes binary, rowcount long")
    sizes = merged.groupBy("i").applyInPandas(_merge_sketches(size), "i int, hashes binary, rowcount long").select("i", "rowcount")
    names = F.array(*(F.array(*map(F.lit, c)) for c in COMBINATIONS))
    candidates = wh.spark.range(1).select(F.posexplode(names).alias("i", "levels"))
    return (candidates.join(sizes, "i", "left")
            .select(*(F.col("levels")[k].alias(name) for k, name in enumerate(AGGREGATE_LEVELS)),
                    F.coalesce("rowcount", F.lit(0)).cast("long").alias("rowcount")))


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def forecast_category_units(wh: Warehouse, first: dt.date = dt.date(2022, 1, 1), months: int = 12, history: int = 24) -> DataFrame:
    """Units of each product category in each of the ``months`` from ``first`` on, from sales before it.

    A straight line is fitted to the units per day of the last ``history``
    months, counted from the category's first sale; months without sales are
    zero. Sales of a single month go on unchanged. Forecasts are never negative.
    """
    start = F.lit(first)
    days = wh.datet.select("dateid", F.trunc("datets", "month").alias("month")).where(F.col("month") < start)
    products = wh.product.join(wh.category.select("categoryid", "category"), "categoryid").select("productid", "category")
    sold = (wh.sale.where(F.col("productid").isNotNull()).groupBy("productid", "dateid").agg(F.sum("quantity").alias("units"))
            .join(days, "dateid").join(products, "productid").groupBy("category", "month").agg(F.sum("units").alias("units")))
    since = F.greatest(F.min("month"), F.add_months(start, -history))
    grid = (sold.groupBy("category").agg(since.alias("since"))
            .select("category", F.explode(F.sequence("since", F.add_months(start, -1), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    rate = F.coalesce("units", F.lit(0)) / F.day(F.last_day("month"))
    past = grid.join(sold, ["category", "month"], "left").select("category", _months_between(F.col("month"), start).alias("x"), rate.alias("rate"))
    past = past.repartition("category").sortWithinPartitions("category", "x")  # sums of fractions depend on their order
    lines = past.groupBy("category").agg(F.coalesce(F.regr_slope("rate", "x"), F.lit(0.0)).alias("slope"),
                                         F.avg("rate").alias("level"), F.avg("x").alias("middle"))
    ahead = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("x")).withColumn("month", F.add_months(start, F.col("x")))
    units = (F.col("level") + F.col("slope") * (F.col("x") - F.col("middle"))) * F.day(F.last_day("month"))
    return ahead.select("category", month_label("month").alias("month"), F.greatest(units, F.lit(0.0)).alias("quantity"))


def run_size_candidate_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated rows of every possible aggregate of the sales fact."""
    return size_candidate_aggregates(warehouse_for(spark, sf_dir))


def run_forecast_category_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units of each product category forecast for every month of 2022."""
    return forecast_category_units(warehouse_for(spark, sf_dir))
