"""Stored warehouses follow their inputs, hot orders are split, and names are unique keys.

All rows here are made up for the test.
"""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import test_edge_cases as edge
from ledgerfold.plans import cube, dimension_queries
from ledgerfold.plans import warehouse as W
from ledgerfold.sources.schemas import OPERATIONAL_SCHEMAS
from ledgerfold.sources.tables import Source, orders_with_lines


def write(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, OPERATIONAL_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_new_orders_appear_in_this_and_later_sessions(spark, tmp_path, scheme):
    write(spark, str(tmp_path), edge.TABLES)
    folder = f"{scheme}{tmp_path}"
    first = W.warehouse_for(spark, folder).sale.count()
    assert W.warehouse_for(spark, folder) is W.warehouse_for(spark, folder)
    line = (7, 500, None, 1, 777, 1, D("1.0000"), D("0.0000"), edge.TS)
    (spark.createDataFrame([line], OPERATIONAL_SCHEMAS["order_lines"]).coalesce(1)
     .write.mode("append").parquet(os.path.join(str(tmp_path), "order_lines.parquet")))
    assert W.warehouse_for(spark, folder).sale.count() == first + 1
    W._BUILT.clear()
    assert W.warehouse_for(spark, folder).sale.count() == first + 1


def test_a_hot_order_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(200_000)
        lines = ids.select(F.when(F.col("id") < 190_000, 7).otherwise(F.col("id")).alias("salesorderid"), F.col("id").alias("salesorderdetailid"),
                           F.rand(1).alias("x")).repartition(8)
        headers = ids.select(F.col("id").alias("salesorderid"), F.current_timestamp().alias("modifieddate"))
        src = Source(spark, "", {"order_headers": headers, "order_lines": lines})
        joined = orders_with_lines(src.orders, src.lines, False)
        joined.write.format("noop").mode("overwrite").save()
        assert joined.count() == 200_000
        joined = joined.select("x")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_names_are_keys_and_calendar_is_whole_years(spark, tmp_path):
    tables = dict(edge.TABLES)
    tables["ship_methods"] = [(*r[:1], "Same name", *r[2:]) for r in tables["ship_methods"]]
    write(spark, str(tmp_path), tables)
    wh = W.warehouse_for(spark, str(tmp_path))
    for named in (W.yc_named(wh), W.sc_named(wh)):
        keys = [c for c in named.columns if c not in ("quantity", "price", "revenue")]
        assert named.groupBy(*keys).count().where("count > 1").isEmpty()
        assert named.agg(F.sum("revenue")).first()[0] == wh.sale.agg(F.sum("revenue")).first()[0]
    days = dimension_queries.date_members(wh)
    assert days.where("month <> date_format(datets, 'yyyy MM') OR year <> year(datets) OR holiday").isEmpty()
    first, last, n = days.agg(F.min("datets"), F.max("datets"), F.count("*")).first()
    assert (first.month, first.day, last.month, last.day) == (1, 1, 12, 31) and n == (last - first).days + 1
    # sales without a seller country form one group, and no sale is lost
    sliced = cube.slice_sales(wh, ["seller_country"], measures=["revenue"])
    assert sliced.agg(F.sum("revenue")).first()[0] == wh.sale.agg(F.sum("revenue")).first()[0]


def test_lines_are_dealt_out_before_they_are_grouped(spark):
    lines = [(1, 1, None, 1, 777, 1, D("1.0000"), D("0.0000"), edge.TS)] * 2
    src = Source(spark, "", {"order_lines": spark.createDataFrame(lines, OPERATIONAL_SCHEMAS["order_lines"])})
    assert src.lines.count() == 1
    plan = src.lines._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_sales_by_country_are_shuffled_once(spark, sf_small):
    wh = W.warehouse_for(spark, sf_small)
    plan = W.agg_by_country_table(wh.sale, wh.city)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_of_known_orders_are_shuffled_once(spark):
    """Two copies of a line, and a line whose order is unknown."""
    lines = [(1, 1, None, 1, 777, 1, D("1.0000"), D("0.0000"), edge.TS)] * 2 + [(2, 2, None, 1, 777, 1, D("1.0000"), D("0.0000"), edge.TS)]
    headers = spark.createDataFrame([(1,)], "salesorderid long")
    src = Source(spark, "", {"order_lines": spark.createDataFrame(lines, OPERATIONAL_SCHEMAS["order_lines"]), "order_headers": headers})
    known = W.lines_of_known_orders(src)
    assert known._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.salesorderdetailid for r in known.collect()] == [1]
