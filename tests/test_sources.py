"""Delimited exports, the order sheet, exact ratios and plan shapes."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.functions.money import round_ratio
from ledgerfold.plans import order_sheet
from ledgerfold.plans import reports
from ledgerfold.plans import warehouse as W
from ledgerfold.sources.delimited import load_delimited, read_export_lines
from ledgerfold.sources.sheet import load_header_csv


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_export_lines(spark, scratch):
    # made-up export files: CR endings, blank lines, a Latin-1 file and a UTF-8 file
    _write(f"{scratch}/t/a.tsv", b"1\tab\r\n\r\n2\t \r\r\n\n3\tNA\n  \nlast")
    _write(f"{scratch}/t/b.tsv", "7\tKøbe\n8\tx\ty\n".encode("latin-1"))
    _write(f"{scratch}/t/c.tsv", "9\tKøbe ł\n".encode("utf-8"))
    lines = {(r.file, r.lineno): r.line for r in read_export_lines(spark, f"{scratch}/t").collect()}
    assert lines == {("a.tsv", 1): "1\tab", ("a.tsv", 3): "2\t ", ("a.tsv", 5): "3\tNA", ("a.tsv", 6): "  ",
                     ("a.tsv", 7): "last", ("b.tsv", 1): "7\tKøbe", ("b.tsv", 2): "8\tx\ty",
                     ("c.tsv", 1): "9\tKøbe ł"}
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    rows, rejects = load_delimited(spark, f"{scratch}/t", schema)
    got = sorted((r.id, r.name) for r in rows.collect())
    assert got == [(1, "ab"), (2, " "), (3, "NA"), (7, "Købe"), (9, "Købe ł")]
    bad = sorted((r.file, r.lineno) for r in rejects.collect())
    assert bad == [("a.tsv", 6), ("a.tsv", 7), ("b.tsv", 2)]


def test_loading_exports_shuffles_no_lines(spark, scratch):
    _write(f"{scratch}/n/a.tsv", b"1\tab\r\n2\tcd\n")  # made-up export file
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = load_delimited(spark, f"{scratch}/n", schema)
        assert sorted(map(tuple, rows.collect())) == [(1, "ab"), (2, "cd")]
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_line_numbers_across_splits(spark, scratch):
    body = "".join(f"{i}\tline {i}\n" for i in range(1, 20001)).encode()
    _write(f"{scratch}/big/x.tsv", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_export_lines(spark, f"{scratch}/big")
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.where(F.col("line") != F.concat(F.col("lineno").cast("string"), F.lit("\tline "),
                                                    F.col("lineno").cast("string")))
        assert bad.count() == 0 and lines.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_order_sheet(spark, scratch):
    # made-up order sheet with spaced header names and an empty field
    _write(f"{scratch}/s/orders.csv",
           b"Order ID,Order Date,Order Priority,Profit\n1,2021-12-01,High,10.50\n2,2021-10-01,Low,900.00\n"
           b"3,2022-01-15,High,\n4,2022-02-28,High,99.99\n5,2021-11-01,Low,100.00\n")
    sheet = load_header_csv(spark, f"{scratch}/s")
    assert [f.dataType for f in sheet.schema.fields] == [T.LongType(), T.DateType(), T.StringType(), T.DecimalType(19, 2)]
    assert sorted(r.order_id for r in order_sheet.orders_by_priority(sheet, "High").collect()) == [1, 3, 4]
    assert sorted(r.order_id for r in order_sheet.orders_in_period(sheet).collect()) == [1, 3, 4, 5]
    assert [r.order_id for r in order_sheet.top_orders_by_profit(sheet, k=3).collect()] == [5, 4, 1]


def test_round_ratio_halves(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (-1, 8), (5, 0), (1, -8), (3, 400000)], "n long, d long")
    got = [r.p for r in df.select(round_ratio(F.col("n"), F.col("d"), scale=2, factor=100).alias("p")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["12.50", "33.33", "-12.50", None, "-12.50", "0.00"]
    half = spark.createDataFrame([(1, 200000)], "n long, d long")
    assert str(half.select(round_ratio(F.col("n"), F.col("d"), scale=2, factor=100)).first()[0]) == "0.00"
    up = spark.createDataFrame([(1, 2000)], "n long, d long")
    assert str(up.select(round_ratio(F.col("n"), F.col("d"), scale=2, factor=100)).first()[0]) == "0.05"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_stay_in_the_jvm(spark, sf_small):
    wh = W.warehouse_for(spark, sf_small)
    for name, fn in reports.REPORT_SUITE.items():
        plan = _plan(fn(wh))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_filters_reach_the_scan(spark, sf_small):
    wh = W.warehouse_for(spark, sf_small)
    plan = _plan(reports.products_in_week(wh))
    assert "GreaterThanOrEqual(dateid" in plan and "LessThanOrEqual(dateid" in plan


def test_defaults_and_depth(spark):
    from ledgerfold.functions.hierarchy import path_depth
    from ledgerfold.sources.delimited import apply_defaults, audit_defaults
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()),
                           T.StructField("modifieddate", T.TimestampNTZType()), T.StructField("rowguid", T.StringType())])
    # made-up rows: one explicit NULL note must stay NULL
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, note string")
    out = apply_defaults(df, schema, audit_defaults("2019-01-01 00:00:00")).collect()
    assert [r.note for r in out] == [None, "x"]
    assert all(str(r.modifieddate) == "2019-01-01 00:00:00" for r in out)
    assert len({r.rowguid for r in out}) == 2
    paths = spark.createDataFrame([("/",), ("/2/1/",), ("/1.1/",)], "p string")
    assert [r.d for r in paths.select(path_depth("p").alias("d")).collect()] == [0, 2, 2]


def test_forced_encoding(spark, scratch):
    # made-up file in Latin-1 whose bytes also happen to be valid UTF-8
    _write(f"{scratch}/e/a.tsv", "1\tÃ©\n".encode("latin-1"))
    assert read_export_lines(spark, f"{scratch}/e").first().line == "1\té"
    assert read_export_lines(spark, f"{scratch}/e", "ISO-8859-1").first().line == "1\tÃ©"


def test_sizing_conf():
    from ledgerfold.session import sizing_conf
    small = sizing_conf(10 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 << 40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_catalog_inserts(spark, scratch):
    from ledgerfold.sources.catalog import insert_select, insert_values, recreate_database, save_table
    recreate_database(spark, "insert_test", f"{scratch}/catalog")
    # made-up rows; one text value spans two lines
    base = spark.createDataFrame([(1, "a")], "id int, note string")
    save_table(base, "insert_test", "notes", f"{scratch}/notes")
    insert_values(spark, "insert_test.notes", [(2, "line one\nline two")])
    insert_select(spark.createDataFrame([("c", 3)], "note string, id int"), "insert_test.notes")
    got = sorted((r.id, r.note) for r in spark.table("insert_test.notes").collect())
    assert got == [(1, "a"), (2, "line one\nline two"), (3, "c")]
