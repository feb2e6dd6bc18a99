"""Running the warehouse reports as a suite and storing every result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.plans.reports import REPORT_SUITE
from ledgerfold.plans.warehouse import Warehouse, warehouse_for
from ledgerfold.session import input_tag, run_folder
from ledgerfold.sources.catalog import recreate_database, save_table


def run_reports(wh: Warehouse, database: str, root: str, names: list[str] | None = None) -> DataFrame:
    """Evaluate the named reports in order over one warehouse, store each
    result as ``database.<name>`` and return (report, rowcount)."""
    spark = wh.spark
    names = list(names or REPORT_SUITE)
    recreate_database(spark, database, f"{root}/catalog")
    counts = []
    for name in names:
        stored = save_table(REPORT_SUITE[name](wh), database, name, f"{root}/{name}")
        counts.append(stored.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rowcount")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_report_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All warehouse reports with default parameters, each stored as a table."""
    wh = warehouse_for(spark, sf_dir)
    return run_reports(wh, f"reports_{input_tag(sf_dir)}", run_folder(spark, "reports", input_tag(sf_dir)))
