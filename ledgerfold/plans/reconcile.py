"""Reconciling the operational answer with the warehouse answer.

The warehouse rounds revenue per line, the operational report rounds each
group's sum once, so a group of n lines may differ by up to half a cent per
line. Only differences beyond that, or groups present on one side only,
are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerfold.functions.money import MONEY
from ledgerfold.operators.keys import deal_out
from ledgerfold.plans.dimensions import NO_CATEGORY
from ledgerfold.plans.reports import revenue_by_category_year
from ledgerfold.plans.source_reports import src_revenue_by_category_year
from ledgerfold.plans.warehouse import Warehouse, warehouse_for
from ledgerfold.session import run_folder
from ledgerfold.sources.catalog import stored_values
from ledgerfold.sources.tables import Source


def reconcile_reports(a: DataFrame, b: DataFrame, keys: list[str], a_value: str, b_value: str,
                      tolerance: DataFrame | None = None, tolerance_col: str = "tolerance") -> DataFrame:
    """Rows of ``a`` and ``b`` (one per key) that differ by more than the
    tolerance of their key, or exist on one side only.

    Keys match null-safely; ``tolerance`` holds one row per key.
    """
    left = a.select(*keys, F.col(a_value).alias("_a"), F.lit(True).alias("_ina"))
    right = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(b_value).alias("_b"), F.lit(True).alias("_inb"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    both = left.join(right, cond, "full_outer")
    merged = both.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], "_a", "_b", "_ina", "_inb")
    if tolerance is not None:
        merged = merged.join(tolerance, [merged[k].eqNullSafe(tolerance[k]) for k in keys], "left") \
                       .select(*[merged[k] for k in keys], "_a", "_b", "_ina", "_inb", tolerance[tolerance_col])
    else:
        merged = merged.withColumn(tolerance_col, F.lit(0))
    diff = F.col("_a") - F.col("_b")
    one_sided = F.col("_ina").isNull() | F.col("_inb").isNull()
    too_far = F.abs(diff) > F.coalesce(F.col(tolerance_col), F.lit(0))
    return merged.where(one_sided | F.coalesce(too_far, F.lit(False))).select(*keys, "_a", "_b", diff.alias("difference"))


def category_year_lines(wh: Warehouse) -> DataFrame:
    """Fact lines with a product per (category, year): the rounding allowance base."""
    days = wh.datet.select("dateid", F.year("datets").alias("year"))
    return (wh.sale.where(F.col("productid").isNotNull())
            .groupBy("productid", "dateid").agg(F.count(F.lit(1)).alias("n"))
            .join(wh.product.select("productid", "categoryid"), "productid", "left")
            .join(wh.category.select("categoryid", "category"), "categoryid", "left")
            .join(days, "dateid", "left")
            .groupBy("category", "year").agg(F.sum("n").alias("lines")))


def reconcile_category_revenue(src: Source, wh: Warehouse) -> DataFrame:
    """Category-year revenue of the operational tables against the warehouse."""
    source = (src_revenue_by_category_year(src)
              .select(F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), "year", "revenue"))
    warehouse = revenue_by_category_year(wh)
    allow = category_year_lines(wh).select(
        "category", "year", (F.col("lines") * F.lit(0.005).cast(DecimalType(4, 3))).alias("tolerance"))
    out = reconcile_reports(source, warehouse, ["category", "year"], "revenue", "totrevenue", allow)
    return out.select("category", "year", F.col("_a").cast(MONEY).alias("srcrevenue"),
                      F.col("_b").cast(MONEY).alias("whrevenue"), F.col("difference").cast(MONEY).alias("difference"))


def run_reconcile_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Real differences between operational and warehouse revenue by category and year."""
    return reconcile_category_revenue(Source(spark, sf_dir), warehouse_for(spark, sf_dir))


#: Lengths of the order-number ranges whose checksums are compared, one after the other.
RANGES = (1 << 16, 1 << 7)


def _compared_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of both facts as order, line, revenue and row checksum, kept in a new folder.

    A fact with names comes from joins that shuffle it, so both are computed here once, in one job.
    """
    row = F.xxhash64(*stored.columns)
    old, new = (fact.select("salesorderid", "salesorderdetailid", "revenue", row.alias("row"), F.lit(is_old).alias("old"))
                for fact, is_old in ((stored, True), (fresh.select(stored.columns), False)))
    rows, path = old.unionByName(new), run_folder(stored.sparkSession, "compared")
    rows.write.option("compression", "zstd").parquet(path)
    return stored.sparkSession.read.schema(rows.schema).parquet(path)


def reconcile_lines(stored: DataFrame, fresh: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Lines on which two facts with the same columns differ: missing, extra, repeated or changed in ``stored``.

    Row checksums are summed per range of order numbers, and only ranges whose sums
    differ are looked at again in shorter ranges. Single rows are compared just where the
    shortest ranges differ, so equal facts cost two small aggregates. A null line id is a value.
    """
    rows = _compared_rows(stored, fresh)
    row = F.col("row").cast("decimal(38,0)")
    for length in ranges:
        within = F.floor(F.col("salesorderid") / length)
        surplus = rows.groupBy(within.alias("range")).agg(F.sum(F.when(F.col("old"), 1).otherwise(-1)).alias("n"),
                                                          F.sum(F.when(F.col("old"), row).otherwise(-row)).alias("sum"))
        differ = stored_values(surplus.where("n != 0 OR sum != 0").select("range"))
        rows = rows.join(differ, within == F.col("range"), "left_semi")

    def of(old: bool, column: str):
        return F.max(F.when(F.col("old") == old, F.col(column)))

    key = ["salesorderid", "salesorderdetailid"]
    lines = deal_out(rows, *key).groupBy(*key).agg(
        F.count_if("old").alias("n"), F.count_if(~F.col("old")).alias("n_fresh"), of(True, "row").alias("a"), of(False, "row").alias("b"),
        of(True, "revenue").alias("storedrevenue"), of(False, "revenue").alias("freshrevenue"))
    difference = (F.when(F.col("n") == 0, "missing").when(F.col("n_fresh") == 0, "extra").when(F.col("n") > 1, "repeated")
                  .when(F.col("a") != F.col("b"), "changed"))
    return (lines.withColumn("difference", difference).where("difference IS NOT NULL")
            .select("salesorderid", "salesorderdetailid", "difference", "storedrevenue", "freshrevenue"))
