"""Changing dimensions after the first load.

* Product history keeps row versions over [fromts, tots): a real change
  closes the open version and opens a new one with the same master key.
* Customer members are overwritten in place: the latest account values
  win, existing members keep their surrogate keys, new accounts get new keys.

Both jobs return new DataFrames written to a new location; applying the
same changes twice gives the same dimension.

Sequencing a product's changes needs each change's predecessor. Instead of
a window per product (one busy product would land in a single task), the
changes are numbered globally in (product, time) order with range-partitioned
dense keys, and a change meets its predecessor through an equi-join on
``seq - 1``, which spreads evenly over the cluster however skewed the
products are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.calendar import ntz
from ledgerfold.plans import dimensions as D
from ledgerfold.operators.keys import dense_keys
from ledgerfold.session import checkpoint_root, input_tag, run_folder
from ledgerfold.sources.tables import Source


def _subcategories(src: Source) -> DataFrame:
    """Subcategory id -> subcategory name and category name, from the catalog."""
    return (src.products.where(F.col("productsubcategoryid").isNotNull())
            .groupBy("productsubcategoryid")
            .agg(F.min("subcategory").alias("_sub"), F.min("category").alias("_cat")))


def _category_ids(category: DataFrame) -> DataFrame:
    named = (category.where(F.col("exid").isNotNull())
             .groupBy("category").agg(F.min("categoryid").alias("categoryid")))
    return named


def apply_product_versions(src: Source, product: DataFrame, category: DataFrame,
                           changes: DataFrame | None = None) -> DataFrame:
    """The product dimension after applying the change feed.

    ``product`` is a stored product dimension (productid, name, subcategory,
    categoryid, fromts, tots, master, exid). Changes count once per changeid,
    apply to known products after the start of their open version, in
    (changedat, changeid) order; a change equal in name and subcategory to
    the version before it changes nothing.
    """
    changes = src.product_changes if changes is None else changes
    current = product.where(F.col("tots").isNull()).select(
        F.col("exid"), F.col("productid").alias("_curkey"), F.col("name").alias("_curname"),
        F.col("subcategory").alias("_cursub"), F.col("fromts").alias("_curfrom"), F.col("master").alias("_master"))
    subs = _subcategories(src)
    ch = (changes.dropDuplicates(["changeid"])
          .join(current, F.col("productid") == F.col("exid"), "inner")
          .where(F.col("changedat") > F.col("_curfrom"))
          .join(subs, "productsubcategoryid", "left")
          .select("exid", "changedat", "changeid", "name",
                  F.when(F.col("productsubcategoryid").isNull(), F.lit(D.NO_SUBCATEGORY))
                   .otherwise(F.coalesce("_sub", F.lit(D.NO_SUBCATEGORY))).alias("subcategory"),
                  F.when(F.col("productsubcategoryid").isNull(), F.lit(D.NO_CATEGORY))
                   .otherwise(F.coalesce("_cat", F.lit(D.NO_CATEGORY))).alias("category"),
                  "_curname", "_cursub", "_master"))
    seq = dense_keys(ch, ["exid", "changedat", "changeid"], "_seq")
    prev = seq.select("exid", (F.col("_seq") + 1).alias("_seq"), F.col("name").alias("_pname"),
                      F.col("subcategory").alias("_psub"), F.lit(True).alias("_hasprev"))
    linked = seq.join(prev, ["exid", "_seq"], "left")
    before_name = F.when(F.col("_hasprev").isNull(), F.col("_curname")).otherwise(F.col("_pname"))
    before_sub = F.when(F.col("_hasprev").isNull(), F.col("_cursub")).otherwise(F.col("_psub"))
    real = linked.where(~(F.col("name").eqNullSafe(before_name) & F.col("subcategory").eqNullSafe(before_sub)))
    real = dense_keys(real.select("exid", "changedat", "changeid", "name", "subcategory", "category", "_master"),
                      ["exid", "changedat", "changeid"], "_rseq")
    nxt = real.select("exid", (F.col("_rseq") - 1).alias("_rseq"), F.col("changedat").alias("_nextat"))
    top_key = product.agg(F.max("productid").alias("_top"))
    cats = _category_ids(category)
    none_key = category.where(F.col("exid").isNull()).select(F.col("categoryid").alias("_nc"))
    new_versions = (real.join(nxt, ["exid", "_rseq"], "left")
                    .crossJoin(F.broadcast(top_key))  # one row
                    .join(cats, "category", "left")
                    .crossJoin(F.broadcast(none_key))  # one row
                    .select((F.col("_top") + F.col("_rseq")).alias("productid"), "name", "subcategory",
                            F.coalesce("categoryid", "_nc").alias("categoryid"),
                            F.col("changedat").alias("fromts"),
                            F.col("_nextat").alias("tots"),
                            F.col("_master").alias("master"), "exid"))
    first_change = real.groupBy("exid").agg(F.min_by("changedat", "_rseq").alias("_close"))
    closed = (product.join(first_change, "exid", "left")
              .withColumn("tots", F.when(F.col("tots").isNull(), F.col("_close")).otherwise(F.col("tots")))
              .drop("_close"))
    return closed.select(*product.columns).unionByName(new_versions.select(*product.columns))


def product_versions_view(product: DataFrame, category: DataFrame) -> DataFrame:
    """exid, version (1, 2, ... in time), name, subcategory, category, fromts, tots."""
    numbered = dense_keys(product.select("exid", "fromts", "productid"), ["exid", "fromts", "productid"], "_g")
    first = numbered.groupBy("exid").agg(F.min("_g").alias("_g0"))
    version = (numbered.join(first, "exid").select("productid", (F.col("_g") - F.col("_g0") + 1).cast("int").alias("version")))
    return (product.join(version, "productid")
            .join(category.select("categoryid", "category"), "categoryid", "left")
            .select("exid", "version", "name", "subcategory", "category", "fromts", "tots"))


def run_apply_product_versions(spark: SparkSession, sf_dir: str, as_of: dt.datetime = D.DEFAULT_AS_OF) -> DataFrame:
    """Versioned product dimension after applying the product change feed; written to a new location."""
    checkpoint_root(spark)
    src = Source(spark, sf_dir)
    category = D.dim_category(src).checkpoint()
    first = D.dim_product(src, category, as_of)
    updated = apply_product_versions(src, first, category)
    path = run_folder(spark, "product_versions", input_tag(sf_dir))
    updated.write.mode("errorifexists").parquet(path)
    return product_versions_view(spark.read.parquet(path), category)


def overwrite_customers(src: Source, old: DataFrame, salesperson: DataFrame) -> DataFrame:
    """The customer dimension after overwriting members with the latest account values.

    ``old`` is the dimension before the changes (customerid key, exid, ...);
    ``src`` holds all account rows. Existing accounts keep their keys; new
    accounts get keys above the largest key used before. Rows without an account
    number are one member like any other.
    """
    values = D.customer_values(src, salesperson)
    keys = old.select(F.col("exid").alias("_old"), F.col("customerid"))
    merged = values.join(keys, F.col("exid").eqNullSafe(F.col("_old")), "left").drop("_old")
    fresh = dense_keys(merged.where(F.col("customerid").isNull()).select("exid"), ["exid"], "_n")
    top = old.agg(F.coalesce(F.max("customerid"), F.lit(0)).alias("_top"))
    new_keys = fresh.crossJoin(F.broadcast(top)).select(F.col("exid").alias("_new"), (F.col("_top") + F.col("_n")).alias("_newkey"))  # one row
    return (merged.join(new_keys, F.col("exid").eqNullSafe(F.col("_new")), "left")
            .select(F.coalesce("customerid", "_newkey").alias("customerid"), "name", "store", "salespersonid", "exid"))


DEFAULT_CUT = dt.datetime(2021, 1, 1)


def run_overwrite_customers(spark: SparkSession, sf_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Customer dimension built from accounts before ``cut``, then overwritten with later changes."""
    checkpoint_root(spark)
    src = Source(spark, sf_dir)
    country = D.dim_country(src)
    salesperson = D.dim_salesperson(src, country).checkpoint()
    before = Source(spark, sf_dir, {"buyers": src.buyers.where(F.col("modifieddate") < ntz(cut))})
    old = D.dim_customer(before, salesperson)
    updated = overwrite_customers(src, old, salesperson)
    path = run_folder(spark, "customers", input_tag(sf_dir))
    updated.write.mode("errorifexists").parquet(path)
    sp = salesperson.select("salespersonid", F.col("name").alias("salesperson"))
    return (spark.read.parquet(path).join(sp, "salespersonid", "left")
            .select("exid", "name", "store", "salesperson"))
