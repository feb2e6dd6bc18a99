"""Slicing and profiling the sales cube.

``slice_sales`` totals the fact at any mix of hierarchy levels. The fact is
first summed at the surrogate keys the request touches (a partial
aggregate), and only those compact rows are joined to the dimensions that
give the levels their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.money import MONEY, PRICE_SUM
from ledgerfold.plans.dimensions import NO_COUNTRY
from ledgerfold.plans.warehouse import Warehouse, warehouse_for

MEASURES = {"quantity": ("quantity", "long"), "price": ("price", PRICE_SUM), "revenue": ("revenue", MONEY)}

# Level name -> fact key it hangs off. Levels of one hierarchy share the key.
LEVEL_KEYS = {
    "product": "productid", "subcategory": "productid", "category": "productid",
    "date": "dateid", "month": "dateid", "year": "dateid",
    "city": "cityid", "province": "cityid", "country": "cityid",
    "customer": "customerid", "store": "customerid", "salesperson": "customerid",
    "territory": "customerid", "seller_country": "customerid",
    "currency": "currencyid", "shipmethod": "shipmethodid",
}


def _level_table(wh: Warehouse, key: str) -> DataFrame:
    """The names of every level hanging off one fact key."""
    if key == "productid":
        return (wh.product.join(wh.category.select("categoryid", "category"), "categoryid", "left")
                .select("productid", F.col("name").alias("product"), "subcategory", "category"))
    if key == "dateid":
        return wh.datet.select("dateid", F.to_date("datets").alias("date"), "month", F.year("datets").alias("year"))
    if key == "cityid":
        return (wh.city.join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
                .select("cityid", F.col("name").alias("city"), "province", "country"))
    if key == "customerid":
        sp = (wh.salesperson.join(wh.country.select("countryid", F.col("name").alias("seller_country")), "countryid", "left")
              .select("salespersonid", F.col("name").alias("salesperson"), "territory", "seller_country"))
        return (wh.customer.join(sp, "salespersonid", "left").fillna(NO_COUNTRY, "seller_country")
                .select("customerid", F.col("name").alias("customer"), "store", "salesperson", "territory", "seller_country"))
    if key == "currencyid":
        return wh.currency.select("currencyid", F.col("currencycode").alias("currency"))
    if key == "shipmethodid":
        return wh.shipmethod.select("shipmethodid", F.col("name").alias("shipmethod"))
    raise ValueError(key)


def slice_sales(wh: Warehouse, by: list[str], where: dict[str, object] | None = None,
                measures: list[str] | tuple[str, ...] = ("quantity", "price", "revenue"),
                having: Column | None = None, keep_unknown: bool = True) -> DataFrame:
    """Total the sales fact at the levels ``by``.

    ``where`` maps a level to a value or a list of values; ``measures`` are
    summed; ``having`` filters the totals (it may name the measures and the
    ``by`` levels). Sales without a member at one of the levels form a group
    named NULL; with ``keep_unknown=False`` they are left out.
    """
    where = where or {}
    unknown = [lv for lv in list(by) + list(where) if lv not in LEVEL_KEYS]
    if unknown:
        raise ValueError(f"unknown levels: {unknown}")
    bad = [m for m in measures if m not in MEASURES]
    if bad:
        raise ValueError(f"unknown measures: {bad}")
    keys = list(dict.fromkeys(LEVEL_KEYS[lv] for lv in list(by) + list(where)))
    fact = wh.sale
    if keys and not keep_unknown:
        fact = fact.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    cells = fact.groupBy(*keys).agg(*[F.sum(MEASURES[m][0]).alias(m) for m in measures])
    for key in keys:
        cells = cells.join(_level_table(wh, key), key, "left")
    for level, value in where.items():
        cond = F.col(level).isin(list(value)) if isinstance(value, (list, tuple, set)) else F.col(level) == value
        cells = cells.where(cond)
    out = cells.groupBy(*by).agg(*[F.sum(m).cast(MEASURES[m][1]).alias(m) for m in measures])
    if having is not None:
        out = out.where(having)
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in by]) if by else out


def run_slice_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and units of 2021 by category and ship-to country, positive revenue only."""
    return slice_sales(warehouse_for(spark, sf_dir), by=["category", "country"], where={"year": 2021},
                       measures=["quantity", "revenue"], having=F.col("revenue") > 0)


def run_revenue_by_seller_country_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and units per year by the country of the store's salesperson
    (the seller country), the second role the country dimension plays."""
    return slice_sales(warehouse_for(spark, sf_dir), by=["seller_country", "year"],
                       measures=["quantity", "revenue"])


def profile_cube(wh: Warehouse) -> DataFrame:
    """Fact count, dimension cardinalities, possible cells and sparsity."""
    counts = {
        "facts": wh.sale, "products": wh.product, "dates": wh.datet, "shipmethods": wh.shipmethod,
        "customers": wh.customer, "currencies": wh.currency, "cities": wh.city,
    }
    one = None
    for name, df in counts.items():
        c = df.agg(F.count(F.lit(1)).alias(name))
        one = c if one is None else one.crossJoin(c)  # one row each
    dims = ["products", "dates", "shipmethods", "customers", "currencies", "cities"]
    cells = reduce(lambda a, b: a * b, [F.col(d).cast("double") for d in dims])
    return one.select("facts", *dims, cells.alias("cells"), (F.col("facts") / cells).alias("sparsity"))


def _estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_profile_cube(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Fact count and estimated distinct members of each dimension present in the fact.

    Each task folds its rows into compact HyperLogLog sketches (2^lg_k
    buckets, about 0.8 % relative error at the default) that merge in one
    tiny final step, so the job is a single pass over the fact. Surrogate
    keys stand for their member names where the mapping is one to one; ship
    methods and cities are counted by name after collapsing the fact to its
    distinct keys.
    """
    f = wh.sale
    base = f.agg(F.count(F.lit(1)).alias("facts"),
                 _estimate("productid", lg_k).alias("products"),
                 _estimate("dateid", lg_k).alias("dates"),
                 _estimate("customerid", lg_k).alias("customers"),
                 _estimate("currencyid", lg_k).alias("currencies"))
    ships = (f.select("shipmethodid").where(F.col("shipmethodid").isNotNull()).distinct()
             .join(wh.shipmethod.select("shipmethodid", "name"), "shipmethodid")
             .agg(_estimate("name", lg_k).alias("shipmethods")))
    cities = (f.select("cityid").where(F.col("cityid").isNotNull()).distinct()
              .join(wh.city.select("cityid", "name"), "cityid")
              .agg(_estimate("name", lg_k).alias("cities")))
    dims = ["products", "dates", "shipmethods", "customers", "currencies", "cities"]
    cells = reduce(lambda a, b: a * b, [F.col(d).cast("double") for d in dims])
    return (base.crossJoin(ships).crossJoin(cities)  # one row each
            .select(F.col("facts").cast("long"), *[F.coalesce(F.col(d), F.lit(0)).cast("long").alias(d) for d in dims],
                    (F.col("facts") / cells).alias("occupied")))


def run_profile_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of the sales cube: facts, cardinalities, cells, sparsity."""
    return profile_cube(warehouse_for(spark, sf_dir))


def run_approx_profile_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct members of each dimension present in the sales fact."""
    return approx_profile_cube(warehouse_for(spark, sf_dir))
