"""The warehouse dimensions as their users see them: names instead of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.plans.warehouse import Warehouse, warehouse_for


def currency_members(wh: Warehouse) -> DataFrame:
    return wh.currency.select("currencycode", "name")


def shipmethod_members(wh: Warehouse) -> DataFrame:
    return wh.shipmethod.select("name", "exid")


def country_members(wh: Warehouse) -> DataFrame:
    return wh.country.select("name", "exid")


def city_members(wh: Warehouse) -> DataFrame:
    return (wh.city.join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
            .select("name", "province", "country"))


def salesperson_members(wh: Warehouse) -> DataFrame:
    return (wh.salesperson.join(wh.country.select("countryid", F.col("name").alias("country")), "countryid", "left")
            .select("exid", "name", "territory", "country"))


def customer_members(wh: Warehouse) -> DataFrame:
    sp = wh.salesperson.select("salespersonid", F.col("name").alias("salesperson"))
    return (wh.customer.join(sp, "salespersonid", "left")
            .select("exid", "name", "store", "salesperson"))


def category_members(wh: Warehouse) -> DataFrame:
    return wh.category.select("category", "exid")


def product_members(wh: Warehouse) -> DataFrame:
    return (wh.product.join(wh.category.select("categoryid", "category"), "categoryid", "left")
            .select("exid", "name", "subcategory", "category", "fromts", "tots"))


def date_members(wh: Warehouse) -> DataFrame:
    return wh.datet.select("datets", "month", F.year("datets").alias("year"), "holiday")


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every day of the warehouse calendar, which covers all order days in whole years."""
    return date_members(warehouse_for(spark, sf_dir))


def dim_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every year of the warehouse calendar."""
    return warehouse_for(spark, sf_dir).year.select("year")


def dim_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Currencies of the warehouse: every quoted code plus USD."""
    return currency_members(warehouse_for(spark, sf_dir))


def dim_shipmethod(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ship methods of the warehouse."""
    return shipmethod_members(warehouse_for(spark, sf_dir))


def dim_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countries of the warehouse, with the 'no country' member."""
    return country_members(warehouse_for(spark, sf_dir))


def dim_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cities: one per distinct label, province and country."""
    return city_members(warehouse_for(spark, sf_dir))


def dim_salesperson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales reps with territory and country, plus 'no salesperson'."""
    return salesperson_members(warehouse_for(spark, sf_dir))


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers from each account's current version, with store and salesperson."""
    return customer_members(warehouse_for(spark, sf_dir))


def dim_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product categories plus 'no category'."""
    return category_members(warehouse_for(spark, sf_dir))


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first version of every product."""
    return product_members(warehouse_for(spark, sf_dir))
