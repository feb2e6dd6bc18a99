"""Declared schemas of the twelve operational tables.

These are the column names and types of the order system's exports. They
drive the typed load of delimited files, the JDBC copy and the integrity
checks; Parquet inputs already carry the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DecimalType
_TS = T.TimestampNTZType

OPERATIONAL_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": T.StructType([
        T.StructField("salesorderid", T.LongType()),
        T.StructField("revisionnumber", T.ShortType()),
        T.StructField("orderdate", _TS()),
        T.StructField("duedate", _TS()),
        T.StructField("shipdate", _TS()),
        T.StructField("status", T.ShortType()),
        T.StructField("onlineorderflag", T.BooleanType()),
        T.StructField("purchaseordernumber", T.StringType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("salespersonid", T.LongType()),
        T.StructField("territoryid", T.IntegerType()),
        T.StructField("billtoaddressid", T.LongType()),
        T.StructField("shiptoaddressid", T.LongType()),
        T.StructField("shipmethodid", T.IntegerType()),
        T.StructField("creditcardapprovalcode", T.StringType()),
        T.StructField("currencyrateid", T.IntegerType()),
        T.StructField("taxamt", _D(19, 4)),
        T.StructField("freight", _D(19, 4)),
        T.StructField("comment", T.StringType()),
        T.StructField("modifieddate", _TS()),
    ]),
    "order_lines": T.StructType([
        T.StructField("salesorderid", T.LongType()),
        T.StructField("salesorderdetailid", T.LongType()),
        T.StructField("carriertrackingnumber", T.StringType()),
        T.StructField("orderqty", T.ShortType()),
        T.StructField("productid", T.IntegerType()),
        T.StructField("specialofferid", T.IntegerType()),
        T.StructField("unitprice", _D(12, 4)),
        T.StructField("unitpricediscount", _D(5, 4)),
        T.StructField("modifieddate", _TS()),
    ]),
    "buyers": T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("personid", T.LongType()),
        T.StructField("storeid", T.LongType()),
        T.StructField("territoryid", T.IntegerType()),
        T.StructField("accountnumber", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("modifieddate", _TS()),
    ]),
    "storefronts": T.StructType([
        T.StructField("businessentityid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salespersonid", T.LongType()),
        T.StructField("demographics", T.StringType()),
        T.StructField("modifieddate", _TS()),
    ]),
    "addresses": T.StructType([
        T.StructField("addressid", T.LongType()),
        T.StructField("addressline1", T.StringType()),
        T.StructField("addressline2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("stateprovinceid", T.IntegerType()),
        T.StructField("postalcode", T.StringType()),
        T.StructField("modifieddate", _TS()),
    ]),
    "products": T.StructType([
        T.StructField("productid", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("productnumber", T.StringType()),
        T.StructField("listprice", _D(19, 4)),
        T.StructField("productsubcategoryid", T.IntegerType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("productcategoryid", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("documentnode", T.StringType()),
        T.StructField("sellstartdate", _TS()),
    ]),
    "product_changes": T.StructType([
        T.StructField("changeid", T.LongType()),
        T.StructField("productid", T.IntegerType()),
        T.StructField("changedat", _TS()),
        T.StructField("name", T.StringType()),
        T.StructField("productsubcategoryid", T.IntegerType()),
        T.StructField("listprice", _D(19, 4)),
    ]),
    "provinces": T.StructType([
        T.StructField("stateprovinceid", T.IntegerType()),
        T.StructField("stateprovincecode", T.StringType()),
        T.StructField("countryregioncode", T.StringType()),
        T.StructField("countryname", T.StringType()),
        T.StructField("isonlystateprovinceflag", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("territoryid", T.IntegerType()),
    ]),
    "territories": T.StructType([
        T.StructField("territoryid", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("countryregioncode", T.StringType()),
        T.StructField("countryname", T.StringType()),
        T.StructField("grp", T.StringType()),
    ]),
    "sales_reps": T.StructType([
        T.StructField("businessentityid", T.LongType()),
        T.StructField("territoryid", T.IntegerType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("salesquota", _D(19, 4)),
        T.StructField("commissionpct", _D(10, 4)),
        T.StructField("modifieddate", _TS()),
    ]),
    "ship_methods": T.StructType([
        T.StructField("shipmethodid", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("shipbase", _D(19, 4)),
        T.StructField("shiprate", _D(19, 4)),
    ]),
    "rate_quotes": T.StructType([
        T.StructField("currencyrateid", T.IntegerType()),
        T.StructField("currencyratedate", _TS()),
        T.StructField("fromcurrencycode", T.StringType()),
        T.StructField("tocurrencycode", T.StringType()),
        T.StructField("averagerate", _D(10, 4)),
        T.StructField("endofdayrate", _D(10, 4)),
    ]),
}

OPERATIONAL_TABLES: tuple[str, ...] = tuple(OPERATIONAL_SCHEMAS)

# Primary keys of the operational tables, plus the one natural unique key
# of the rate quotes (a currency pair has one quote per day).
PRIMARY_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("order_headers", ("salesorderid",)),
    ("order_lines", ("salesorderid", "salesorderdetailid")),
    ("buyers", ("customerid",)),
    ("storefronts", ("businessentityid",)),
    ("addresses", ("addressid",)),
    ("products", ("productid",)),
    ("provinces", ("stateprovinceid",)),
    ("territories", ("territoryid",)),
    ("sales_reps", ("businessentityid",)),
    ("ship_methods", ("shipmethodid",)),
    ("rate_quotes", ("currencyrateid",)),
    ("rate_quotes", ("currencyratedate", "fromcurrencycode", "tocurrencycode")),
    ("product_changes", ("changeid",)),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_lines", "salesorderid", "order_headers", "salesorderid"),
    ("order_lines", "productid", "products", "productid"),
    ("order_headers", "customerid", "buyers", "customerid"),
    ("order_headers", "billtoaddressid", "addresses", "addressid"),
    ("order_headers", "shiptoaddressid", "addresses", "addressid"),
    ("order_headers", "shipmethodid", "ship_methods", "shipmethodid"),
    ("order_headers", "currencyrateid", "rate_quotes", "currencyrateid"),
    ("order_headers", "territoryid", "territories", "territoryid"),
    ("order_headers", "salespersonid", "sales_reps", "businessentityid"),
    ("buyers", "storeid", "storefronts", "businessentityid"),
    ("buyers", "territoryid", "territories", "territoryid"),
    ("storefronts", "salespersonid", "sales_reps", "businessentityid"),
    ("addresses", "stateprovinceid", "provinces", "stateprovinceid"),
    ("provinces", "territoryid", "territories", "territoryid"),
    ("sales_reps", "territoryid", "territories", "territoryid"),
    ("product_changes", "productid", "products", "productid"),
]

# Foreign keys of several columns, whose values must stand together in one parent row:
# (child table, child columns, parent table, parent columns).
COMPOSITE_FOREIGN_KEYS: list[tuple[str, tuple[str, ...], str, tuple[str, ...]]] = [
    ("order_lines", ("specialofferid", "productid"), "offer_products", ("specialofferid", "productid")),
]

# Domain rules of the operational schema: (table, column, kind, limit).
# kind is "maxlen" (at most `limit` characters) or "notnull".
DOMAIN_RULES: list[tuple[str, str, str, int | None]] = [
    ("order_headers", "comment", "maxlen", 128),
    ("order_headers", "purchaseordernumber", "maxlen", 25),
    ("order_headers", "creditcardapprovalcode", "maxlen", 15),
    ("order_lines", "unitpricediscount", "notnull", None),
    ("order_lines", "carriertrackingnumber", "maxlen", 25),
    ("buyers", "accountnumber", "maxlen", 15),
    ("buyers", "firstname", "maxlen", 50),
    ("buyers", "lastname", "maxlen", 50),
    ("storefronts", "name", "maxlen", 50),
    ("addresses", "addressline1", "maxlen", 60),
    ("addresses", "city", "maxlen", 30),
    ("addresses", "postalcode", "maxlen", 15),
]

# CHECK constraints of the operational schema, written as SQL conditions.
CHECK_RULES: list[tuple[str, str]] = [
    ("order_headers", "status between 0 and 8"),
    ("order_headers", "duedate >= orderdate"),
    ("order_headers", "shipdate >= orderdate"),
    ("order_headers", "taxamt >= 0"),
    ("order_headers", "freight >= 0"),
    ("order_lines", "orderqty > 0"),
    ("order_lines", "unitprice >= 0"),
    ("order_lines", "unitpricediscount >= 0"),
    ("products", "listprice >= 0"),
    ("sales_reps", "salesquota > 0"),
    ("sales_reps", "commissionpct >= 0"),
]
