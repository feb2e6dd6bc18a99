"""Reference SQL for the operational-table reports, written for DuckDB."""

from __future__ import annotations

SOURCE_CTES = """
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
l AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_lines),
b AS (SELECT DISTINCT ON (customerid) * FROM buyers ORDER BY customerid, modifieddate DESC),
sl AS (
  SELECT h.salesorderid, h.orderdate, year(h.orderdate) AS year, h.customerid, h.territoryid, h.shiptoaddressid,
         h.shipmethodid, coalesce(r.tocurrencycode, 'USD') AS currency, l.productid, l.orderqty, p.category,
         l.unitprice * CAST(1 - coalesce(l.unitpricediscount, 0) AS DECIMAL(6,4)) * l.orderqty
           * coalesce(r.averagerate, CAST(1 AS DECIMAL(10,4))) AS revenue,
         l.salesorderdetailid
  FROM h LEFT JOIN l ON l.salesorderid = h.salesorderid
  LEFT JOIN rate_quotes r ON r.currencyrateid = h.currencyrateid
  LEFT JOIN products p ON p.productid = l.productid),
lines AS (SELECT * FROM sl WHERE salesorderdetailid IS NOT NULL),
stl AS (
  SELECT lines.*, s.businessentityid AS storeid, s.name AS store, rep.businessentityid AS repid,
         rep.firstname || ' ' || rep.lastname AS fullname
  FROM lines JOIN b ON b.customerid = lines.customerid
  JOIN storefronts s ON s.businessentityid = b.storeid
  JOIN sales_reps rep ON rep.businessentityid = s.salespersonid
  WHERE lines.category = 'Cycles')
"""

_WITH = "WITH " + SOURCE_CTES

SRC_CATEGORY_REVENUE_IN_YEAR_SQL = _WITH + """
SELECT CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue FROM lines WHERE year = 2021 AND category = 'Cycles'"""

SRC_REVENUE_BY_CATEGORY_YEAR_SQL = _WITH + """
SELECT category, year, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY 1, 2
ORDER BY category NULLS LAST, year"""

SRC_PRODUCTS_IN_WEEK_SQL = _WITH + """
SELECT lines.productid, p.name FROM lines JOIN territories t ON t.territoryid = lines.territoryid
LEFT JOIN products p ON p.productid = lines.productid
WHERE t.countryname = 'Valdoria'
  AND lines.orderdate BETWEEN TIMESTAMP '2021-12-18 00:00:00' AND TIMESTAMP '2021-12-25 00:00:00'
GROUP BY 1, 2 HAVING sum(revenue) >= 1500"""

SRC_CITIES_WITH_BULK_DAY_SQL = _WITH + """
SELECT DISTINCT label AS city FROM (
  SELECT a.city || ', ' || rtrim(pr.stateprovincecode) AS label, lines.orderdate, sum(lines.orderqty) AS q
  FROM lines JOIN products p ON p.productid = lines.productid
  JOIN addresses a ON a.addressid = lines.shiptoaddressid
  JOIN provinces pr ON pr.stateprovinceid = a.stateprovinceid
  WHERE p.name = (SELECT name FROM products WHERE productid = 777) AND lines.year = 2021
  GROUP BY 1, 2)
WHERE q >= 8 ORDER BY city"""

SRC_REVENUE_BY_CURRENCY_YEAR_SQL = _WITH + """
SELECT currency, year, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue FROM sl GROUP BY 1, 2"""

SRC_QUANTITY_BY_COUNTRY_SHIPMETHOD_SQL = _WITH + """
SELECT pr.countryname, sm.name AS shipmethodname, CAST(sum(sl.orderqty) AS BIGINT) AS quantity
FROM sl JOIN addresses a ON a.addressid = sl.shiptoaddressid
JOIN provinces pr ON pr.stateprovinceid = a.stateprovinceid
JOIN ship_methods sm ON sm.shipmethodid = sl.shipmethodid
GROUP BY 1, 2"""

SRC_SALESPERSON_UNITS_SQL = _WITH + """
SELECT year, fullname, CAST(sum(orderqty) AS BIGINT) AS bikesold FROM stl GROUP BY year, repid, fullname"""

SRC_STORE_UNITS_BY_YEAR_SQL = _WITH + """
SELECT year, store, CAST(sum(orderqty) AS BIGINT) AS bikesold FROM stl GROUP BY year, storeid, store
HAVING sum(orderqty) >= 200"""

SRC_STORE_UNITS_SQL = _WITH + """
SELECT store, CAST(sum(orderqty) AS BIGINT) AS bikesold FROM stl GROUP BY storeid, store
HAVING sum(orderqty) >= 200 ORDER BY bikesold DESC"""
