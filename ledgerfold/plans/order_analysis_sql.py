"""Reference SQL (DuckDB) for the order analysis jobs."""

from ledgerfold.plans.maintenance_sql import APPLY_PRODUCT_VERSIONS_SQL
from ledgerfold.plans.warehouse_sql import FACT_SALE_SQL

LATE_SHIPMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
latest AS (SELECT DISTINCT ON (salesorderid) salesorderid, shipdate AS corrected FROM shipment_changes
           ORDER BY salesorderid, changedat DESC NULLS LAST, changeid DESC NULLS LAST),
s AS (SELECT o.*, CASE WHEN l.salesorderid IS NULL THEN o.shipdate ELSE l.corrected END AS shipped
      FROM o LEFT JOIN latest l ON l.salesorderid = o.salesorderid),
c AS (SELECT m.name AS shipmethod, strftime(orderdate, '%Y %m') AS month, count(*) AS orders,
             count(*) FILTER (WHERE shipped::DATE > duedate::DATE) AS lateorders
      FROM s LEFT JOIN (SELECT DISTINCT shipmethodid, name FROM ship_methods) m ON m.shipmethodid = s.shipmethodid
      WHERE shipped IS NOT NULL GROUP BY ALL)
SELECT *, CAST(((20000 * lateorders + orders) // (2 * orders)) / 100.0 AS DECIMAL(10, 2)) AS percentage FROM c"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT ON (salesorderid) customerid, orderdate::DATE AS d FROM order_headers),
f AS (SELECT customerid, min(d) AS first FROM o WHERE customerid IS NOT NULL GROUP BY customerid),
c AS (SELECT f.customerid, first, count(*) FILTER (WHERE d <= first + INTERVAL 1 YEAR) > 1 AS again
      FROM f JOIN o ON o.customerid = f.customerid WHERE first IS NOT NULL GROUP BY ALL),
m AS (SELECT strftime(first, '%Y %m') AS month, count(*) AS customers, count(*) FILTER (WHERE again) AS returned FROM c GROUP BY 1)
SELECT *, CAST(((20000 * returned + customers) // (2 * customers)) / 100.0 AS DECIMAL(10, 2)) AS percentage FROM m"""

RELATED_SALES_SQL = """
WITH sold AS (SELECT DISTINCT salesorderid, productid FROM order_lines
              WHERE salesorderid IN (SELECT salesorderid FROM order_headers) AND productid IN (SELECT productid FROM products)),
held AS (SELECT productid, count(*) AS n FROM sold GROUP BY 1),
pair AS (SELECT a.productid AS p, b.productid AS r, count(*) AS orders
         FROM sold a JOIN sold b ON a.salesorderid = b.salesorderid AND a.productid <> b.productid GROUP BY ALL)
SELECT p AS productid, r AS relatedid, orders, CAST(((20000 * orders + x.n) // (2 * x.n)) / 100.0 AS DECIMAL(10, 2)) AS percentage,
       orders::DOUBLE * (SELECT count(DISTINCT salesorderid) FROM sold) / (x.n::DOUBLE * y.n) AS lift
FROM pair JOIN held x ON x.productid = p JOIN held y ON y.productid = r"""

RECLASSIFIED_SALES_SQL = f"""
WITH v AS ({APPLY_PRODUCT_VERSIONS_SQL}), f AS ({FACT_SALE_SQL}),
o AS (SELECT DISTINCT salesorderid, orderdate FROM order_headers)
SELECT year(o.orderdate)::INT AS year, v.category, n.category AS currentcategory,
       sum(f.quantity)::BIGINT AS quantity, sum(f.revenue) AS revenue
FROM f JOIN o ON o.salesorderid = f.salesorderid
JOIN v ON v.exid = f.productid AND (v.version = 1 OR v.fromts <= o.orderdate) AND (v.tots IS NULL OR o.orderdate < v.tots)
JOIN v n ON n.exid = v.exid AND n.tots IS NULL GROUP BY ALL"""

CHECK_COMPOSITE_FOREIGN_KEYS_SQL = """
SELECT 'order_lines' AS childtable, 'specialofferid,productid' AS childcolumns,
       specialofferid || '|' || productid AS keyvalue, count(*) AS rowcount
FROM order_lines l WHERE specialofferid IS NOT NULL AND productid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM offer_products o WHERE o.specialofferid = l.specialofferid AND o.productid = l.productid)
GROUP BY specialofferid, productid"""
