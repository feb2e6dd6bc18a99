"""Reference SQL for the dimension maintenance jobs, written for DuckDB."""

from __future__ import annotations

from ledgerfold.plans.warehouse_sql import DIM_CUSTOMER_SQL

APPLY_PRODUCT_VERSIONS_SQL = """
WITH sub AS (SELECT productsubcategoryid AS id, min(subcategory) AS sub, min(category) AS cat
             FROM products WHERE productsubcategoryid IS NOT NULL GROUP BY 1),
v1 AS (SELECT productid AS exid, name, coalesce(subcategory, 'no subcategory') AS sub,
              coalesce(category, 'no category') AS cat, TIMESTAMP '2019-01-01 00:00:00' AS fromts, -1 AS changeid
       FROM products),
ch AS (SELECT DISTINCT ON (changeid) * FROM product_changes),
c AS (SELECT ch.productid AS exid, ch.changedat, ch.changeid, ch.name,
             CASE WHEN ch.productsubcategoryid IS NULL THEN 'no subcategory' ELSE coalesce(sub.sub, 'no subcategory') END AS sub,
             CASE WHEN ch.productsubcategoryid IS NULL THEN 'no category' ELSE coalesce(sub.cat, 'no category') END AS cat
      FROM ch JOIN v1 ON v1.exid = ch.productid LEFT JOIN sub ON sub.id = ch.productsubcategoryid
      WHERE ch.changedat > TIMESTAMP '2019-01-01 00:00:00'),
seq AS (SELECT *, lag(name) OVER w AS pname, lag(sub) OVER w AS psub, row_number() OVER w AS k
        FROM c WINDOW w AS (PARTITION BY exid ORDER BY changedat, changeid)),
real AS (SELECT s.exid, s.name, s.sub, s.cat, s.changedat AS fromts, s.changeid FROM seq s JOIN v1 ON v1.exid = s.exid
         WHERE NOT ((CASE WHEN s.k = 1 THEN v1.name ELSE s.pname END) IS NOT DISTINCT FROM s.name
                AND (CASE WHEN s.k = 1 THEN v1.sub ELSE s.psub END) IS NOT DISTINCT FROM s.sub)),
allv AS (SELECT * FROM v1 UNION ALL SELECT * FROM real)
SELECT exid, CAST(row_number() OVER w AS INTEGER) AS version, name, sub AS subcategory, cat AS category, fromts,
       lead(fromts) OVER w AS tots
FROM allv WINDOW w AS (PARTITION BY exid ORDER BY fromts, changeid)"""

# Overwriting members with the latest values gives the dimension built from all rows.
OVERWRITE_CUSTOMERS_SQL = DIM_CUSTOMER_SQL
