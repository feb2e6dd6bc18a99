"""Reference SQL of the ordered sales questions, over the operational tables."""

from ledgerfold.plans.warehouse_sql import FACT_SALE_SQL

_SALES = f"""
WITH fact AS ({FACT_SALE_SQL}),
times AS (SELECT DISTINCT salesorderid, orderdate FROM order_headers)"""

CUSTOMER_ORDER_HISTORY_SQL = _SALES + """,
placed AS (
  SELECT f.salesorderid, f.customerid, t.orderdate, coalesce(sum(f.revenue), 0) AS revenue
  FROM fact f JOIN times t USING (salesorderid) WHERE f.customerid IS NOT NULL GROUP BY ALL)
SELECT salesorderid, customerid, row_number() OVER w AS ordernumber,
       date_diff('day', CAST(lag(orderdate) OVER w AS DATE), CAST(orderdate AS DATE)) AS dayssinceprevious,
       revenue, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS runningrevenue
FROM placed WINDOW w AS (PARTITION BY customerid ORDER BY orderdate, salesorderid)"""

CUSTOMER_REVENUE_RANKING_SQL = _SALES + """,
customers AS (
  SELECT customerid, sum(revenue) AS revenue FROM fact
  WHERE customerid IS NOT NULL AND revenue IS NOT NULL GROUP BY customerid),
ranked AS (
  SELECT *, rank() OVER (ORDER BY revenue DESC) AS position,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC) * 100 AS HUGEINT) AS part, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS whole
  FROM customers)
SELECT customerid, revenue, position,
       CASE WHEN whole <> 0 THEN CAST(((20000 * part + whole) // (2 * whole)) / 100 AS DECIMAL(38,2)) END AS percentage FROM ranked"""

UNUSUAL_QUANTITIES_SQL = _SALES + """,
recent AS (
  SELECT f.salesorderid, f.salesorderdetailid, f.productid, f.quantity, sum(f.quantity) OVER w AS units, count(*) OVER w AS n
  FROM fact f JOIN times t USING (salesorderid) WHERE f.productid IS NOT NULL AND f.quantity >= 1
  WINDOW w AS (PARTITION BY f.productid ORDER BY t.orderdate, f.salesorderid, f.salesorderdetailid ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT salesorderid, salesorderdetailid, productid, quantity, CAST(units / 20 AS DECIMAL(10,2)) AS usualquantity
FROM recent WHERE n = 20 AND quantity * 20 > 5 * units"""

LINE_REVENUE_QUANTILES_SQL = _SALES + """,
placed AS (SELECT revenue, row_number() OVER (ORDER BY revenue) AS place, count(*) OVER () AS n FROM fact WHERE revenue IS NOT NULL)
SELECT p AS percentile, revenue FROM unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS x(p)
LEFT JOIN placed ON place = greatest(1, (p * n + 99) // 100)"""
