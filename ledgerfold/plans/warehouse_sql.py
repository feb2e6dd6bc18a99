"""Reference SQL for the warehouse tables and reports, written for DuckDB.

Each constant computes one job's result directly from the operational
tables (registered as views under their own names), with no warehouse in
between. The test suite runs them side by side with the Spark jobs.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, factor: int, scale: int, precision: int = 38) -> str:
    """factor x num / den rounded half away from zero, in whole-number arithmetic."""
    q = f"(CAST({num} AS HUGEINT) * {factor * 10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    mag = f"((2 * abs({q}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({q} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) AS DECIMAL({precision},{scale})) END)")


# Shared building blocks: the operational tables with copies collapsed, the
# fact with names, both aggregates with names, and the customer dimension.
BASE_CTES = """
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
l AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_lines),
b AS (SELECT DISTINCT ON (customerid) * FROM buyers ORDER BY customerid, modifieddate DESC),
addr AS (SELECT a.addressid, trim(a.city) || ', ' || rtrim(p.stateprovincecode) AS city,
                p.name AS province, p.countryname AS country
         FROM addresses a JOIN provinces p ON p.stateprovinceid = a.stateprovinceid),
prod AS (SELECT productid, name, coalesce(subcategory, 'no subcategory') AS subcategory,
                coalesce(category, 'no category') AS category FROM products),
fact AS (
  SELECT h.salesorderid, l.salesorderdetailid, CAST(h.orderdate AS DATE) AS saledate,
         CASE WHEN h.customerid IN (SELECT customerid FROM buyers) THEN h.customerid END AS customerid,
         coalesce(r.tocurrencycode, 'USD') AS currencycode, sm.name AS shipmethod,
         CASE WHEN l.productid IN (SELECT productid FROM products) THEN l.productid END AS productid,
         ad.city, ad.country,
         CAST(l.orderqty AS INTEGER) AS quantity, l.unitprice AS price,
         CAST(round(l.unitprice * CAST(1 - coalesce(l.unitpricediscount, 0) AS DECIMAL(6,4)) * l.orderqty
                    * coalesce(r.averagerate, CAST(1 AS DECIMAL(10,4))), 2) AS DECIMAL(38,2)) AS revenue
  FROM h LEFT JOIN l ON l.salesorderid = h.salesorderid
  LEFT JOIN rate_quotes r ON r.currencyrateid = h.currencyrateid
  LEFT JOIN ship_methods sm ON sm.shipmethodid = h.shipmethodid
  LEFT JOIN addr ad ON ad.addressid = h.shiptoaddressid),
yc AS (
  SELECT year(f.saledate) AS year, f.customerid, f.currencycode, f.shipmethod, p.category, f.city,
         CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.price) AS DECIMAL(38,4)) AS price,
         CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
  FROM fact f JOIN prod p ON p.productid = f.productid
  GROUP BY ALL),
sc AS (
  SELECT saledate, currencycode, shipmethod, productid, country,
         CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(price) AS DECIMAL(38,4)) AS price,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM fact WHERE city IS NOT NULL
  GROUP BY ALL),
cust AS (
  SELECT b.customerid AS exid, b.firstname || ' ' || b.lastname AS name,
         CASE WHEN s.businessentityid IS NULL THEN 'no store' ELSE s.name END AS store,
         CASE WHEN s.businessentityid IS NULL THEN 'no salesperson'
              ELSE rep.firstname || ' ' || rep.lastname END AS salesperson,
         CASE WHEN s.businessentityid IS NULL THEN NULL ELSE rep.businessentityid END AS repid,
         rep.territoryid AS repterritory, s.businessentityid AS storeid
  FROM b LEFT JOIN storefronts s ON s.businessentityid = b.storeid
  LEFT JOIN sales_reps rep ON rep.businessentityid = s.salespersonid)
"""

_WITH = "WITH " + BASE_CTES

FACT_SALE_SQL = _WITH + """
SELECT salesorderid, salesorderdetailid, saledate, customerid, currencycode, shipmethod, productid, city,
       quantity, price, revenue FROM fact"""

AGG_SALE_BY_YEAR_CATEGORY_SQL = _WITH + "SELECT * FROM yc"

AGG_SALE_BY_COUNTRY_SQL = _WITH + "SELECT * FROM sc"

DIM_CURRENCY_SQL = """
SELECT c AS currencycode, c AS name FROM (
  SELECT fromcurrencycode AS c FROM rate_quotes UNION SELECT tocurrencycode FROM rate_quotes UNION SELECT 'USD')
WHERE c IS NOT NULL"""

DIM_SHIPMETHOD_SQL = "SELECT name, shipmethodid AS exid FROM ship_methods"

DIM_COUNTRY_SQL = """
SELECT countryname AS name, countryregioncode AS exid FROM (
  SELECT countryname, countryregioncode FROM provinces UNION SELECT countryname, countryregioncode FROM territories)
UNION ALL SELECT 'no country', NULL"""

DIM_CITY_SQL = _WITH + "SELECT DISTINCT city AS name, province, country FROM addr"

DIM_SALESPERSON_SQL = """
SELECT r.businessentityid AS exid, r.firstname || ' ' || r.lastname AS name,
       coalesce(t.name, 'no territory') AS territory, coalesce(t.countryname, 'no country') AS country
FROM sales_reps r LEFT JOIN territories t ON t.territoryid = r.territoryid
UNION ALL SELECT NULL, 'no salesperson', 'no territory', 'no country'"""

DIM_CUSTOMER_SQL = _WITH + "SELECT exid, name, store, salesperson FROM cust"

DIM_CATEGORY_SQL = """
SELECT DISTINCT category, productcategoryid AS exid FROM products
WHERE productcategoryid IS NOT NULL AND category IS NOT NULL
UNION ALL SELECT 'no category', NULL"""

DIM_PRODUCT_SQL = _WITH + """
SELECT productid AS exid, name, subcategory, category, TIMESTAMP '2019-01-01 00:00:00' AS fromts,
       CAST(NULL AS TIMESTAMP) AS tots FROM prod"""

CATEGORY_REVENUE_IN_YEAR_SQL = _WITH + """
SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM yc WHERE year = 2021 AND category = 'Cycles'"""

REVENUE_BY_CATEGORY_YEAR_SQL = _WITH + """
SELECT category, year, CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM yc GROUP BY 1, 2
ORDER BY category NULLS LAST, year NULLS LAST"""

PRODUCTS_IN_WEEK_SQL = _WITH + """
SELECT p.productid AS exid, p.name FROM sc JOIN products p ON p.productid = sc.productid
WHERE sc.country = 'Valdoria' AND sc.saledate BETWEEN DATE '2021-12-18' AND DATE '2021-12-25'
GROUP BY 1, 2 HAVING sum(sc.revenue) >= 1500"""

CITIES_WITH_BULK_DAY_SQL = _WITH + """
SELECT DISTINCT city FROM (
  SELECT f.saledate, f.city, sum(f.quantity) AS q FROM fact f JOIN products p ON p.productid = f.productid
  WHERE p.name = (SELECT name FROM products WHERE productid = 777) AND year(f.saledate) = 2021
  GROUP BY 1, 2)
WHERE q >= 8 AND city IS NOT NULL ORDER BY city"""

REVENUE_BY_CURRENCY_YEAR_SQL = _WITH + """
SELECT currencycode, year(saledate) AS year, CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM sc GROUP BY 1, 2"""

QUANTITY_BY_COUNTRY_SHIPMETHOD_SQL = _WITH + """
SELECT country, shipmethod, CAST(sum(quantity) AS BIGINT) AS numshipped FROM sc GROUP BY 1, 2"""

SALESPERSON_UNITS_SQL = _WITH + """
SELECT yc.year, c.salesperson AS name, CAST(sum(yc.quantity) AS BIGINT) AS bikesold
FROM yc JOIN cust c ON c.exid = yc.customerid
WHERE yc.category = 'Cycles' AND c.salesperson IS NOT NULL AND c.salesperson <> 'no salesperson'
GROUP BY 1, 2 ORDER BY year, bikesold DESC"""

_STORE_UNITS = """
su AS (SELECT yc.year, c.store, yc.quantity FROM yc JOIN cust c ON c.exid = yc.customerid
       WHERE yc.category = 'Cycles' AND c.store <> 'no store')"""

STORE_UNITS_BY_YEAR_SQL = _WITH + "," + _STORE_UNITS + """
SELECT year, store, CAST(sum(quantity) AS BIGINT) AS bikesold FROM su GROUP BY 1, 2 HAVING sum(quantity) >= 200"""

STORE_UNITS_SQL = _WITH + "," + _STORE_UNITS + """
SELECT store, CAST(sum(quantity) AS BIGINT) AS bikesold FROM su GROUP BY 1 HAVING sum(quantity) >= 200
ORDER BY bikesold DESC"""

SHIPMETHOD_SHARE_SQL = _WITH + """,
q AS (SELECT country, shipmethod, CAST(sum(quantity) AS BIGINT) AS n FROM sc GROUP BY 1, 2),
t AS (SELECT country, sum(n) AS t FROM q GROUP BY 1)
SELECT q.country, q.shipmethod, """ + ratio_sql("q.n", "t.t", 100, 2, 10) + """ AS percentage
FROM q JOIN t ON t.country IS NOT DISTINCT FROM q.country"""

TOP_STORES_SURPLUS_SQL = _WITH + """,
s AS (SELECT c.store, CAST(sum(yc.revenue) AS DECIMAL(38,2)) AS tot FROM yc JOIN cust c ON c.exid = yc.customerid
      WHERE c.store <> 'no store' GROUP BY 1),
m AS (SELECT CAST(sum(tot * 100) AS HUGEINT) AS sc, count(tot) AS n FROM s),
r AS (SELECT store, tot, CAST(rank() OVER (ORDER BY tot DESC NULLS LAST) AS INTEGER) AS storerank FROM s)
SELECT store, tot AS totrevenue, """ + ratio_sql("m.n * CAST(r.tot * 100 AS HUGEINT) - m.sc", "m.n * 100", 1, 2) + """ AS surplus,
       storerank
FROM r, m ORDER BY tot DESC NULLS LAST, store LIMIT 5"""

TOP_SALESPEOPLE_CUMULATIVE_SQL = _WITH + """,
r AS (SELECT c.repid, c.salesperson, yc.year, sum(yc.revenue) AS yr FROM yc JOIN cust c ON c.exid = yc.customerid
      WHERE c.repid IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT repid, salesperson, CAST(sum(yr) AS DECIMAL(38,2)) AS tot FROM r GROUP BY 1, 2
      ORDER BY tot DESC NULLS LAST, salesperson, repid LIMIT 3)
SELECT r.year, r.salesperson, t.tot AS totrevenue, CAST(r.yr AS DECIMAL(38,2)) AS yearrevenue,
       CAST(sum(r.yr) OVER (PARTITION BY r.repid ORDER BY r.year) AS DECIMAL(38,2)) AS partialtot
FROM r JOIN t ON t.repid = r.repid ORDER BY totrevenue DESC, year"""

TOP_CITY_MOVING_SUM_SQL = _WITH + """,
tc AS (SELECT city FROM yc WHERE city IS NOT NULL GROUP BY city ORDER BY sum(revenue) DESC NULLS LAST, city LIMIT 1),
mm AS (SELECT strftime(f.saledate, '%Y %m') AS month, f.city, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS monthlyrevenue
       FROM fact f JOIN tc ON tc.city = f.city WHERE f.revenue IS NOT NULL GROUP BY 1, 2)
SELECT month, city, monthlyrevenue,
       CAST(sum(monthlyrevenue) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS partialtot
FROM mm ORDER BY month"""

BEST_YEAR_SQL = _WITH + """
SELECT year(saledate) AS year, CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM sc
WHERE country = 'Federated Shores' GROUP BY 1 HAVING sum(revenue) IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 1"""

AVG_STORE_UNITS_SQL = _WITH + """,
u AS (SELECT yc.year, c.store, sum(yc.quantity) AS units FROM yc JOIN cust c ON c.exid = yc.customerid
      JOIN (SELECT DISTINCT city, country FROM addr) a ON a.city = yc.city
      WHERE yc.category = 'Cycles' AND a.country = 'Federated Shores' AND c.store <> 'no store' GROUP BY 1, 2)
SELECT year, CAST(""" + ratio_sql("sum(units)", "count(units)", 1, 0) + """ AS BIGINT) AS avgbikesold
FROM u GROUP BY year ORDER BY year"""

TOP_STORE_PER_YEAR_SQL = _WITH + "," + _STORE_UNITS + """,
u AS (SELECT year, store, CAST(sum(quantity) AS BIGINT) AS bikesold FROM su GROUP BY 1, 2)
SELECT year, store, bikesold FROM u QUALIFY rank() OVER (PARTITION BY year ORDER BY bikesold DESC NULLS LAST) = 1"""

_COUNTRY_TOTALS = """
t AS (SELECT country AS name, CAST(sum(revenue) AS DECIMAL(38,2)) AS tot FROM sc GROUP BY 1 HAVING sum(revenue) IS NOT NULL)"""

COUNTRIES_ABOVE_MEDIAN_SQL = _WITH + "," + _COUNTRY_TOTALS + """,
m AS (SELECT tot AS m FROM (SELECT tot, row_number() OVER (ORDER BY tot) AS rn, count(*) OVER () AS n FROM t)
      WHERE rn = (n + 1) // 2)
SELECT name, tot AS totrevenue FROM t, m WHERE tot >= m"""

TOP_PRODUCTS_PER_YEAR_SQL = _WITH + """,
u AS (SELECT year(sc.saledate) AS year, p.name AS product, CAST(sum(sc.quantity) AS BIGINT) AS bikesold
      FROM sc JOIN prod p ON p.productid = sc.productid WHERE p.category = 'Cycles' GROUP BY 1, 2)
SELECT year, product, bikesold FROM u QUALIFY rank() OVER (PARTITION BY year ORDER BY bikesold DESC NULLS LAST) <= 3"""

TOP_DATES_PER_COUNTRY_SQL = _WITH + """,
u AS (SELECT country AS name, saledate AS datets, CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM sc
      GROUP BY 1, 2 HAVING sum(revenue) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY name ORDER BY totrevenue DESC) AS INTEGER) AS position FROM u)
SELECT name, datets, totrevenue, position FROM r WHERE position <= 3"""

WEEKDAY_SHARE_SQL = _WITH + """,
w AS (SELECT isodow(saledate) AS d, strftime(min(saledate), '%a') AS dayofweek, sum(revenue) AS r FROM sc GROUP BY 1),
t AS (SELECT sum(revenue) AS t FROM sc)
SELECT dayofweek, """ + ratio_sql("w.r * 100", "t.t * 100", 100, 2, 10) + """ AS percentage FROM w, t ORDER BY d"""

TOP_CITIES_SQL = _WITH + """
SELECT city AS name, CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue FROM yc WHERE city IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _WITH + """,
u AS (SELECT p.category, p.name AS product, CAST(sum(sc.revenue) AS DECIMAL(38,2)) AS totrevenue
      FROM sc JOIN prod p ON p.productid = sc.productid GROUP BY 1, 2 HAVING sum(sc.revenue) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY totrevenue DESC) AS INTEGER) AS rnk FROM u)
SELECT category, product, totrevenue, rnk AS rank FROM r WHERE rnk <= 3"""

TOP_PRODUCTS_OF_TOP_STORES_SQL = _WITH + """,
fs AS (SELECT c.store, f.productid, f.revenue, f.quantity FROM fact f JOIN cust c ON c.exid = f.customerid
       WHERE c.store <> 'no store'),
ts AS (SELECT store FROM (SELECT store, rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS r FROM fs GROUP BY store)
       WHERE r <= 4),
u AS (SELECT fs.store, p.name AS product, CAST(sum(fs.quantity) AS BIGINT) AS totquantity
      FROM fs JOIN ts ON ts.store = fs.store JOIN products p ON p.productid = fs.productid GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store ORDER BY totquantity DESC NULLS LAST) AS INTEGER) AS product_rank FROM u)
SELECT store, product, totquantity, product_rank FROM r WHERE product_rank <= 4"""

DASH_CATEGORY_TREND_SQL = _WITH + """
SELECT category, year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM yc GROUP BY 1, 2
ORDER BY CASE category WHEN 'Cycles' THEN 1 WHEN 'Components' THEN 2 WHEN 'Apparel' THEN 3 WHEN 'Gear' THEN 4
                       WHEN 'no category' THEN 5 ELSE 6 END, category, year"""

_DASH_TOP_STORES = """,
rc AS (SELECT r.businessentityid AS repid, coalesce(t.countryname, 'no country') AS country
       FROM sales_reps r LEFT JOIN territories t ON t.territoryid = r.territoryid),
ds AS (SELECT c.store, coalesce(rc.country, 'no country') AS country, CAST(sum(yc.quantity) AS BIGINT) AS bikesold
       FROM yc JOIN cust c ON c.exid = yc.customerid LEFT JOIN rc ON rc.repid = c.repid
       WHERE yc.category = 'Cycles' AND c.store <> 'no store' GROUP BY 1, 2 HAVING sum(yc.quantity) >= 200
       ORDER BY bikesold DESC, store, country LIMIT 30)"""

DASH_TOP_STORES_SQL = _WITH + _DASH_TOP_STORES + " SELECT store, country, bikesold FROM ds ORDER BY bikesold DESC, store, country"

DASH_TOP_STORES_PER_COUNTRY_SQL = _WITH + _DASH_TOP_STORES + " SELECT country, CAST(count(*) AS BIGINT) AS stores FROM ds GROUP BY 1"

DASH_SHIPMETHOD_SHARE_SQL = ("SELECT * FROM (" + SHIPMETHOD_SHARE_SQL + ") WHERE shipmethod = 'SEA CARGO 5'")

DASH_TOP_PRODUCTS_SQL = ("SELECT year, product, bikesold AS quantitysold FROM (" + TOP_PRODUCTS_PER_YEAR_SQL + ")")

DASH_WEEKDAY_REVENUE_SQL = _WITH + """
SELECT CAST(dayofweek(saledate) AS INTEGER) AS dayofweeknum, lower(strftime(min(saledate), '%A')) AS dayofweek,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS totrevenue
FROM sc GROUP BY 1 ORDER BY (dayofweeknum + 6) % 7"""
