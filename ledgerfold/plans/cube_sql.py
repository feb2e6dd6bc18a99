"""Reference SQL for cube profiling, slicing, reconciliation and the warehouse build, written for DuckDB."""

from __future__ import annotations

from ledgerfold.plans import warehouse_sql as W

_WITH = "WITH " + W.BASE_CTES

_CARDINALITIES = """,
card AS (SELECT
  (SELECT count(*) FROM fact) AS facts,
  (SELECT count(*) FROM products) AS products,
  (SELECT count(*) FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY)) AS dates,
  (SELECT count(*) FROM ship_methods) AS shipmethods,
  (SELECT count(DISTINCT customerid) FROM buyers) AS customers,
  (SELECT count(*) FROM (""" + W.DIM_CURRENCY_SQL + """)) AS currencies,
  (SELECT count(*) FROM (SELECT DISTINCT city, province, country FROM addr)) AS cities)"""

PROFILE_CUBE_SQL = _WITH + _CARDINALITIES + """
SELECT CAST(facts AS BIGINT) AS facts, CAST(products AS BIGINT) AS products, CAST(dates AS BIGINT) AS dates,
       CAST(shipmethods AS BIGINT) AS shipmethods, CAST(customers AS BIGINT) AS customers,
       CAST(currencies AS BIGINT) AS currencies, CAST(cities AS BIGINT) AS cities,
       CAST(products AS DOUBLE) * dates * shipmethods * customers * currencies * cities AS cells,
       facts / (CAST(products AS DOUBLE) * dates * shipmethods * customers * currencies * cities) AS sparsity
FROM card"""

SLICE_SALES_SQL = _WITH + """
SELECT p.category, f.country, CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f LEFT JOIN prod p ON p.productid = f.productid
WHERE year(f.saledate) = 2021
GROUP BY 1, 2 HAVING sum(f.revenue) > 0 ORDER BY 1, 2"""

REVENUE_BY_SELLER_COUNTRY_YEAR_SQL = _WITH + """,
seller AS (SELECT c.exid,
                  CASE WHEN c.storeid IS NULL THEN 'no country'
                       ELSE coalesce(t.countryname, 'no country') END AS seller_country
           FROM cust c LEFT JOIN territories t ON t.territoryid = c.repterritory)
SELECT s.seller_country, year(f.saledate) AS year, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact f LEFT JOIN seller s ON s.exid = f.customerid
GROUP BY 1, 2 ORDER BY 1, 2"""

RECONCILE_REPORTS_SQL = _WITH + """,
srcl AS (SELECT year(h.orderdate) AS year, coalesce(p.category, 'no category') AS category,
                sum(l.unitprice * CAST(1 - coalesce(l.unitpricediscount, 0) AS DECIMAL(6,4)) * l.orderqty
                    * coalesce(r.averagerate, CAST(1 AS DECIMAL(10,4)))) AS rev
         FROM h JOIN l ON l.salesorderid = h.salesorderid
         LEFT JOIN rate_quotes r ON r.currencyrateid = h.currencyrateid
         LEFT JOIN products p ON p.productid = l.productid GROUP BY 1, 2),
s AS (SELECT category, year, CAST(round(rev, 2) AS DECIMAL(38,2)) AS srcrevenue FROM srcl),
w AS (SELECT category, year, CAST(sum(revenue) AS DECIMAL(38,2)) AS whrevenue FROM yc GROUP BY 1, 2),
n AS (SELECT p.category, year(f.saledate) AS year, count(*) AS lines FROM fact f JOIN prod p ON p.productid = f.productid
      GROUP BY 1, 2)
SELECT coalesce(s.category, w.category) AS category, coalesce(s.year, w.year) AS year, s.srcrevenue, w.whrevenue,
       CAST(s.srcrevenue - w.whrevenue AS DECIMAL(38,2)) AS difference
FROM s FULL JOIN w ON s.category = w.category AND s.year = w.year
LEFT JOIN n ON n.category = coalesce(s.category, w.category) AND n.year = coalesce(s.year, w.year)
WHERE s.category IS NULL OR w.category IS NULL OR abs(s.srcrevenue - w.whrevenue) > 0.005 * coalesce(n.lines, 0)"""

BUILD_SALES_WAREHOUSE_SQL = _WITH + _CARDINALITIES + """
SELECT * FROM (VALUES
  ('year', (SELECT CAST(count(DISTINCT year(d)) AS BIGINT) FROM (SELECT range AS d FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY)))),
  ('datet', (SELECT CAST(dates AS BIGINT) FROM card)),
  ('currency', (SELECT CAST(currencies AS BIGINT) FROM card)),
  ('shipmethod', (SELECT CAST(shipmethods AS BIGINT) FROM card)),
  ('country', (SELECT CAST(count(*) AS BIGINT) FROM (""" + W.DIM_COUNTRY_SQL + """))),
  ('city', (SELECT CAST(cities AS BIGINT) FROM card)),
  ('salesperson', (SELECT CAST(count(*) + 1 AS BIGINT) FROM sales_reps)),
  ('customer', (SELECT CAST(customers AS BIGINT) FROM card)),
  ('category', (SELECT CAST(count(*) AS BIGINT) FROM (""" + W.DIM_CATEGORY_SQL + """))),
  ('product', (SELECT CAST(products AS BIGINT) FROM card)),
  ('sale', (SELECT CAST(facts AS BIGINT) FROM card)),
  ('salebyyearandcategory', (SELECT CAST(count(*) AS BIGINT) FROM yc)),
  ('salebycountry', (SELECT CAST(count(*) AS BIGINT) FROM sc))
) AS t(tablename, rowcount)"""

# The report suite in its fixed order, with default parameters.
SUITE_REPORT_SQL = {
    "category_revenue_in_year": W.CATEGORY_REVENUE_IN_YEAR_SQL,
    "revenue_by_category_year": W.REVENUE_BY_CATEGORY_YEAR_SQL,
    "products_in_week": W.PRODUCTS_IN_WEEK_SQL,
    "cities_with_bulk_day": W.CITIES_WITH_BULK_DAY_SQL,
    "revenue_by_currency_year": W.REVENUE_BY_CURRENCY_YEAR_SQL,
    "quantity_by_country_shipmethod": W.QUANTITY_BY_COUNTRY_SHIPMETHOD_SQL,
    "salesperson_units": W.SALESPERSON_UNITS_SQL,
    "store_units_by_year": W.STORE_UNITS_BY_YEAR_SQL,
    "store_units": W.STORE_UNITS_SQL,
    "shipmethod_share": W.SHIPMETHOD_SHARE_SQL,
    "top_stores_surplus": W.TOP_STORES_SURPLUS_SQL,
    "top_salespeople_cumulative": W.TOP_SALESPEOPLE_CUMULATIVE_SQL,
    "top_city_moving_sum": W.TOP_CITY_MOVING_SUM_SQL,
    "best_year": W.BEST_YEAR_SQL,
    "avg_store_units": W.AVG_STORE_UNITS_SQL,
    "top_store_per_year": W.TOP_STORE_PER_YEAR_SQL,
    "countries_above_median": W.COUNTRIES_ABOVE_MEDIAN_SQL,
    "top_products_per_year": W.TOP_PRODUCTS_PER_YEAR_SQL,
    "top_dates_per_country": W.TOP_DATES_PER_COUNTRY_SQL,
    "weekday_share": W.WEEKDAY_SHARE_SQL,
    "top_cities": W.TOP_CITIES_SQL,
    "top_products_per_category": W.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "top_products_of_top_stores": W.TOP_PRODUCTS_OF_TOP_STORES_SQL,
}

RUN_REPORT_SUITE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rowcount FROM ({sql})" for name, sql in SUITE_REPORT_SQL.items())
