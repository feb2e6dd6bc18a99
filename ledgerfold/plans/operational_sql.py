"""Reference SQL for the jobs on operational tables, written for DuckDB."""

from __future__ import annotations

from ledgerfold.sources.schemas import CHECK_RULES, DOMAIN_RULES, FOREIGN_KEYS, PRIMARY_KEYS


def _domain_sql(table: str, column: str, kind: str, limit: int | None) -> str:
    if kind == "notnull":
        return (f"SELECT '{table}' AS tablename, '{column} not null' AS rule, "
                f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS violations FROM {table}")
    return (f"SELECT '{table}', '{column} length <= {limit}', "
            f"CAST(count(*) FILTER (WHERE length({column}) > {limit}) AS BIGINT) FROM {table}")


CHECK_DOMAINS_SQL = "\nUNION ALL ".join(_domain_sql(*r) for r in DOMAIN_RULES)

CHECK_RULES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tablename, '{cond}' AS rule, CAST(count(*) FILTER (WHERE NOT ({cond})) AS BIGINT) AS violations "
    f"FROM {t}" for t, cond in CHECK_RULES)


def _key_text(column: str) -> str:
    if column in ("currencyratedate",):
        return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({column} AS VARCHAR)"


def _key_sql(table: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(keys)
    value = " || '|' || ".join(_key_text(k) for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS tablename, '{','.join(keys)}' AS keycolumns, {value} AS keyvalue, "
            f"CAST(count(*) AS BIGINT) AS rowcount FROM {table} WHERE NOT ({nulls}) GROUP BY {cols} HAVING count(*) > 1 "
            f"UNION ALL SELECT '{table}', '{','.join(keys)}', NULL, CAST(count(*) AS BIGINT) FROM {table} "
            f"WHERE {nulls} HAVING count(*) > 0")


CHECK_KEYS_SQL = "\nUNION ALL ".join(_key_sql(t, k) for t, k in PRIMARY_KEYS)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS childtable, '{cc}' AS childcolumn, CAST({cc} AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS rowcount "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in FOREIGN_KEYS)

DERIVE_ORDER_TOTALS_SQL = """
WITH h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
l AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_lines),
t AS (SELECT salesorderid, count(*) AS n,
             sum(unitprice * CAST(1 - coalesce(unitpricediscount, 0) AS DECIMAL(6,4)) * orderqty) AS sub
      FROM l GROUP BY 1)
SELECT h.salesorderid, 'SO' || CAST(h.salesorderid AS VARCHAR) AS salesordernumber,
       CAST(coalesce(t.n, 0) AS BIGINT) AS lines, CAST(coalesce(t.sub, 0) AS DECIMAL(38,8)) AS subtotal,
       CAST(coalesce(t.sub, 0) + h.taxamt + h.freight AS DECIMAL(38,8)) AS totaldue
FROM h LEFT JOIN t ON t.salesorderid = h.salesorderid"""

DELETE_ORDERS_CASCADE_SQL = """
SELECT * FROM order_lines WHERE salesorderid NOT IN (
  SELECT salesorderid FROM order_headers WHERE orderdate < TIMESTAMP '2019-07-01 00:00:00')"""

WRITE_CLUSTERED_SQL = "SELECT * FROM order_lines"

SURROGATE_KEYS_SQL = """
SELECT customerid, CAST(row_number() OVER (ORDER BY customerid) AS BIGINT) AS id
FROM (SELECT DISTINCT customerid FROM buyers WHERE customerid IS NOT NULL)"""

VALIDATE_SOURCE_INTEGRITY_SQL = (
    CHECK_DOMAINS_SQL + "\nUNION ALL " + CHECK_RULES_SQL + "\nUNION ALL " +
    "\nUNION ALL ".join(
        f"SELECT '{t}', 'key {','.join(k)}', CAST(coalesce((SELECT sum(rowcount) FROM ({_key_sql(t, k)})), 0) AS BIGINT)"
        for t, k in PRIMARY_KEYS) + "\nUNION ALL " +
    "\nUNION ALL ".join(
        f"SELECT '{c}', '{cc} -> {p}.{pc}', CAST(count(*) AS BIGINT) FROM {c} "
        f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        for c, cc, p, pc in FOREIGN_KEYS))

EXPAND_NODE_BITS_SQL = """
SELECT productid, CAST(length(bits) AS INTEGER) AS nbits, bits FROM (
  SELECT productid,
         array_to_string(list_transform(string_split(upper(documentnode), ''),
                                        lambda c: lpad(bin(CAST('0x' || c AS INTEGER)), 4, '0')), '') AS bits
  FROM products WHERE documentnode IS NOT NULL)"""

# Tokens (prefix, value bits, skipped bits, terminator) consumed from the left, one per step.
DECODE_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE b AS (
  SELECT productid, documentnode,
         CASE WHEN documentnode IS NULL OR documentnode = '' THEN ''
              ELSE rtrim(array_to_string(list_transform(string_split(upper(documentnode), ''),
                                                        lambda c: lpad(bin(CAST('0x' || c AS INTEGER)), 4, '0')), ''), '0')
         END AS bits
  FROM products),
steps(productid, documentnode, rest, path) AS (
  SELECT productid, documentnode, bits, '/' FROM b
  UNION ALL
  SELECT productid, documentnode, substr(rest, tlen + 1),
         path || CAST(label AS VARCHAR) || CASE WHEN substr(rest, tlen, 1) = '1' THEN '/' ELSE '.' END
  FROM (SELECT productid, documentnode, rest, path,
               CASE WHEN rest LIKE '01%' AND length(rest) >= 5 THEN 5
                    WHEN rest LIKE '100%' AND length(rest) >= 6 THEN 6
                    WHEN rest LIKE '101%' AND length(rest) >= 7 THEN 7
                    WHEN rest LIKE '110%' AND length(rest) >= 12 THEN 12
                    WHEN rest LIKE '1110%' AND length(rest) >= 18 THEN 18 END AS tlen,
               CASE WHEN rest LIKE '01%' THEN CAST('0b' || substr(rest, 3, 2) AS INTEGER)
                    WHEN rest LIKE '100%' THEN CAST('0b' || substr(rest, 4, 2) AS INTEGER) + 4
                    WHEN rest LIKE '101%' THEN CAST('0b' || substr(rest, 4, 3) AS INTEGER) + 8
                    WHEN rest LIKE '110%' THEN CAST('0b' || substr(rest, 4, 2) || substr(rest, 7, 1)
                                                    || substr(rest, 9, 3) AS INTEGER) + 16
                    WHEN rest LIKE '1110%' THEN CAST('0b' || substr(rest, 5, 3) || substr(rest, 9, 3)
                                                     || substr(rest, 13, 1) || substr(rest, 15, 3) AS INTEGER) + 80
               END AS label
        FROM steps) s
  WHERE tlen IS NOT NULL)
SELECT productid, documentnode, path FROM (
  SELECT *, row_number() OVER (PARTITION BY productid ORDER BY length(path) DESC) AS rn FROM steps)
WHERE rn = 1"""
