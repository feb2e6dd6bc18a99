"""ledgerfold: a sales data warehouse built on Spark.

The package loads the operational order tables, checks their integrity,
builds a snowflake schema (ten dimensions, one sales fact and two
pre-aggregated fact tables) and answers analytical questions over it.
Every job is a Spark DataFrame plan; nothing is pulled through the driver.

Subpackages:

* ``sources``   -- reading operational tables, delimited exports, JDBC, catalog writes
* ``functions`` -- column expressions: exact money, rounding, calendars, tree paths
* ``operators`` -- reusable table operators: copies, surrogate keys, ranking, checks
* ``plans``     -- the warehouse build, reports, dashboards and maintenance jobs
* ``streaming`` -- incremental maintenance of the fact and aggregates from streams
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
