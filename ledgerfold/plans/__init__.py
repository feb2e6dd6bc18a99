"""The jobs: the warehouse build, its reports and dashboards, the reports on
the operational tables, integrity validation, dimension maintenance, cube
slicing and profiling, reconciliation, and export ingestion. Modules ending
in ``_sql`` hold reference SQL that states the same results for DuckDB."""
