"""Command line: build the warehouse, run reports, validate the sources.

    python -m ledgerfold build    --input DIR
    python -m ledgerfold report   --input DIR NAME [NAME ...] [--show N]
    python -m ledgerfold suite    --input DIR
    python -m ledgerfold validate --input DIR

Stored tables go under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from ledgerfold.operators import quality
from ledgerfold.plans import operational, reports, suite, warehouse
from ledgerfold.session import build_session
from ledgerfold.sources.tables import Source


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerfold")
    parser.add_argument("command", choices=["build", "report", "suite", "validate"])
    parser.add_argument("names", nargs="*", help="report names for 'report'")
    parser.add_argument("--input", required=True, help="folder with one Parquet file per operational table")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print per report")
    args = parser.parse_intermixed_args(argv)
    spark = build_session(args.master)
    if args.command == "build":
        warehouse.build_sales_warehouse(spark, args.input).show(len(warehouse.WAREHOUSE_TABLES), truncate=False)
    elif args.command == "report":
        wh = warehouse.warehouse_for(spark, args.input)
        for name in args.names or list(reports.REPORT_SUITE):
            print(name)
            reports.REPORT_SUITE[name](wh).show(args.show, truncate=False)
    elif args.command == "suite":
        suite.run_report_suite(spark, args.input).show(len(reports.REPORT_SUITE), truncate=False)
    else:
        operational.run_validate_source_integrity(spark, args.input).show(200, truncate=False)
        quality.check_keys(Source(spark, args.input)).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
