"""Run one report over a tables folder and write its rows.

    python -m ordermill REPORT TABLES_DIR [OUTPUT_DIR] [--format parquet|csv|show]

``TABLES_DIR`` holds one ``<table>.parquet`` per table.  Without an output
folder the first rows are printed.  The session comes from the usual
``spark-submit`` / ``SparkSession.builder`` configuration; set
``spark.checkpoint.dir`` to a shared folder for reports that stage data.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordermill.plans.catalog import REPORTS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ordermill-{args.report}").getOrCreate()
    df = REPORTS[args.report](spark, args.tables_dir)
    if args.output_dir and args.format != "show":
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.output_dir)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
