"""Command line: run one query over a folder of raw tables and show or store its result.

    python -m supplyscore supplier_scorecard /data/marketplace/raw
    python -m supplyscore monthly_otd /data/marketplace/raw --out /warehouse/reports/monthly_otd
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from supplyscore import queries


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="supplyscore", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per raw export")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"supplyscore-{args.query}").getOrCreate()
    result = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
