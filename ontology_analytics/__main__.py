"""Command line: run one job over a tables folder.

    python -m ontology_analytics JOB TABLES_DIR [--output PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as parquet. Session settings come from ``spark-submit`` or the
environment; a bare local run gets adaptive execution and a UTC clock.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ontology_analytics.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ontology_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"ontology_analytics {args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
