"""Command-line entry for ``spark-submit``.

    spark-submit --py-files loglens.zip loglens/cli.py format  RAW_DIR OUT_DIR
    spark-submit --py-files loglens.zip loglens/cli.py clean   TSV_DIR TABLE_DIR --ranges RANGES [--quarantine DIR]
    spark-submit --py-files loglens.zip loglens/cli.py catalog TABLE_DIR DAY --table NAME --location DIR
    spark-submit --py-files loglens.zip loglens/cli.py database TABLE_DIR DAY --url JDBC_URL [--user U --password-env VAR --driver CLASS]

The master, executors and memory come from ``spark-submit``.  Each command
prints one JSON line with what it counted.  Database passwords are read from
the environment variable named by ``--password-env``, never from the command
line.
"""

import argparse
import json
import os
import sys
from typing import Optional, Sequence

from pyspark.sql import SparkSession

from loglens.plans import jobs
from loglens.sources.logs import read_clean_log, read_log_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description="Web access-log jobs on Spark.")
    jobs_ = parser.add_subparsers(dest="job", required=True)

    fmt = jobs_.add_parser("format", help="raw server log folder -> tab-separated formatted log folder")
    fmt.add_argument("input")
    fmt.add_argument("output")

    clean = jobs_.add_parser("clean", help="formatted log folder -> day-partitioned clean Parquet table")
    clean.add_argument("input")
    clean.add_argument("output")
    clean.add_argument("--ranges", required=True, help="Parquet IP range table (ip_start, ip_end, city)")
    clean.add_argument("--quarantine", help="folder for rejected lines with their reason")
    clean.add_argument("--balanced-files", action="store_true", help="several files per large day instead of one")

    cat = jobs_.add_parser("catalog", help="one day's hits per video into the external report table")
    cat.add_argument("table_dir", help="clean table folder")
    cat.add_argument("day", help="yyyyMMdd")
    cat.add_argument("--table", default="day_video_topn_stat")
    cat.add_argument("--location", required=True)

    db = jobs_.add_parser("database", help="replace one day of both database report tables")
    db.add_argument("table_dir", help="clean table folder")
    db.add_argument("day", help="yyyyMMdd")
    db.add_argument("--url", required=True)
    db.add_argument("--user")
    db.add_argument("--password-env", help="environment variable holding the password")
    db.add_argument("--driver", help="JDBC driver class")
    db.add_argument("--video-table", default="day_video_topn_stat")
    db.add_argument("--city-table", default="day_city_video_topn_stat")
    return parser


def main(argv: Optional[Sequence[str]] = None) -> dict:
    """Run one job; returns (and prints) what it counted."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    if args.job == "format":
        result = jobs.format_job(read_log_lines(spark, args.input), args.output).counts
    elif args.job == "clean":
        lines = read_log_lines(spark, args.input, line_numbers=bool(args.quarantine))
        ranges = spark.read.parquet(args.ranges)
        result = jobs.clean_job(
            lines, ranges, args.output, quarantine_path=args.quarantine, one_file_per_day=not args.balanced_files
        ).counts
    elif args.job == "catalog":
        table = jobs.catalog_report_job(spark, read_clean_log(spark, args.table_dir), args.day, args.table, args.location)
        result = {"rows": table.where(table.dt == args.day).count()}
    else:
        properties = {}
        if args.user:
            properties["user"] = args.user
        if args.password_env:
            properties["password"] = os.environ[args.password_env]
        if args.driver:
            properties["driver"] = args.driver
        clean = read_clean_log(spark, args.table_dir)
        jobs.database_report_job(
            spark, clean, args.day, args.url, properties, video_table=args.video_table, city_table=args.city_table
        )
        result = {"day": args.day}
    print(json.dumps({"job": args.job, **result}))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
