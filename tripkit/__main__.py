"""Command line: run a job over a data folder, or the layered ETL over feed files.

    python -m tripkit list
    python -m tripkit run zone_metrics_dropoff /data/trips --out /reports/zone_metrics
    python -m tripkit run od_counts /data/trips --show 20
    python -m tripkit run zone_metrics_dropoff table:main.taxi.trips --show 20
    python -m tripkit etl /landing/yellow /landing/green --database main.taxi --format delta

``run`` writes the job's result as Parquet to ``--out`` (replacing it) or prints rows
with ``--show``. The Spark session comes from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir", help="a data folder, or table:<name> for a catalog table of trips")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="write the result as Parquet here, replacing it")
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    etl = sub.add_parser("etl", help="run the layered ETL over feed files or folders")
    etl.add_argument("feeds", nargs="+")
    etl.add_argument("--database", required=True, help="database or catalog.database to write to")
    etl.add_argument("--format", help="table format, by default the session's")
    etl.add_argument("--raw-table", default="raw_trips")
    etl.add_argument("--clean-table", default="clean_trips")
    etl.add_argument("--view-name", default="{}_trips", help="name of a vendor's view; {} stands for its label")
    args = parser.parse_args(argv)

    from tripkit.plans.catalog import jobs

    if args.command == "list":
        catalog = jobs()
        width = max(map(len, catalog))
        for name in sorted(catalog):
            summary = re.split(r"\.(?:\s|$)", " ".join((catalog[name].__doc__ or "").split()))[0]
            print(f"{name:<{width}}  {summary}")
        return 0
    spark = SparkSession.builder.appName("tripkit").getOrCreate()
    if args.command == "run":
        catalog = jobs()
        if args.job not in catalog:
            parser.error(f"unknown job {args.job!r}; see 'python -m tripkit list'")
        result = catalog[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0
    from tripkit.plans.etl import run_etl
    from tripkit.sources.tables import ensure_database

    ensure_database(spark, args.database)
    outcome = run_etl(
        spark,
        args.feeds,
        args.database,
        format=args.format,
        raw_table=args.raw_table,
        clean_table=args.clean_table,
        view_name=args.view_name,
    )
    print(f"clean rows: {outcome.clean_rows}; views: {', '.join(outcome.views.values())}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
