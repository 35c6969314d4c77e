"""Command-line entry point for scheduled runs.

Examples::

    spark-submit --py-files millgain.zip millgain/__main__.py refresh --tables /data/plant --store /data/report
    python -m millgain run --tables /data/plant --store /data/report --cutoff "2025-06-02 08:07:00"
    python -m millgain report --tables /data/plant --block-minutes 50 --out /data/exports/report_b50

``refresh`` replaces the stored report from the shift of ``now`` minus the
refresh horizon (repeatable); ``run`` removes stored rows from a cutoff and
appends the report computed from it, with the cutoff used as given, so a
mid-shift cutoff can store that shift twice; ``report`` writes the full report
to a Parquet folder. A store that does not exist yet starts with the report
rows kept in the tables folder (``gain_history``).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from millgain.plans import jobs, refresh


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="millgain", description="Throughput gain after implemented recommendations")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "run", "report"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True, help="folder with the plant tables")
        s.add_argument("--block-minutes", type=int, default=60, help="response block width B")
    sub.choices["refresh"].add_argument("--store", required=True, help="stored report folder")
    sub.choices["refresh"].add_argument("--now", default=None, help="run clock, YYYY-MM-DD HH:MM:SS (default: now)")
    sub.choices["run"].add_argument("--store", required=True, help="stored report folder")
    sub.choices["run"].add_argument("--cutoff", default=None,
                                    help="YYYY-MM-DD HH:MM (default: 48 hours ago, cut to the minute)")
    sub.choices["report"].add_argument("--out", required=True, help="Parquet folder to write")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"millgain-{args.command}").getOrCreate()
    if args.command == "refresh":
        now = args.now or datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        rows = refresh.incremental_refresh(spark, args.tables, now=now, store=args.store,
                                           block_minutes=args.block_minutes)
    elif args.command == "run":
        from millgain.operators.schedule import refresh_cutoff

        cutoff = args.cutoff or refresh_cutoff(datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
        rows = refresh.scheduled_refresh_run(spark, args.tables, cutoff=cutoff, store=args.store,
                                             block_minutes=args.block_minutes)
    else:
        rows = jobs.shift_gain_report(spark, args.tables, block_minutes=args.block_minutes)
        rows.write.parquet(args.out)
        rows = spark.read.parquet(args.out)
    print(f"{args.command}: {rows.count()} report rows")


if __name__ == "__main__":
    main()
