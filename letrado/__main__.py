"""Command line: rebuild the lake, or land what the event stream has waiting.

    python -m letrado land-csv CSV_DIR LAKE_ROOT [--years 2023 2024]
    python -m letrado refresh RAW_DIR LAKE_ROOT [--years 2023 2024]
    python -m letrado land-events RAW_DIR LAKE_ROOT

On a cluster, ship the package with ``spark-submit --py-files`` and run this
file the same way.  Without a ``spark.checkpoint.dir`` in the session, the
checkpoints go to ``LAKE_ROOT/_checkpoints/spark``.
"""

from __future__ import annotations

import argparse
import logging

from letrado import config
from letrado.plans import bronze
from letrado.plans.lake import Lake
from letrado.plans.pipeline import refresh
from letrado.session import build_session, checkpoint_dir
from letrado.streaming import events, jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="letrado")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild bronze, silver and gold from the raw tables")
    r.add_argument("raw_dir")
    r.add_argument("lake_root")
    r.add_argument("--years", type=int, nargs="+", default=list(config.YEARS))
    r.add_argument("--parallel-jobs", type=int, default=4, help="tables of one layer written at a time")
    c = sub.add_parser("land-csv", help="land the six raw CSV exports in bronze")
    c.add_argument("csv_dir")
    c.add_argument("lake_root")
    c.add_argument("--years", type=int, nargs="+", default=list(config.YEARS))
    e = sub.add_parser("land-events", help="land the waiting event messages by arrival month")
    e.add_argument("raw_dir")
    e.add_argument("lake_root")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session()
    lake = Lake(args.lake_root)
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(lake.checkpoint("spark"))
    if args.command == "land-csv":
        for name, counts in bronze.land_csv_exports(spark, args.csv_dir, lake, args.years).items():
            print(name, counts)
    elif args.command == "refresh":
        refresh(spark, args.raw_dir, lake, args.years, args.parallel_jobs).orderBy("layer", "table_name", "year").show(100, truncate=False)
    else:
        jobs.land_events(
            events.read_event_stream(spark, args.raw_dir),
            lake.path("bronze", "streaming"),
            lake.checkpoint("land_events"),
        )


if __name__ == "__main__":
    main()
