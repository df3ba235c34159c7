"""Command line: run the daily jobs or a named query.

    python -m starmart elt --source DIR --run-date 2025-01-11 --root OUT
    python -m starmart snapshot --root OUT --ts "2025-01-11 05:00:00"
    python -m starmart query fact_daily_bookings --source DIR --show 20

``--source`` is a folder of ``<table>.parquet`` source tables; ``--root`` is
where the job keeps landing, staging, mart and history tables.  Without
``--master`` the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import uuid

from pyspark.sql import SparkSession

from starmart.plans import queries
from starmart.plans.mart import default_run_ts
from starmart.plans.schemas import SOURCE_TABLES


def _session(master: str | None) -> SparkSession:
    if master:
        from starmart.session import build_session
        return build_session(master)
    return SparkSession.builder.appName("starmart").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    elt = sub.add_parser("elt", help="land, stage, build and check the mart for one run date")
    elt.add_argument("--source", required=True)
    elt.add_argument("--root", required=True)
    elt.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    elt.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=None, help="UTC instant")
    elt.add_argument("--no-fail-on-check", action="store_true")
    snap = sub.add_parser("snapshot", help="advance the customer and hotel histories from the mart")
    snap.add_argument("--root", required=True)
    snap.add_argument("--ts", type=dt.datetime.fromisoformat, required=True)
    query = sub.add_parser("query", help="run one named query and show its rows")
    query.add_argument("name")
    query.add_argument("--source", required=True)
    query.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = _session(args.master)

    if args.command == "elt":
        from starmart.jobs.elt import elt_job
        from starmart.sources.catalog import register_parquet_tables
        root = args.root.rstrip("/")
        tables = {t: f"{args.source.rstrip('/')}/{t}.parquet" for t in SOURCE_TABLES}
        source = register_parquet_tables(spark, f"travel_source_{uuid.uuid4().hex[:8]}", f"{root}/catalog", tables)
        run_ts = args.run_ts or default_run_ts(args.run_date)
        try:
            elt_job(spark, source, args.run_date, run_ts, root, fail_on_check=not args.no_fail_on_check).show(50)
        finally:
            source.forget()
    elif args.command == "snapshot":
        from starmart.jobs.snapshot import snapshot_job
        from starmart.sources.tables import TableStore
        root = args.root.rstrip("/")
        snapshot_job(TableStore(spark, f"{root}/mart"), TableStore(spark, f"{root}/history"), args.ts).show()
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or not inspect.isfunction(fn) or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name}")
        fn(spark, args.source).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
