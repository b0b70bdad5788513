"""Command line: run a job over a tables folder, or write the report CSVs.

    python -m fleetrecon list
    python -m fleetrecon run JOB --tables DIR [--out DIR] [--show N]
    python -m fleetrecon report --tables DIR --out DIR [--bridged] [--from-pages]
    python -m fleetrecon ingest --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from fleetrecon.jobs import JOBS
from fleetrecon.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetrecon")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <feed>.parquet tables")
    run.add_argument("--out", help="write the result here as parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    rep = sub.add_parser("report", help="write the report CSVs, one folder per tenant")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--bridged", action="store_true")
    rep.add_argument("--from-pages", action="store_true",
                     help="build from the landed page envelopes (feed_pages)")
    ing = sub.add_parser("ingest", help="land feed_pages as one table per feed")
    ing.add_argument("--tables", required=True, help="folder holding feed_pages.parquet")
    ing.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    if args.command == "ingest":
        from fleetrecon.plans import landing
        for name, path in landing.run_page_ingest(spark, args.tables, args.out).items():
            print(f"{name}: {path}")
        return 0

    from fleetrecon.plans import exports
    now = dt.datetime.now()
    if args.from_pages:
        result = exports.run_report_from_pages(spark, args.tables, args.out, args.bridged, now)
    elif args.bridged:
        result = exports.run_bridged_report(spark, args.tables, args.out, now)
    else:
        result = exports.run_full_report(spark, args.tables, args.out, now)
    print(f"wrote {result.rows} rows to {result.path}")
    for r in result.refused.collect():
        print(f"refused customer {r['customerId']}: {r['reason']}")
    if result.truncated is not None:
        for r in result.truncated.collect():
            print(f"feed cut short: customer {r['customerId']} {r['feed']} "
                  f"after page {r['last_page']} ({r['stop_status']})")
    return 0


if __name__ == "__main__":
    sys.exit(main())
