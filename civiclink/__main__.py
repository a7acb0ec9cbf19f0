"""Run one job from the command line and write its result.

    python -m civiclink list
    python -m civiclink run donors_by_member --tables /data/tables --out /data/out/donors \\
        [--format parquet|json|csv] [--master local[8]]
    python -m civiclink write resolve_house_votes --tables /data/tables --out /data/out/votes

``run`` writes a job's rows in the format named; ``write`` writes the files that other programs expect
of it (plans.writers), such as tuple lines, reports, scraper files and quarantine tables.

Streaming jobs run to completion over the files present (available-now trigger).
"""

from __future__ import annotations

import argparse
import sys

from civiclink.plans.registry import JOBS, OPERATOR_JOBS
from civiclink.plans.writers import WRITERS
from civiclink.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civiclink")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    write = sub.add_parser("write", help="write the files that other programs expect of a job")
    for command in (run, write):
        command.add_argument("job")
        command.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
        command.add_argument("--out", required=True, help="folder to write the result to")
        command.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = WRITERS if args.command == "write" else {**JOBS, **OPERATOR_JOBS}
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; this command knows: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    if args.command == "write":
        jobs[args.job](spark, args.tables, args.out)
        spark.stop()
        return 0
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        getattr(writer, args.format)(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
