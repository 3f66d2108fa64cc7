"""Command line: run one audit job over a folder of change tables.

    python -m signoff list
    python -m signoff run approval_readiness_report /data/extract --out /data/reports/approval
    spark-submit -m signoff run rejection_report /data/extract --show 20

The job's result is written as Parquet to ``--out`` (replacing what is
there), or printed with ``--show``. Jobs that maintain their own tables
(ingest, publishing, history, streams) write those under the session's
checkpoint or warehouse folder as well.
"""

from __future__ import annotations

import argparse
import inspect

from signoff import runs
from signoff.session import build_session


def jobs() -> dict:
    """Every job in :mod:`signoff.runs`: public functions taking (spark, folder)."""
    found = {}
    for name, fn in vars(runs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="signoff", description="Change-approval audit jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet for each change table")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(f"signoff-{args.job}")
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
