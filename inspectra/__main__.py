"""Run one job from the command line and write or show its result.

    python -m inspectra property_risk_scores /data/inspections --output /data/out/property_scores
    python -m inspectra top_riskiest_properties /data/inspections --show 20
    python -m inspectra --list
"""

from __future__ import annotations

import argparse
import inspect

from inspectra import jobs
from inspectra.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="inspectra", description="Run an inspection risk job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. property_risk_scores")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(master=args.master, app_name=f"inspectra-{args.job}")
    result = table[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
