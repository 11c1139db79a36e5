"""Command line: run the layered job or any named job.

    python -m ledgerflow layers --data-dir /data/landing --prefix team_a
    python -m ledgerflow layers --csv /data/landing/csv --prefix team_a --format delta
    python -m ledgerflow job customer_360 --data-dir /data/landing --output /data/out/customer_360
    python -m ledgerflow list

Jobs read their input tables from ``--data-dir``. With ``--output`` the
result is written there as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from ledgerflow.jobs import checks, cleaning, exercises, incremental, layers, profiling, reports, streaming
from ledgerflow.plans.layers import run_layers
from ledgerflow.session import build_session
from ledgerflow.sources.csv import read_landed_csv
from ledgerflow.sources.tables import txn_raw

JOB_MODULES = [layers, cleaning, exercises, checks, profiling, reports, incremental, streaming]


def named_jobs() -> dict[str, Callable]:
    """Every public function of the job modules taking ``(spark, data_dir)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("layers", help="land, clean and aggregate txn_raw into <prefix>_{bronze,silver,gold}")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder of txn_raw.parquet")
    source.add_argument("--csv", help="landed CSV file or folder of them")
    run.add_argument("--format", default="parquet", choices=["parquet", "delta"], help="table format of every layer")
    run.add_argument("--prefix", required=True)
    run.add_argument("--resume", action="store_true", help="skip stages already complete for this input")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name")
    job.add_argument("--data-dir", required=True)
    job.add_argument("--output", help="write the result here as Parquet")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(named_jobs()):
            print(name)
        return 0
    spark = build_session("ledgerflow")
    if args.command == "layers":
        landed = read_landed_csv(spark, args.csv) if args.csv else txn_raw(spark, args.data_dir)
        run_layers(spark, landed, args.prefix, resume=args.resume, fmt=args.format).show()
        return 0
    jobs = named_jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    result = jobs[args.name](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
