"""Run one job from the command line and write its result.

    python -m ledgerlens JOB SOURCE OUTPUT [--format parquet|csv] [--master local[8]]

SOURCE is a folder with payment_txns, customers and products as Parquet;
OUTPUT receives the job's result table.  ``python -m ledgerlens --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import jobs
from ledgerlens.session import build_session
from ledgerlens.sources import sinks


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "source"])


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--replace", action="store_true", help="replace OUTPUT if it exists")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    spark = build_session(f"ledgerlens-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.source)
    if args.format == "csv":
        sinks.write_csv(result, args.output, replace=args.replace)
    else:
        sinks.write_parquet(result, args.output, replace=args.replace)


if __name__ == "__main__":
    main()
