"""Run one job from the command line.

    python -m martcraft JOB SOURCE_DIR [--out PATH] [--show N] [--master URL] [--scheduled]

JOB is any function of :mod:`martcraft.jobs` (``customer_segments``,
``daily_sales``, ``refresh_all`` ...).  The result is written as Parquet to
``--out`` or its first rows are printed.  ``refresh_all --scheduled`` ends in
error if a quality check failed.
"""

from __future__ import annotations

import argparse
import inspect

from martcraft import jobs
from martcraft.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m martcraft", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder (or URI) holding <source>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--scheduled", action="store_true", help="end refresh_all in error if a check failed")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    settings = {"scheduled": True} if args.scheduled and args.job == "refresh_all" else {}
    result = known[args.job](spark, args.source_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
