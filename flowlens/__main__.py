"""Command line: run one job over a folder of tables.

    python -m flowlens attacks_by_country /data/tables --start 2026-03-01 --end 2026-03-31
    python -m flowlens clean_captures /data/tables --out /data/reports/clean.parquet
    python -m flowlens --list

Without ``--out`` the first rows are shown; with it the full result is
written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from flowlens.plans import jobs
from flowlens.session import build_session


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`flowlens.plans.jobs` taking (spark, folder, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding {table}.parquet")
    parser.add_argument("--start", help="first load day, yyyy-MM-dd")
    parser.add_argument("--end", help="last load day, yyyy-MM-dd")
    parser.add_argument("--day", help="the day for load_day")
    parser.add_argument("--out", help="write the full result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("start", "end", "day") if k in params and getattr(args, k)}
    spark = build_session()
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
