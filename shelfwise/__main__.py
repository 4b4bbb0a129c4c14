"""Command-line runner: ``python -m shelfwise JOB SNAPSHOT [--out FOLDER] [--master URL]``.

JOB is any job function of :mod:`shelfwise.plans` or :mod:`shelfwise.streaming`
that takes ``(spark, path)``. The result is written as Parquet to ``--out`` when
given, otherwise its first rows are printed. ``--list`` prints the job names.
Under spark-submit the session comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise.plans import catalog_jobs, export, ingest_jobs, integrity_jobs, restore, resume, upkeep_jobs
from shelfwise.session import build_session
from shelfwise.streaming import fetch_monitor, ingest_stream

MODULES = (catalog_jobs, integrity_jobs, ingest_jobs, upkeep_jobs, resume, restore, export, ingest_stream, fetch_monitor)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns_frame = fn.__annotations__.get("return") in ("DataFrame", "pyspark.sql.DataFrame")
            if returns_frame and params[:2] in (["spark", "path"], ["spark", "script_path"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m shelfwise")
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("path", nargs="?", help="snapshot or batch folder (a script file for restore)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
