"""Command line: ``python -m murmuration JOB TABLES_DIR [--out PATH] [--show N]``.

Runs one job over the tables in TABLES_DIR and either writes the result as Parquet to
PATH (a new folder) or prints its first N rows. ``python -m murmuration --list`` names the
jobs. The session takes its settings (master, ``spark.checkpoint.dir``, ...) from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from murmuration.plans import archive, clickstream, clustering, posts, ratings, recommend, streams

MODULES = (posts, archive, ratings, clickstream, clustering, recommend, streams)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="murmuration", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(f"murmuration-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
