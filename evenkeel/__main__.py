"""Run one job from the command line and store its result.

    python -m evenkeel <job> <folder with the Parquet tables> <output folder>
    python -m evenkeel --list

The job is any function of ``evenkeel.plans`` taking ``(spark, folder)``.
The result replaces the table at the output folder whole (see
``evenkeel.sources.sink``).  Tables that jobs keep for themselves go under
``spark.checkpoint.dir``, which must be a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from evenkeel.plans import advice, feeds, history, merges, pairs, roster, stored, text
from evenkeel.sources.sink import write_snapshot


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, folder)`` function of the plan modules, by name."""
    found = {}
    for module in (pairs, history, text, feeds, roster, merges, stored, advice):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m evenkeel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a job from --list, the table folder and the output folder")
    spark = SparkSession.builder.appName(f"evenkeel {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    print(write_snapshot(result, args.output))
    return 0


if __name__ == "__main__":
    sys.exit(main())
