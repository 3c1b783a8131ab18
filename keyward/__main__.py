"""Command line: ``python -m keyward <job> <data folder> [--show N] [--out FOLDER]``.

Runs one job over a folder of ``<table>.parquet`` datasets and prints the
first rows of its result, or writes the whole result as Parquet to ``--out``.
``python -m keyward --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from keyward.plans import access, changes, decisions, reports, validation
from keyward.session import build_session
from keyward.streaming import ingest, streams

MODULES = (access, reports, decisions, validation, changes, ingest, streams)


def jobs() -> dict:
    """Every public job function taking (spark, base_dir, ...), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m keyward", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
