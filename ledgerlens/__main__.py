"""Command line: run one job over a folder of tables and write its result.

    python -m ledgerlens <job> <table folder> <output folder> [--format parquet|csv] [--master local[8]]

``python -m ledgerlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.plans import analytics, cleaning, models, reports, workbooks
from ledgerlens.session import build_session
from ledgerlens.sources.csv_io import write_csv


def jobs() -> dict:
    """Every job function of (spark, folder) in the plans modules, by name."""
    found = {}
    for module in (analytics, cleaning, reports, models, workbooks):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code is not None and code.co_varnames[: code.co_argcount] == ("spark", "folder") and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a job name (see --list), a table folder and an output folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
