"""Run one job from the command line.

    python -m crowdcast JOB DATA_DIR [--output PATH] [--show N]
    python -m crowdcast --list

``DATA_DIR`` is the folder holding the tables.  With ``--output`` the result
is written there as Parquet (replacing earlier output); otherwise the first
``N`` rows are printed.  Under ``spark-submit`` the session picks up the
cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crowdcast.plans import documents, games, models, pages, rivalry, seasons, spread

_MODULES = (games, seasons, spread, rivalry, documents, pages, models)


def jobs() -> dict:
    """Every job of ``crowdcast.plans``: public functions of (spark, data_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crowdcast", description="Run one crowdcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("give a job name from --list and the folder holding the tables")
    from crowdcast.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
