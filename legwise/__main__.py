"""Run one named job: ``python -m legwise JOB SOURCE_DIR [--out PATH] [--show N]``.

The job's result is written as parquet to ``--out`` (a new folder) or, with
``--show``, its first rows are printed. ``python -m legwise --list`` lists the
jobs.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys

from legwise.config import DEFAULT, Params
from legwise.plans import queries
from legwise.session import build_session


def jobs() -> dict:
    """Named jobs of ``legwise.plans.queries`` by name."""
    return {
        n: f for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_")
    }


def parse_params(items: list[str]) -> Params:
    """``NAME=VALUE`` overrides, each value converted to the field's type."""
    kinds = {f.name: type(getattr(DEFAULT, f.name)) for f in dataclasses.fields(Params)}
    changes = {}
    for item in items:
        name, _, value = item.partition("=")
        if name not in kinds or kinds[name] is tuple:
            raise SystemExit(f"unknown or structured parameter: {name}")
        changes[name] = kinds[name](value)
    return DEFAULT.with_(**changes)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="legwise", description="Run a flight-leg analytics job on Spark.")
    p.add_argument("job", nargs="?")
    p.add_argument("source_dir", nargs="?", help="folder with one parquet table per source")
    p.add_argument("--out", help="new folder for the result (parquet)")
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    p.add_argument("--list", action="store_true", help="list the jobs")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                   help="override a threshold of legwise.Params, e.g. atypical_min_legs=50")
    a = p.parse_args(argv)
    if a.list or not a.job:
        for name, f in sorted(jobs().items()):
            doc = (f.__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if a.job not in jobs() or not a.source_dir:
        p.error("give a job from --list and a source folder")
    params = parse_params(a.param)
    spark = build_session("legwise-" + a.job, master=a.master)
    with queries.using(params):
        df = jobs()[a.job](spark, a.source_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    if a.show or not a.out:
        df.show(a.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
