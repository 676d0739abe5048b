"""Run one job over a folder of tables and print or save its result.

    python -m passflow JOB ROOT [--show N] [--save PATH] [--master local[*]]
        [--checkpoint-dir DIR]

JOB is a job name from the modules of :mod:`passflow.plans` (for example
request_list, backlog_by_day, apply_transitions); ``python -m passflow
--list`` prints them all. Jobs that write need a shared folder: the
session's ``spark.checkpoint.dir``, or ``--checkpoint-dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import passflow.plans
from passflow.session import build_session


def jobs() -> dict:
    """Every job of the plans modules: public functions of exactly (spark, root)."""
    found = {}
    for m in pkgutil.iter_modules(passflow.plans.__path__):
        mod = importlib.import_module(f"passflow.plans.{m.name}")
        for name, f in vars(mod).items():
            if not (inspect.isfunction(f) and not name.startswith("_") and f.__module__ == mod.__name__):
                continue
            if list(inspect.signature(f).parameters) == ["spark", "root"]:
                found.setdefault(name, f)
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m passflow", description="Run a passflow job over a folder of tables.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--list", action="store_true", help="list the jobs")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--save", help="write the result as Parquet to this path")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--checkpoint-dir", help="shared folder for jobs that write, if the session has none")
    a = p.parse_args(argv)
    known = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(known)))
        return 0
    if a.job not in known or not a.root:
        p.error(f"unknown job {a.job!r} or missing ROOT; see --list")
    spark = build_session(a.master)
    if a.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(a.checkpoint_dir)
    df = known[a.job](spark, a.root)
    if a.save:
        df.write.mode("errorifexists").parquet(a.save)
    else:
        df.show(a.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
