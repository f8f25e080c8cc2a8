"""Run one job from the command line.

    python -m sheaf <module>.<job> <tables_dir> [--master local[8]] [--out PATH] [--format parquet]

``<module>`` is one of the plan modules (etl, dashboard, projects, messages,
text) or ``streaming`` for the stream jobs.  Without ``--out`` the first rows
are shown; with it the result is written there (the path must not exist).
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("etl", "dashboard", "projects", "messages", "text")


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if module == "streaming":
        target = "sheaf.streaming.jobs"
    elif module in PLAN_MODULES:
        target = f"sheaf.plans.{module}"
    else:
        raise SystemExit(f"unknown module in {job!r}; use one of {PLAN_MODULES + ('streaming',)}")
    fn = getattr(importlib.import_module(target), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"no job {name!r} in {target}")
    return fn


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sheaf", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<job>, for example dashboard.facet_counts")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master; the session's default if unset")
    parser.add_argument("--out", default=None, help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    from sheaf.session import build_session
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"sheaf {args.job}")
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
