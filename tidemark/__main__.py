"""Run one job from the command line.

    python -m tidemark --list
    python -m tidemark customer_history /data/tables --out /data/out/customer_history

Each job reads the Parquet tables of ``tables_dir`` and writes its result to
``--out`` (Parquet); without ``--out`` it prints the row count.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("tidemark.plans.history", "tidemark.plans.history_checks", "tidemark.plans.reconcile",
               "tidemark.plans.landing", "tidemark.plans.replicate")


def jobs() -> dict:
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                found[attr.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they return")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {inspect.getdoc(fn).splitlines()[0]}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job from --list and a tables folder (got {args.job!r})")
    from tidemark.session import build_session
    spark = build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
