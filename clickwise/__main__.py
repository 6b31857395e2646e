"""Run a clickwise job from the command line.

    python -m clickwise <job> <data_dir> [--out PATH] [--show N]

``data_dir`` holds the tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet (an existing path is refused); otherwise
the first ``--show`` rows are printed.  ``python -m clickwise --list``
names every job.

    python -m clickwise log_reports <log_folder> --out PATH [--top N] [--counting MODE] [--path PAGES]

reads a log kept as text files and writes both of its reports below ``--out``:
the ``--top`` hot categories, counted ``independent`` or ``exclusive``, and the
conversion along the comma-joined ``--path``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from clickwise.operators.mentions import EXCLUSIVE, INDEPENDENT
from clickwise.operators.pageflow import DEFAULT_PATH
from clickwise.plans.log_reports import read_log_reports, run_log_reports
from clickwise.session import local_session

LOG_REPORTS = "log_reports"
_MODULES = ("categories", "pageflow", "sessions", "ingest", "quality", "activity", "products", "reports", "approx")


def jobs() -> dict:
    """Every job of ``clickwise.plans``: public functions taking ``(spark, data_dir)``."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(f"clickwise.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_optional:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickwise", description="Run a clickwise job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--top", type=int, default=10)
    parser.add_argument("--counting", choices=(INDEPENDENT, EXCLUSIVE), default=INDEPENDENT)
    parser.add_argument("--path", type=lambda pages: tuple(map(int, pages.split(","))), default=DEFAULT_PATH)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, LOG_REPORTS])))
        return
    if args.job == LOG_REPORTS:
        if not args.data_dir or not args.out:
            parser.error("log_reports needs a log folder and --out")
        spark = local_session()
        run_log_reports(spark, args.data_dir, args.out, args.top, args.counting, args.path)
        for report in read_log_reports(spark, args.out):
            report.orderBy(report.columns[0]).show(args.show, truncate=False)
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = local_session()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
