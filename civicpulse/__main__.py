"""Command line: run one report or job over a folder of tables and write its result.

    python -m civicpulse list
    python -m civicpulse run sla_risk --tables /data/requests --output /out/sla_risk
    python -m civicpulse run refresh_year_to_date --tables /data/requests \\
        --param as_of=2026-01-20 --param table_root=/warehouse/requests --output /out/refreshed

The same works under ``spark-submit``; cluster settings come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from civicpulse.plans import extract_audits, forecasting, nightly, precompute, reports, table_jobs
from civicpulse.streaming import extract_stream, file_watch, overdue

MODULES = (reports, forecasting, table_jobs, extract_audits, precompute, nightly, extract_stream,
           file_watch, overdue)


def available() -> dict:
    """Every public function of the plans taking (spark, folder, ...)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "sf_dir"]):
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the tables")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)
    jobs = available()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    from civicpulse.session import build_session
    spark = build_session()
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs[args.name](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
