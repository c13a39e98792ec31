"""Run one pipeline job from the command line.

    python -m fareway list
    python -m fareway run quality_breakdown --tables /data/tables --show 20
    python -m fareway run gold_trips --tables /data/tables --out /lake/gold/trips
    python -m fareway run silver_trips_build --tables /data/tables --target /lake/silver/trips
    python -m fareway run backfill_months --tables /data/tables --target-root /lake/bronze \\
        --log-dir /lake/control/run_log

``--tables`` is the folder holding the input tables (``trip_records.parquet``,
``zone_lookup.parquet``, ``run_events.parquet``, ``load_requests.parquet``,
``source_files.parquet``).  A job's result is written as Parquet to ``--out``
or shown on the console.  Spark settings come from ``spark-submit`` or the
environment as usual; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from fareway.plans import builds, gold, ingest, raw, runs, silver
from fareway.session import build_session

MODULES = (raw, silver, gold, runs, builds, ingest)
SKIP = {"raw_trips", "silver", "locations", "events", "requests", "current_log", "read_by_file_month",
        "publish_table_view", "read_zone_input", "source_candidates", "run_loads", "append_events",
        "utc_now_literal", "exact_mean6"}


def jobs() -> dict[str, Callable]:
    """Every table-level job: public functions whose first two parameters are (spark, source_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareway", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    run.add_argument("--target", help="output folder of a build job")
    run.add_argument("--target-root", help="raw layer root of a load job")
    run.add_argument("--log-dir", help="run-log folder of a load job")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see `python -m fareway list`")
    fn = table[args.job]
    accepted = inspect.signature(fn).parameters
    extra = {k: v for k, v in {"target": args.target, "target_root": args.target_root,
                               "log_dir": args.log_dir}.items() if v is not None}
    unknown = [k for k in extra if k not in accepted]
    if unknown:
        parser.error(f"{args.job} does not take {', '.join('--' + k.replace('_', '-') for k in unknown)}")
    spark = build_session(args.master, app_name=f"fareway {args.job}")
    result = fn(spark, args.tables, **extra)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
