"""Command line: run one job or the full refresh.

    python -m eventlake refresh --source DIR --lake ROOT [--as-of TS] [--from-raw]
    python -m eventlake run JOB --source DIR --out PATH [--replace] [--as-of TS]
    python -m eventlake list

``run`` writes the job's result as Parquet to ``--out`` (an existing folder
is only replaced with ``--replace``), or prints the first rows when ``--out``
is omitted.  The session takes the Spark
configuration in effect (spark-defaults, environment) plus the library's
adaptive-execution defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .plans.refresh import refresh_from_raw
from .session import build_session, now_text

# Jobs that write their own outputs or need a lake rather than a result path,
# and helpers that return inputs rather than results.
_SPECIAL = {
    "refresh_lake", "declare_layer_tables", "declare_lake_tables", "query_layer_tables", "land_forecast_responses",
    "read_input", "sheets_frames", "forecast_frames", "silver_guests_frame", "silver_invitations_frame",
    "bronze_forecast_frame",
}


def runnable_jobs() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _SPECIAL:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild and store every layer table")
    refresh.add_argument("--source", required=True, help="folder of input tables (or, with --from-raw, of family_sides)")
    refresh.add_argument("--from-raw", action="store_true", help="read the lake's own raw JSON folders")
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--as-of")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=runnable_jobs())
    run.add_argument("--source", required=True)
    run.add_argument("--out")
    run.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    run.add_argument("--as-of")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(runnable_jobs()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        if args.from_raw:
            sides = jobs.read_input(spark, args.source, jobs.SIDES)
            counts = refresh_from_raw(spark, args.lake, sides, args.as_of or now_text(spark))
        else:
            counts = jobs.refresh_lake(spark, args.source, args.lake, as_of=args.as_of)
        counts.show(truncate=False)
        return 0
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
