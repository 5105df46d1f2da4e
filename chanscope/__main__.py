"""Command line: run one job over a folder of input tables.

    python -m chanscope most_watched --root /data/landing --out /data/reports/most_watched
    python -m chanscope publishing_trend --root /data/landing --show 20
    python -m chanscope --list
    python -m chanscope --root /data/landing --sql "SELECT dept, avg(salary) FROM employees GROUP BY dept"
    python -m chanscope ingest_arrivals --root /data/landing --out /data/curated/video_details \
        --checkpoint /data/checkpoints/ingest --follow "1 minute"

With ``--follow``, a streaming job (``ingest_arrivals``, ``ingest_raw_folder``,
``route_arrivals``, ``stream_channel_latest``) keeps running and polls for new files
at that interval, writing to ``--out`` with progress in ``--checkpoint``.

Otherwise the result is written as Parquet to ``--out`` (``--format csv`` for header CSV) or
printed with ``--show``.  An existing ``--out`` is never replaced: the run stops
with an error instead.  Jobs that write tables of their own use fresh folders under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chanscope.plans import (
    collection,
    curation,
    employees,
    history,
    quality,
    refresh,
    reports,
    staging,
)
from chanscope.session import build_session
from chanscope.sources.tables import register_tables
from chanscope.streaming import arrivals, channel_state, raw_folder

MODULES = (reports, staging, curation, collection, refresh, history, quality,
           employees)


def jobs() -> dict:
    """Every job of the form (spark, root) -> DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    found["route_arrivals"] = arrivals.route_arrivals_job
    found["late_arrivals"] = arrivals.late_arrivals_job
    found["ingest_arrivals"] = arrivals.ingest_arrivals
    found["stream_channel_latest"] = channel_state.stream_channel_latest
    found["ingest_raw_folder"] = raw_folder.ingest_raw_folder
    return found


STREAMS = {
    "ingest_arrivals": lambda spark, a: arrivals.start_ingest(
        spark, a.root, a.out, a.checkpoint, a.table, processing_time=a.follow),
    "ingest_raw_folder": lambda spark, a: raw_folder.start_raw_ingest(
        spark, a.root, a.out, a.checkpoint, processing_time=a.follow),
    "route_arrivals": lambda spark, a: arrivals.start_routing(
        spark, a.root, a.out, a.checkpoint, processing_time=a.follow),
    "stream_channel_latest": lambda spark, a: channel_state.start_channel_latest(
        spark, a.root, a.out, a.checkpoint, processing_time=a.follow),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chanscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from launcher")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--sql", help="ad hoc SQL over the input tables, exposed as views")
    parser.add_argument("--follow", help="keep a streaming job running, polling at this interval")
    parser.add_argument("--checkpoint", help="stream progress folder for --follow")
    parser.add_argument("--playlists", help="comma-joined playlist ids for for_channels")
    parser.add_argument("--table", help="catalog table that ingest_arrivals keeps up to date")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.sql:
        if not args.root:
            parser.error("--sql needs --root")
        spark = build_session("chanscope-sql", master=args.master)
        register_tables(spark, args.root)
        return _emit(spark.sql(args.sql), args)
    if args.follow:
        if args.job not in STREAMS or not (args.root and args.out and args.checkpoint):
            parser.error("--follow needs a streaming job, --root, --out and --checkpoint")
        spark = build_session(f"chanscope-{args.job}", master=args.master)
        STREAMS[args.job](spark, args).awaitTermination()
        return 0
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root")
    spark = build_session(f"chanscope-{args.job}", master=args.master)
    options = {"playlists": args.playlists.split(",")} if args.playlists else {}
    return _emit(registry[args.job](spark, args.root, **options), args)


def _emit(result, args) -> int:
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
