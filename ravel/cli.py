"""Command line: run one job from input paths to a new output folder.

    python -m ravel run sales_by_category --input purchases.txt --output out/
    python -m ravel run posts_with_authors --input nodes.parquet --users users.parquet --output out/
    python -m ravel run word_counts --tables /data/forum --output out/
    python -m ravel run posts_with_all_words --tables /data/forum --words sort,merge --output out/
    python -m ravel stream sales_by_store --source incoming/ --output totals/ \\
        --quarantine rejects/ --checkpoint ck/ [--once]
    python -m ravel merge nodes --table current/ --updates new.parquet --output next/
    python -m ravel load --input delivery.parquet --table sales/ --quarantine rejects/
    python -m ravel compact sales_by_store --log totals/ --output snap2/ [--snapshot snap1/]

``run`` writes one tab-separated text line per result row (lists are joined
with commas) into a folder that must not exist yet. ``--input`` names the
job's main table; ``--tables`` names a folder holding the tables by name.
"""

from __future__ import annotations

import argparse
import sys

from ravel.plans import forum, sales, text, weblog
from ravel.plans.tables import Tables
from ravel.session import build_session
from ravel.sources.forum import read_forum_nodes, read_forum_users
from ravel.sources.text import write_text

_SNIPPET_JOBS = {"line_word_counts", "longest_snippets", "longest_snippets_one_per_length"}
_MAIN_TABLE = {
    sales: "purchase_lines",
    weblog: "access_log_lines",
    text: "forum_nodes",
    forum: "forum_nodes",
}
_NOT_JOBS = {"export_purchases", "load_purchases", "load_report", "merge_into_table", "merge_user_records", "as_tables"}


def jobs() -> dict[str, tuple]:
    """Every batch job by name, with the table that ``--input`` stands for."""
    found = {}
    for module, main_table in _MAIN_TABLE.items():
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and name not in _NOT_JOBS
                and getattr(fn, "__module__", None) == module.__name__
            ):
                found[name] = (fn, "snippet_lines" if name in _SNIPPET_JOBS else main_table)
    return found


def _run(args: argparse.Namespace) -> None:
    registry = jobs()
    if args.job not in registry:
        raise SystemExit(f"unknown job {args.job!r}; known: {', '.join(sorted(registry))}")
    fn, main_table = registry[args.job]
    paths = {main_table: args.input, "forum_users": args.users}
    spark = build_session(f"ravel-{args.job}")
    options = {}
    if args.words is not None:
        if args.job != "posts_with_all_words":
            raise SystemExit("--words applies to posts_with_all_words only")
        options["search"] = [w for w in args.words.split(",") if w]
    tables = Tables(args.tables, args.format, **paths)
    if fn is sales.purchases_text_export:  # its lines are ready to write
        sales.export_purchases(spark, tables, args.output)
    else:
        write_text(fn(spark, tables, **options), args.output, order_by=args.order_by and args.order_by.split(","))


def _stream(args: argparse.Namespace) -> None:
    from ravel.streaming import (
        line_stream,
        start_stream_requests_per_minute,
        start_stream_requests_per_page,
        start_stream_sales_by_store,
    )

    starters = {
        "sales_by_store": start_stream_sales_by_store,
        "requests_per_page": start_stream_requests_per_page,
        "requests_per_minute": start_stream_requests_per_minute,
    }
    spark = build_session(f"ravel-stream-{args.job}")
    lines = line_stream(spark, args.source, fmt=args.format, max_files_per_trigger=args.max_files)
    queries = starters[args.job](
        lines, args.output, args.quarantine, args.checkpoint,
        available_now=args.once, processing_time=None if args.once else args.every,
    )
    if args.once:
        for q in queries:
            q.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()  # a failed one ends the command


def _merge(args: argparse.Namespace) -> None:
    spark = build_session(f"ravel-merge-{args.kind}")
    reader = read_forum_nodes if args.kind == "nodes" else read_forum_users
    forum.merge_into_table(spark, args.table, reader(spark, args.updates, fmt=args.format), args.output, kind=args.kind)


def _load(args: argparse.Namespace) -> None:
    spark = build_session("ravel-load")
    sales.load_purchases(spark, spark.read.parquet(args.input), args.table, args.quarantine)
    sales.load_report(spark, args.table, args.quarantine).orderBy("outcome", "sale_month").show(1000, truncate=False)


_RUNNING_KEYS = {"sales_by_store": "store", "requests_per_page": "page"}


def _compact(args: argparse.Namespace) -> None:
    from ravel.streaming import compact_running_table

    spark = build_session(f"ravel-compact-{args.job}")
    compact_running_table(spark, args.log, _RUNNING_KEYS[args.job], args.output, snapshot_path=args.snapshot)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ravel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a batch job and write its rows as text")
    run.add_argument("job")
    run.add_argument("--input", help="path of the job's main table (lines or Parquet)")
    run.add_argument("--users", help="path of the forum users table, for jobs joining users")
    run.add_argument("--tables", help="folder holding the input tables by name")
    run.add_argument("--output", required=True, help="new folder for the result")
    run.add_argument("--words", help="comma-separated search words for posts_with_all_words")
    run.add_argument("--format", choices=["parquet", "text"], help="format of --input and --users, if not told by their ending")
    run.add_argument("--order-by", help="comma-separated result columns to sort the output by")
    run.set_defaults(handler=_run)

    stream = sub.add_parser("stream", help="run a streaming job over a folder of arriving line files")
    stream.add_argument("job", choices=["sales_by_store", "requests_per_page", "requests_per_minute"])
    stream.add_argument("--source", required=True)
    stream.add_argument("--format", default="parquet", choices=["parquet", "text"])
    stream.add_argument("--max-files", type=int, default=None)
    stream.add_argument("--output", required=True)
    stream.add_argument("--quarantine", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    stream.set_defaults(handler=_stream)

    merge = sub.add_parser("merge", help="merge new versions into a post or user table")
    merge.add_argument("kind", choices=["nodes", "users"])
    merge.add_argument("--table", help="current table (Parquet); omit for a first load")
    merge.add_argument("--updates", required=True)
    merge.add_argument("--format", default="parquet", choices=["parquet", "text"], help="format of --updates")
    merge.add_argument("--output", required=True)
    merge.set_defaults(handler=_merge)

    load = sub.add_parser("load", help="add delivered purchase lines to a typed table and report what it holds")
    load.add_argument("--input", required=True, help="Parquet table of line_no and value")
    load.add_argument("--table", required=True, help="sales table (Parquet); made by the first delivery")
    load.add_argument("--quarantine", required=True, help="table of rejected lines and their reasons")
    load.set_defaults(handler=_load)

    compact = sub.add_parser("compact", help="snapshot the current rows of a running-totals log")
    compact.add_argument("job", choices=sorted(_RUNNING_KEYS))
    compact.add_argument("--log", required=True, help="the stream's --output folder")
    compact.add_argument("--snapshot", help="previous snapshot to start from")
    compact.add_argument("--output", required=True, help="new folder for the snapshot")
    compact.set_defaults(handler=_compact)

    args = parser.parse_args(argv)
    args.handler(args)


if __name__ == "__main__":
    main(sys.argv[1:])
