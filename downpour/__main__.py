"""Command line: run a job over a folder of tables, or show stored result documents.

    python -m downpour run dry_vs_rain /data/events [--rows 20]
    python -m downpour results /data/run/results rain_proportion_analysis [--limit 4]

``run`` prints the first rows of a job's result. ``results`` prints documents of one
collection of a result store, one JSON object a line (all of them without ``--limit``); an unknown
collection prints the collections that exist.
"""

from __future__ import annotations

import argparse
import json
import sys

from downpour.jobs import analyses, documents, forecasts, sources
from downpour.plans.documents import DOCUMENT_FIELDS
from downpour.session import submitted_session
from downpour.sources import result_store

JOB_MODULES = (analyses, documents, forecasts, sources)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m downpour")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job and print its first rows")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    res = sub.add_parser("results", help="print stored documents of one collection as JSON")
    res.add_argument("store")
    res.add_argument("collection")
    res.add_argument("--limit", type=int, default=None)
    args = parser.parse_args(argv)

    spark = submitted_session()
    if args.command == "run":
        _job(args.job)(spark, args.data_dir).show(args.rows, truncate=False)
        return 0
    names = result_store.collection_names(spark, args.store)
    if args.collection not in names:
        print(f"No collection {args.collection!r}; available: {', '.join(names)}", file=sys.stderr)
        return 1
    docs = result_store.scan(spark, args.store, args.collection)
    ordered = docs.orderBy(docs["city"].asc_nulls_first(), "analysis_type")
    if args.limit:
        ordered = ordered.limit(args.limit)
    for row in ordered.toLocalIterator():
        stored = row.asDict(recursive=True)
        shown = DOCUMENT_FIELDS.get(row.analysis_type, row.__fields__)
        print(json.dumps({name: stored.get(name) for name in shown}, ensure_ascii=False, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
