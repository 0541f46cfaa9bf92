"""Command line: run the warehouse jobs or any query with spark-submit or python -m.

Examples::

    python -m starmart refresh  --staging s3://b/staging --warehouse s3://b/wh
    python -m starmart deliver  --folders s3://b/delivered --warehouse s3://b/wh
    python -m starmart publish  --warehouse s3://b/wh
    python -m starmart run ratings_by_year --staging s3://b/staging --out s3://b/out/by_year
    python -m starmart list
"""

from __future__ import annotations

import argparse
import inspect

from starmart.plans import (analytics, approx, audits, campaigns, catalogue, cube, deliveries, erasure, exports,
                            history, jobs, loads, models, recommendations, release, reports, star)
from starmart.streaming import jobs as streaming

MODULES = [star, reports, cube, analytics, audits, loads, deliveries, history, jobs, catalogue, erasure, exports,
           release, campaigns, recommendations, approx, models, streaming]


def available_queries() -> dict:
    """Every ``q_<name>(spark, root)`` function of the query modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("q_") and getattr(fn, "__module__", "").startswith("starmart"):
                found[name[2:]] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn) -> str:
    """First docstring line of a query, or of the function of the same name it wraps."""
    module = inspect.getmodule(fn)
    for candidate in (fn, getattr(module, name, None)):
        doc = (getattr(candidate, "__doc__", None) or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build and publish the star schema")
    refresh.add_argument("--staging", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--database", default="starmart")
    deliver = sub.add_parser("deliver", help="build and publish the star from delivered folders of CSV files")
    deliver.add_argument("--folders", required=True)
    deliver.add_argument("--warehouse", required=True)
    deliver.add_argument("--database", default="starmart")
    publish = sub.add_parser("publish", help="store the dashboard reports of the published star")
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--database", default="starmart")
    run = sub.add_parser("run", help="run one query and write its rows as Parquet")
    run.add_argument("name")
    run.add_argument("--staging", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in available_queries().items():
            print(f"{name}: {describe(name, fn)}")
        return

    from starmart.session import build_session
    spark = build_session()
    if args.command == "refresh":
        jobs.warehouse_refresh(spark, args.staging, args.warehouse, args.database).show()
    elif args.command == "deliver":
        deliveries.deliver(spark, args.folders, args.warehouse, args.database).show(truncate=False)
    elif args.command == "publish":
        jobs.dashboard_publish(spark, args.warehouse, args.database).show()
    else:
        queries = available_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        queries[args.name](spark, args.staging).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
