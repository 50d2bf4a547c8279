"""Command-line entry point for scheduled runs.

    spark-submit --py-files salesmart.zip -m salesmart refresh --source RAW --store STORE --out OUT
    python -m salesmart query category_revenue_share --source RAW --show 20

Subcommands: ``load`` (raw feeds to the star schema), ``segment`` (personas and map on a loaded
store), ``export`` (dashboard datasets and CSV extracts of a store), ``refresh`` (all three in
order, stopping at the first failure) and ``query NAME`` (any named query, shown or written as
Parquet).  Without a running cluster the session is local.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesmart.plans import queries as Q
from salesmart.session import JOB_CONF


def _query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(Q, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == Q.__name__
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "segment", "export", "refresh"):
        cmd = sub.add_parser(name)
        if name in ("load", "refresh"):
            cmd.add_argument("--source", required=True, help="folder of the raw feed files")
        cmd.add_argument("--store", required=True, help="folder of the star-schema store")
        if name in ("export", "refresh"):
            cmd.add_argument("--out", required=True, help="folder for dashboard datasets and CSV extracts")
        if name in ("segment", "refresh"):
            cmd.add_argument("--restarts", type=int, default=10)
            cmd.add_argument("--seed", type=int, default=42)
    query = sub.add_parser("query")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--source", required=True, help="folder of the raw feed files")
    query.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    query.add_argument("--out", help="write the result as Parquet here instead of printing it")
    return parser


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("salesmart").config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    try:
        return builder.getOrCreate()
    except Exception:
        from salesmart.session import local_session

        return local_session()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = _session()
    from salesmart.plans.export import export_dashboard, run_full_refresh
    from salesmart.plans.load import load_star_schema
    from salesmart.plans.segment import segment_customers
    from salesmart.sources.store import StarStore

    if args.command == "load":
        load_star_schema(spark, args.source, args.store)
    elif args.command == "segment":
        segment_customers(spark, StarStore(spark, args.store), restarts=args.restarts, seed=args.seed)
    elif args.command == "export":
        export_dashboard(spark, StarStore(spark, args.store), args.out).show(truncate=False)
    elif args.command == "refresh":
        run_full_refresh(spark, args.source, args.store, args.out, restarts=args.restarts, seed=args.seed).show(truncate=False)
    else:
        result = getattr(Q, args.name)(spark, args.source)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
