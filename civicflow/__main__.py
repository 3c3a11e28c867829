"""Command line: scheduled loads and refreshes, and single jobs.

    python -m civicflow api-to-marts --url https://api.example.org/requests.json \\
        --lake /lake/requests --warehouse /marts
    python -m civicflow run heat_mart --input /data/requests --output /data/out/heat_mart

``api-to-marts``, ``refresh`` and ``backfill`` take an optional ``--year`` and
``--month`` to load that month only.  ``list`` prints the available jobs, and each
command explains itself with ``--help``.  The session comes from the launcher
(``spark-submit`` or ``pyspark``); ``--shuffle-partitions`` applies the
cluster settings of :mod:`civicflow.session`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from civicflow import jobs
from civicflow.plans import entrypoints
from civicflow.plans.refresh import refresh_marts
from civicflow.session import configure
from civicflow.sources import lake, loader
from civicflow.sources.api import RequestApi
from civicflow.sources.tables import read_table


def available_jobs() -> dict:
    """Public functions of :mod:`civicflow.jobs` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicflow")
    parser.add_argument("--shuffle-partitions", type=int)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, text: str, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=text)
        for option in options:
            added.add_argument(f"--{option}", required=True)
        return added

    def months(added: argparse.ArgumentParser) -> None:
        added.add_argument("--year", type=int)
        added.add_argument("--month", type=int)
        added.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="load months completed before this date")

    command("list", "list the available jobs")
    run = command("run", "run a job over a folder of {table}.parquet inputs and write its result", "input", "output")
    run.add_argument("job", choices=sorted(available_jobs()), metavar="job")
    run.add_argument("--format", default="parquet")
    api = command("api-to-marts", "fetch months from the API into the lake, then rebuild the marts", "lake", "warehouse")
    api.add_argument("--url", action="append", required=True, help="may be repeated")
    api.add_argument("--token")
    api.add_argument("--requests-at-once", type=int, default=RequestApi.at_once)
    months(api)
    months(command("refresh", "load fetched pages into the lake, then rebuild the marts", "input", "lake", "warehouse"))
    months(command("backfill", "load fetched pages into the lake", "input", "lake"))
    command("marts", "rebuild the marts from the lake", "lake", "warehouse")
    command("compact", "rewrite the lake's months into few files", "lake", "table", "version")
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Do what a command says; return the summary to print, if it has one."""
    if args.command == "run":
        available_jobs()[args.job](spark, args.input).write.mode("overwrite").format(args.format).save(args.output)
    elif args.command == "api-to-marts":
        api = RequestApi(tuple(args.url), at_once=args.requests_at_once, token=args.token)
        return entrypoints.api_to_marts(spark, api, args.lake, args.warehouse, args.year, args.month, args.as_of)
    elif args.command == "refresh":
        return entrypoints.full_refresh(spark, args.input, args.lake, args.warehouse, args.year, args.month, args.as_of)
    elif args.command == "backfill":
        entrypoints.validate_month_args(args.year, args.month, required=False)
        runs, pages = read_table(spark, args.input, "load_runs"), read_table(spark, args.input, "request_pages")
        if args.year is None:
            loader.backfill(spark, runs, pages, args.lake, args.as_of)
        else:
            loader.load_month(spark, runs, pages, args.lake, args.year, args.month)
    elif args.command == "marts":
        return refresh_marts(spark, lake.read_lake(spark, args.lake), args.warehouse).summary
    elif args.command == "compact":
        lake.register_lake_table(spark, args.lake, args.table)
        lake.compact_lake(spark, args.lake, args.table, args.version)
    return None


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    builder = SparkSession.builder.appName(f"civicflow-{args.command}")
    if args.shuffle_partitions:
        builder = configure(builder, args.shuffle_partitions)
    summary = _execute(builder.getOrCreate(), args)
    if summary is not None:
        summary.show(truncate=False)
        # Marts that the checks kept from being written fail the scheduled run.
        return 0 if all(row.written for row in summary.collect()) else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
