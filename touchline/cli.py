"""Command line: fetch and load results files, build and check the warehouse, or run a ready-made query."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline import queries
from touchline.plans import build, ingest, refresh
from touchline.schemas import DOWNLOADS_SCHEMA, FEEDS_SCHEMA
from touchline.sources import manifest
from touchline.sources.downloads import CONNECTIONS, fetch_files, read_download_folder
from touchline.sources.headers import TEAM_AND_SCORE_ALIASES
from touchline.sources.leagues import read_leagues_csv
from touchline.sources.warehouse import Warehouse

EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"touchline {args.command}").getOrCreate()
    return args.handler(spark, args) or 0


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``touchline.queries`` subpackages, keyed by name."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download every expected file and append the attempts to a table of downloads."""
    feeds_df = spark.read.schema(FEEDS_SCHEMA).csv(
        args.feeds, header=True, enforceSchema=False, escape='"'
    )
    manifest_df = manifest.build_source_manifest(
        feeds_df, args.first_year, args.last_year, args.base_url, args.main_folder
    )
    fetch_files(manifest_df, args.connections).write.mode("append").parquet(args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the files that have not been loaded yet to the landing table."""
    warehouse = _get_warehouse(spark, args)
    ingest.load_downloads(warehouse, _read_downloads(spark, args), args.aliases)
    ingest.report_loads(warehouse)


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the league table by a CSV file."""
    ingest.seed_leagues(_get_warehouse(spark, args), args.leagues)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staging view and all tables from the landing table."""
    build.build_all(_get_warehouse(spark, args))


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared data checks on what was last built."""
    return _exit_status(build.check_published(_get_warehouse(spark, args)), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load, seed, build and check in one go."""
    leagues_df = read_leagues_csv(spark, args.leagues) if args.leagues else None
    report_df = build.run_files_to_marts(
        _get_warehouse(spark, args),
        _read_downloads(spark, args),
        leagues_df,
        args.aliases,
    )
    return _exit_status(report_df, args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the analytics tables up to date with the loads since the last refresh, without a full rebuild."""
    refresh.refresh_from_landing(_get_warehouse(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result_df = available_queries()[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _read_downloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.files:
        return read_download_folder(spark, args.files)
    return spark.read.schema(DOWNLOADS_SCHEMA).parquet(args.downloads)


def _exit_status(report_df: DataFrame, args: argparse.Namespace) -> int:
    return (
        EXIT_CHECKS_FAILED
        if args.strict and not report_df.filter("NOT passed").isEmpty()
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    target_parser.add_argument(
        "--name",
        help="prefix of its catalog databases (default: derived from the folder)",
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder with SEASON/LEAGUE.csv and new/LEAGUE.csv"
    )
    source_group.add_argument(
        "--downloads", help="Parquet table of downloads, as 'fetch' writes it"
    )
    source_parser.add_argument(
        "--aliases",
        action="store_const",
        const=TEAM_AND_SCORE_ALIASES,
        help="also accept Home, Away, HG, AG and Res",
    )

    checks_parser = argparse.ArgumentParser(add_help=False)
    checks_parser.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with status {EXIT_CHECKS_FAILED} if a check fails",
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    fetch_parser = add_command("fetch", _fetch)
    fetch_parser.add_argument(
        "--feeds", required=True, help="CSV with league_code, feed and feed_label"
    )
    fetch_parser.add_argument(
        "--base-url", required=True, help="address below which the files are published"
    )
    fetch_parser.add_argument(
        "--main-folder",
        default=manifest.MAIN_FOLDER,
        help="folder that holds the seasons",
    )
    fetch_parser.add_argument(
        "--first-year",
        type=int,
        default=manifest.FIRST_YEAR,
        help="start of the first season",
    )
    fetch_parser.add_argument(
        "--last-year",
        type=int,
        default=manifest.LAST_YEAR,
        help="start of the last season",
    )
    fetch_parser.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="number of requests at a time",
    )
    fetch_parser.add_argument(
        "--output", required=True, help="Parquet table to append the downloads to"
    )

    leagues_help = "CSV with league_code, league_name, country and tier"
    add_command("load", _load, target_parser, source_parser)
    add_command("seed", _seed, target_parser).add_argument(
        "--leagues", required=True, help=leagues_help
    )
    add_command("build", _build, target_parser)
    add_command("check", _check, target_parser, checks_parser)
    add_command("run", _run, target_parser, source_parser, checks_parser).add_argument(
        "--leagues", help=leagues_help
    )
    add_command("refresh", _refresh, target_parser)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "query",
        choices=sorted(available_queries()),
        metavar="QUERY",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet (default: show its top)",
    )
    return parser
