"""Command-line interface. See ``python -m fleetledger --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetledger.catalog import all_jobs, get_job_summary
from fleetledger.cleaning.rules import RULE_NAMES, CleaningRules
from fleetledger.operators.integrity import IntegrityError, require_no_violations
from fleetledger.operators.monthly_sets import MonthlySets
from fleetledger.operators.text_index import MATCH_MODES, TextIndex
from fleetledger.plans.kpis.yardsticks import compare_warehouse_with_sources
from fleetledger.plans.loading.refresh import warehouse_full_refresh
from fleetledger.plans.maintenance.packages import ingest_package_documents
from fleetledger.session import build_session
from fleetledger.sources import (
    MissingSource,
    SchemaMismatch,
    Sources,
    sources_from_config,
)
from fleetledger.storage.copies import StoredCopy, compare_copies
from fleetledger.storage.tables import export_csv
from fleetledger.streaming.runner import Pace
from fleetledger.warehouse import kpis
from fleetledger.warehouse.audit import find_constraint_violations
from fleetledger.warehouse.publishing import NameTaken, PublishedWarehouse
from fleetledger.warehouse.store import Warehouse, WarehouseNotReady

WAREHOUSE_QUERIES = {
    query.__name__: query
    for query in (
        kpis.utilization,
        kpis.reporting,
        kpis.reporting_per_role,
        kpis.daily_usage,
        kpis.usage,
        kpis.availability,
        kpis.reliability,
        kpis.report_rates,
        kpis.maintenance_report_rates,
    )
}

# Maps job and query keyword parameters to their CLI flag and argparse settings.
_OPTIONS = {
    "strict": (
        "--strict",
        {
            "action": "store_true",
            "help": "stop on bad data instead of setting it aside",
        },
    ),
    "rules": (
        "--skip-rules",
        {"nargs": "+", "choices": RULE_NAMES, "help": "cleaning rules to switch off"},
    ),
    "manufacturers": (
        "--manufacturers",
        {"nargs": "+", "help": "manufacturers that the source queries group by"},
    ),
    "levels": ("--levels", {"nargs": "+", "choices": kpis.LEVELS}),
    "periods": ("--periods", {"nargs": "+", "choices": kpis.PERIODS}),
    "pace": (
        "--every",
        {
            "type": Pace,
            "metavar": "INTERVAL",
            "help": "keep a stream running, such as '5 minutes'",
        },
    ),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "first day that a model predicts"},
    ),
    "cutoffs": (
        "--cutoffs",
        {"nargs": "+", "type": date.fromisoformat, "help": "days that divide batches"},
    ),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "day on which deadlines are judged"},
    ),
    "batch_days": (
        "--batch-days",
        {"type": int, "help": "days that an ordered stream takes in at a time"},
    ),
    "searches": (
        "--searches",
        {"nargs": "+", "metavar": "TEXT", "help": "words to search the remarks for"},
    ),
    "modes": (
        "--modes",
        {
            "nargs": "+",
            "choices": MATCH_MODES,
            "help": "how a search's words have to occur",
        },
    ),
    "limit": (
        "--limit",
        {"type": int, "help": "best matches to return per search and mode"},
    ),
    "span": (
        "--span",
        {"type": int, "help": "consecutive words within which words count as near"},
    ),
    "min_reports": (
        "--min-reports",
        {"type": int, "help": "reports in which a phrase has to occur"},
    ),
    "warning_days": (
        "--warning-days",
        {"type": int, "help": "days left at which a repair is due soon"},
    ),
    "database": (
        "--database",
        {"help": "database of the catalog that holds the published tables"},
    ),
}

_DATA_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    IntegrityError,
    MissingSource,
    NameTaken,
    SchemaMismatch,
    WarehouseNotReady,
)


class UsageError(ValueError):
    """Raised when a job or query is given an unsupported option."""


def _sources(location: str) -> Sources:
    return sources_from_config(location) if location.endswith(".toml") else location


def _keywords(function, arguments: argparse.Namespace, *extra_options: str) -> dict:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in (*_OPTIONS, *extra_options)
    }
    kwargs = {
        name: value
        for name, value in options.items()
        if value is not None and value is not False
    }
    if unsupported := sorted(
        kwargs.keys() - inspect.signature(function).parameters.keys()
    ):
        raise UsageError(f"{function.__name__} takes no {' or '.join(unsupported)}")
    if "rules" in kwargs:
        kwargs["rules"] = CleaningRules(**dict.fromkeys(kwargs["rules"], False))
    return kwargs


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.csv:
        export_csv(df, arguments.csv, mode="error")
    elif arguments.parquet:
        df.write.parquet(arguments.parquet)
    else:
        df.show(arguments.show, truncate=False)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _keywords(warehouse_full_refresh, arguments)
    _output_result(
        warehouse_full_refresh(
            spark, _sources(arguments.sources), arguments.warehouse, **options
        ),
        arguments,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = WAREHOUSE_QUERIES[arguments.name]
    warehouse = Warehouse.open(spark, arguments.warehouse, arguments.years)
    _output_result(query(warehouse, **_keywords(query, arguments)), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse.open(spark, arguments.warehouse, arguments.years).register_views()
    _output_result(spark.sql(arguments.statement), arguments)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, arguments.warehouse)
    require_no_violations(
        find_constraint_violations(warehouse.read, warehouse.stored()),
        "the warehouse is damaged",
    )
    print("all keys and references hold")


def _compare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _keywords(
        compare_warehouse_with_sources, arguments, "warehouse", "output"
    )
    _output_result(
        compare_warehouse_with_sources(spark, _sources(arguments.sources), **options),
        arguments,
    )
    spark.read.parquet(f"{arguments.output}/timings").show()


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    PublishedWarehouse(spark, arguments.database).publish(
        Warehouse.open(spark, arguments.warehouse), arguments.output
    )


def _published_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    PublishedWarehouse(spark).attach(arguments.published)
    _output_result(spark.sql(arguments.statement), arguments)


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    index = TextIndex.open(spark, arguments.index)
    matches_df = index.search(**_keywords(index.search, arguments))
    _output_result(matches_df.sort("search_text", "match_mode", "place"), arguments)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    index = TextIndex.open(spark, arguments.index)
    index.compact()
    print(f"searches read only segment {index.segments_in_use[0]}")


def _retention(spark: SparkSession, arguments: argparse.Namespace) -> None:
    monthly_sets = MonthlySets.open(spark, arguments.sketches)
    try:
        monthly_sets = monthly_sets.merged(
            *(MonthlySets.open(spark, path) for path in arguments.merge)
        )
        monthly_sets = (
            monthly_sets
            if arguments.by is None
            else monthly_sets.rolled_up(arguments.by)
        )
        retention_df = monthly_sets.compare(arguments.earlier, arguments.later)
    except ValueError as error:
        raise UsageError(error) from error
    _output_result(retention_df, arguments)


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> None:
    comparison = compare_copies(
        StoredCopy.open(spark, arguments.old), StoredCopy.open(spark, arguments.new)
    )
    _output_result(comparison.differences, arguments)
    comparison.account.show()


def _ingest_packages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(
        ingest_package_documents(spark, arguments.documents, arguments.output),
        arguments,
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    _output_result(
        job(spark, _sources(arguments.sources), **_keywords(job, arguments, "output")),
        arguments,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="Airline fleet analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action,
        summary: str,
        locations: Sequence[str],
        options: Sequence[str] = (),
    ):
        location_help = {
            "sources": "folder of source tables, or a .toml file of their locations",
            "warehouse": "folder of the warehouse",
            "output": "folder for what the command stores",
            "published": "folder to which a warehouse was published",
            "index": "folder of a text index",
            "sketches": "folder of monthly sketches",
            "old": "folder of a stored copy",
            "new": "folder of the copy to compare it with",
            "documents": "folder of JSON documents",
        }
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=location_help[location]
            )
        for option in options:
            subparser.add_argument(
                _OPTIONS[option][0], dest=option, **_OPTIONS[option][1]
            )
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "rebuild the warehouse",
        ["sources", "warehouse"],
        ["strict", "rules"],
    )
    query = add_command(
        "query",
        _query,
        "ask the warehouse for KPIs",
        ["warehouse"],
        ["levels", "periods"],
    )
    query.add_argument("name", choices=WAREHOUSE_QUERIES)
    sql = add_command(
        "sql", _sql, "run Spark SQL on the warehouse's tables", ["warehouse"]
    )
    sql.add_argument("statement")
    add_command(
        "audit", _audit, "check the warehouse's keys and references", ["warehouse"]
    )
    path_args = ["sources", "warehouse", "output"]
    compare = add_command(
        "compare",
        _compare,
        "time the KPIs on warehouse and sources",
        path_args,
        ["manufacturers"],
    )
    run = add_command(
        "run",
        _run,
        "run any job",
        ["sources"],
        [o for o in _OPTIONS if o not in ("levels", "periods")],
    )
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--output", help="folder for what the job stores")
    add_command(
        "publish",
        _publish,
        "publish the warehouse as catalog tables",
        ["warehouse", "output"],
        ["database"],
    )
    published_sql = add_command(
        "published-sql",
        _published_sql,
        "run Spark SQL on the published tables",
        ["published"],
    )
    published_sql.add_argument("statement")
    search = add_command(
        "search",
        _search,
        "search a stored index of remarks",
        ["index"],
        ["modes", "limit", "span"],
    )
    search.add_argument("searches", nargs="+", metavar="TEXT")
    add_command(
        "compact",
        _compact,
        "merge the segments of a stored index of remarks",
        ["index"],
    )
    retention = add_command(
        "retention",
        _retention,
        "compare the reporters of two sets of months",
        ["sketches"],
    )
    for flag in ("--earlier", "--later"):
        retention.add_argument(flag, nargs="+", required=True, metavar="YYYY-MM")
    retention.add_argument(
        "--merge",
        nargs="+",
        default=(),
        metavar="FOLDER",
        help="sketches of further loads",
    )
    retention.add_argument(
        "--by",
        nargs="*",
        metavar="COLUMN",
        help="coarser groups; none for the whole fleet",
    )
    diff = add_command(
        "diff", _diff, "list the rows in which two stored copies differ", ["old", "new"]
    )
    ingest = add_command(
        "ingest-packages",
        _ingest_packages,
        "read work package documents",
        ["documents", "output"],
    )
    add_command("jobs", None, "list the jobs", [])

    for subparser in (query, sql):
        subparser.add_argument(
            "--years",
            nargs="+",
            type=int,
            default=(),
            help="read only these years of the facts",
        )
    for subparser in (
        refresh,
        query,
        sql,
        compare,
        run,
        published_sql,
        search,
        retention,
        diff,
        ingest,
    ):
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="print this many rows (default 50)",
        )
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="write all rows as CSV to a new folder"
        )
        output_group.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="write all rows as Parquet to a new folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for missing or invalid data, or 2 for a usage error."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        print(
            "\n".join(
                f"{name}: {get_job_summary(job)}" for name, job in all_jobs().items()
            )
        )
        return 0
    try:
        arguments.action(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except (*_DATA_ERRORS, UsageError) as error:
        print(f"fleetledger: {error}", file=sys.stderr)
        return 2 if isinstance(error, UsageError) else 1
    return 0
