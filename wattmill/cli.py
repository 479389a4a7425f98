"""The command line: ``python -m wattmill COMMAND``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattmill import models, queries, reports
from wattmill.declarations import feed_from_json
from wattmill.feeds import FEEDS, TEN_YEARS_IN_DAYS, Retention
from wattmill.plans.ingest import IngestResult, ingest, replay, reprocess
from wattmill.plans.registry import register
from wattmill.plans.retention import expire
from wattmill.plans.setup import import_tables, initialize
from wattmill.plans.watch import load_changes
from wattmill.schema import RUN_MODES
from wattmill.session import build_session
from wattmill.sources import exports
from wattmill.sources.landing import read_archived_downloads, read_logged_downloads
from wattmill.sources.selection import Selection
from wattmill.sources.storage import scratch_folder
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.loading import poll

logger = logging.getLogger(__name__)

EXIT_REJECTED_FILES = 3

FEED_QUERIES = {
    "spot": queries.spot,
    "intraday": queries.intraday,
    "reserve": queries.reserve_ratio,
    "intertie": queries.intertie_flow,
    "trunk": queries.trunk_flow,
    "generation": queries.generation_unit,
}

_REPORT_MODULES = [
    import_module(f"{package.__name__}.{module.name}")
    for package in (reports, models)
    for module in pkgutil.iter_modules(package.__path__)
]

# A report is any public function of a session and a location.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattmill").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except ValueError as error:
        parser.error(str(error))


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse's missing tables and standard rows."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.import_from:
        import_tables(warehouse, Tables(spark, args.import_from))
    initialize(warehouse)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive, validate and load landed files."""
    if not (args.warehouse or args.dry_run):
        raise ValueError("give a --warehouse, or ask for a --dry-run")
    known = Tables(spark, args.warehouse).feeds if args.warehouse else FEEDS
    scheduled = Selection.for_mode(
        args.mode,
        sources=args.sources,
        day=args.date,
        first_date=args.start,
        last_date=args.end,
        known=known,
    )
    selection = replace(scheduled, other_sources=args.sources == "all")
    warehouse = None if args.dry_run else initialize(Warehouse(spark, args.warehouse))
    downloads = read_logged_downloads(
        spark, args.landing, selection, args.mode, _read_manifest(spark, args)
    )
    with scratch_folder(spark, "staging") as staging:
        options = {
            "archive": args.archive,
            "strict": args.strict,
            "dry_run": args.dry_run,
            "staging": staging,
        }
        return _summarize(
            ingest(downloads, warehouse, selection, keep_log=True, **options)
        )


def _watch(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Load the files of a landing folder that are new or have been rewritten."""
    warehouse = initialize(Warehouse(spark, args.warehouse))

    def look() -> int:
        with scratch_folder(spark, "staging") as staging:
            options = {
                "manifest": _read_manifest(spark, args),
                "archive": args.archive,
                "strict": args.strict,
            }
            result = load_changes(args.landing, warehouse, staging=staging, **options)
            return _summarize(result) if result else 0

    return (
        poll(warehouse, look, args.every).awaitTermination() if args.every else look()
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a feed to a warehouse, or mend the rules of one."""
    feed = feed_from_json(args.declaration.read_text(encoding="utf-8"))
    register(feed, initialize(Warehouse(spark, args.warehouse)))


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> int:
    """Judge the quarantined files again by the registered feeds, and load those that now pass."""
    with scratch_folder(spark, "staging") as staging:
        return _summarize(reprocess(Warehouse(spark, args.warehouse), staging=staging))


def _replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the facts from a warehouse's archive, as they were known at an instant."""
    original = Tables(spark, args.warehouse)
    rebuilt = initialize(Warehouse(spark, args.into))
    for feed in original.feeds:
        if feed not in FEEDS:
            register(feed, rebuilt)
    with scratch_folder(spark, "staging") as staging:
        return _summarize(
            replay(
                read_archived_downloads(original),
                rebuilt,
                args.as_of,
                has_repeats=False,
                staging=staging,
            )
        )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take expired rows out of the tables, and print the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    expire(
        warehouse,
        args.as_of,
        Retention(args.raw_days, args.snapshots_days, args.facts_days),
    )
    print(*warehouse.retired_folders(timedelta(args.min_age_days)), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the newest rows of a feed."""
    query = FEED_QUERIES[args.feed]
    filters = {
        name: value
        for name in ("area", "asset")
        if (value := getattr(args, name)) is not None
    }
    for name in filters.keys() - inspect.signature(query).parameters.keys():
        logger.warning(
            "the %s feed has no %s, so --%s is ignored", args.feed, name, name
        )
        del filters[name]
    _show_or_export(
        query(
            Tables(spark, args.tables),
            args.start,
            args.end,
            limit=args.limit,
            **filters,
        ),
        args,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a report."""
    report = REPORTS[args.name]
    _show_or_export(
        report(
            spark,
            args.tables,
            **dict(
                _parse_report_parameter(report, setting) for setting in args.settings
            ),
        ),
        args,
    )


def _parse_report_parameter(report: Callable, setting: str) -> tuple[str, object]:
    """Read ``name=value`` as the type of the report's default for that parameter."""
    name, _, text = setting.partition("=")
    parameters = list(inspect.signature(report).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    readers = {
        int: int,
        float: float,
        str: str,
        type(None): str,
        date: date.fromisoformat,
    }
    settable = [name for name, default in defaults.items() if type(default) in readers]
    if name not in settable:
        raise ValueError(
            f"{report.__name__} has no parameter {name!r}; it has {settable}"
        )
    return name, readers[type(defaults[name])](text)


def _read_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.manifest) if args.manifest else None


def _summarize(result: IngestResult) -> int:
    """Count the files by outcome, and name each rejected one that is not in the quarantine."""
    counts = sorted(
        result.files.groupBy("source_name", "outcome", "fault")
        .count()
        .fillna("")
        .collect()
    )
    for source, outcome, fault, n_files in counts:
        print(f"{source:<12} {outcome:<12} {fault:<14} {n_files:>8}")
    left_behind = result.files.filter("outcome IN ('failed', 'reported')").select(
        "fault", "biz_date", "raw_relpath"
    )
    for fault, day, path in left_behind.orderBy("raw_relpath").toLocalIterator():
        print(f"{fault}: {path} ({day or 'no business date'})")
    return EXIT_REJECTED_FILES if any(row.fault for row in counts) else 0


def _show_or_export(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        exports.export(rows, args.output, args.format)
    else:
        rows.show(args.limit, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattmill", description="Load and analyse Japanese electricity data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    init = command(_init)
    init.add_argument("--warehouse", required=True)
    init.add_argument(
        "--import-from", help="a folder of <table>.parquet files to start from"
    )

    load = command(_ingest)
    load.add_argument(
        "--landing",
        required=True,
        help="a source/date/name folder, or a folder with raw_files.parquet",
    )
    load.add_argument("--warehouse")
    load.add_argument("--mode", required=True, choices=RUN_MODES)
    load.add_argument("--sources", default="all", help="feeds, separated by commas")
    load.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the business date, in place of today or yesterday",
    )
    load.add_argument(
        "--from",
        dest="start",
        type=date.fromisoformat,
        help="first business date of a backfill",
    )
    load.add_argument(
        "--to",
        dest="end",
        type=date.fromisoformat,
        help="last business date of a backfill",
    )
    load.add_argument("--dry-run", action="store_true", help="only validate")

    watch = command(_watch)
    for name in ("--landing", "--warehouse"):
        watch.add_argument(name, required=True)
    watch.add_argument(
        "--every", help="such as '1 minute'; by default, load what has arrived and stop"
    )

    for loader in (load, watch):
        loader.add_argument(
            "--manifest",
            help="a Parquet table of fetch details for the paths of a landing folder",
        )
        loader.add_argument(
            "--archive",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="keep the raw bytes",
        )
        loader.add_argument(
            "--strict",
            action="store_true",
            help="end a source's day at its first bad file",
        )

    declare = command(_register)
    declare.add_argument("declaration", type=Path, help="a JSON file")
    declare.add_argument("--warehouse", required=True)

    command(_reprocess).add_argument("--warehouse", required=True)

    rebuild = command(_replay)
    rebuild.add_argument("--warehouse", required=True, help="whose archive is read")
    rebuild.add_argument("--into", required=True, help="the new warehouse")
    rebuild.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="an instant with its zone",
    )

    retain = command(_expire)
    retain.add_argument("--warehouse", required=True)
    retain.add_argument("--as-of", required=True, type=date.fromisoformat)
    for name in ("--raw-days", "--snapshots-days", "--facts-days"):
        retain.add_argument(name, type=int, default=TEN_YEARS_IN_DAYS)
    retain.add_argument(
        "--min-age-days",
        type=int,
        default=7,
        help="do not list folders used more recently",
    )

    query = command(_query)
    query.add_argument("feed", choices=FEED_QUERIES)
    query.add_argument(
        "--from",
        dest="start",
        type=datetime.fromisoformat,
        help="Japanese time, inclusive",
    )
    query.add_argument(
        "--to", dest="end", type=datetime.fromisoformat, help="Japanese time, inclusive"
    )
    query.add_argument("--area")
    query.add_argument("--asset", help="a name or a code")
    query.add_argument("--limit", type=int, default=queries.DEFAULT_LIMIT)

    report = command(_report)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    report.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    report.add_argument(
        "--limit",
        type=int,
        default=queries.DEFAULT_LIMIT,
        help="rows to show; an export has all",
    )

    for reader in (query, report):
        reader.add_argument(
            "--tables",
            required=True,
            help="a warehouse, or a folder of <table>.parquet files",
        )
        reader.add_argument(
            "--output",
            help="a new folder to export to; by default the first rows are shown",
        )
        reader.add_argument("--format", choices=exports.FORMATS, default="json")
    return parser
