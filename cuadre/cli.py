"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cuadre import files, schemas
from cuadre.functions.dates import ISO_TIME_FORMAT
from cuadre.models.silver import reloaded_documents, build_silver_documents
from cuadre.models.staging import to_bronze
from cuadre.plans import backfill, close, ingest, load, maintenance, merge
from cuadre.plans.reporting import REPORTS, publish_report
from cuadre.plans.warehouse import (
    Warehouse,
    audit_failures,
    build_warehouse,
    check_warehouse,
)
from cuadre.quality import deliveries
from cuadre.quality.declared import WAREHOUSE_CHECKS, parse_checks
from cuadre.reports.history import compute_reload_impact
from cuadre.scratch import checkpoint
from cuadre.session import build_session
from cuadre.sources import lookups
from cuadre.sources.bronze import ensure_bronze_table, read_bronze, get_version_order
from cuadre.sources.catalog import replace_folder
from cuadre.sources.landing import read_landing
from cuadre.sources.workbooks import read_workbooks
from cuadre.streaming import loads, monitors, summaries
from cuadre.streaming.feed import Feed, await_streams

# The salt comes from the environment, because arguments show in process lists and shell history.
SALT_ENV_VAR = "CUADRE_SALT"

_EXIT_CHECKS_FAILED = 1
_STREAMS = (
    "ingest",
    "bronze",
    "silver",
    "balance",
    "customers",
    "traffic",
    "alerts",
    "answers",
)


def _get_salt() -> str:
    if not os.environ.get(SALT_ENV_VAR):
        raise SystemExit(f"Set {SALT_ENV_VAR} to the secret that pseudonymizes persons")
    return os.environ[SALT_ENV_VAR]


def _show(rows: DataFrame) -> None:
    rows.show(100, truncate=False)


def _init_lookups(target: Warehouse, args: Namespace) -> None:
    """Write the built-in lookups as CSV files to edit."""
    for name, lookup in lookups.default_lookups(target.spark).by_name().items():
        lookups.export_lookup(lookup, args.folder, name)


def _init_bronze(target: Warehouse, args: Namespace) -> None:
    """Create the bronze table bucketed by document id, before its first load."""
    ensure_bronze_table(target.spark, target.bronze_table, args.buckets)


def _validate(target: Warehouse, args: Namespace) -> int:
    """List the workbooks that an ingest would reject; exits with 1 if there are any."""
    decoded = read_workbooks(
        target.spark, args.drop_folder, in_progress=args.in_progress
    )
    verdicts = deliveries.validate_workbooks(decoded)
    rejected = checkpoint(verdicts.filter(verdicts.status != deliveries.ACCEPTED))
    _show(rejected)
    return 0 if rejected.isEmpty() else _EXIT_CHECKS_FAILED


def _profile(target: Warehouse, args: Namespace) -> None:
    """Save a quality report on workbooks or decoded rows, and their largest outliers beside it."""
    job = ingest.profile_exports if args.decoded else ingest.profile_drop_folder
    outliers = f"{args.report.rstrip('/')}_outliers"
    _show(
        job(target.spark, args.source, args.report, outliers).orderBy("metric", "item")
    )


def _profile_files(target: Warehouse, args: Namespace) -> None:
    """Save a quality report for each workbook on its own, with its largest outliers."""
    reports = ingest.publish_quality_reports(
        target.spark, args.drop_folder, args.reports
    )
    _show(
        reports.filter("metric IN ('rows', 'unreadable')").select(
            "archivo", "metric", "n"
        )
    )


def _ingest(target: Warehouse, args: Namespace) -> None:
    """Land a folder of workbooks by issue month, and list the rejected ones."""
    folders = (args.drop_folder, args.landing, args.rejected)
    _show(ingest.ingest_workbooks(target.spark, *folders, in_progress=args.in_progress))


def _land(target: Warehouse, args: Namespace) -> None:
    """Land decoded export rows by issue month, and account for every file."""
    rows = target.spark.read.schema(schemas.EXPORT_ROWS).parquet(args.exports)
    _show(ingest.land_export_rows(rows, args.landing, args.quarantine))


def _load(target: Warehouse, args: Namespace) -> None:
    """Load the whole landing folder into bronze, and reconcile the two."""
    load.load_bronze(
        target.spark, args.landing, target.bronze_table, _get_salt(), args.inherited
    )


def _build(target: Warehouse, args: Namespace) -> None:
    """Publish the silver views and rebuild the gold tables."""
    _show(build_warehouse(target, args.lookups))


def _check(target: Warehouse, args: Namespace) -> int:
    """Run the data checks and store the failing rows; exits with 1 if any check fails."""
    checks = list(WAREHOUSE_CHECKS)
    if args.more_checks:
        files.require_exists(target.spark, args.more_checks, "list of checks")
        checks += parse_checks(files.read_text(target.spark, args.more_checks))
    outcome = check_warehouse(target, checks)
    audit_failures(target, checks)
    _show(outcome.results.filter("NOT passed"))
    return 0 if outcome.passed else _EXIT_CHECKS_FAILED


def _run(target: Warehouse, args: Namespace) -> None:
    """Go from workbooks to the monthly balance; the same run folder resumes a stopped run."""
    folders = (args.drop_folder, args.landing, args.run_folder)
    balance = close.run_workbook_pipeline(
        target, *folders, _get_salt(), args.lookups, args.in_progress
    )
    _show(balance.orderBy("periodo"))


def _close(target: Warehouse, args: Namespace) -> None:
    """Reload the months of a landing folder, rebuild gold and show how each month moved."""
    rows = read_landing(target.spark, args.landing)
    _show(
        close.refresh_warehouse(target, rows, args.run_folder, _get_salt()).orderBy(
            "periodo"
        )
    )


def _preview(target: Warehouse, args: Namespace) -> None:
    """Save the documents that loading a landing folder would add, change or erase."""
    bronze = read_bronze(target.spark, target.bronze_table)
    incoming = to_bronze(read_landing(target.spark, args.landing), _get_salt())
    order = get_version_order(target.spark, target.bronze_table)
    before = build_silver_documents(bronze, order)
    after = reloaded_documents(bronze, incoming, order)
    impact = compute_reload_impact(before, after)
    _show(replace_folder(impact, args.report).groupBy("change").count())


def _merge(target: Warehouse, args: Namespace) -> None:
    """Upsert a landing folder into a folder of current documents, erasing nothing."""
    incoming = build_silver_documents(
        to_bronze(read_landing(target.spark, args.landing), _get_salt())
    )
    actions = merge.merge_documents(
        merge.open_document_store(target.spark, args.documents), incoming
    )
    _show(actions.groupBy("merge_action").count())


def _apply_rules(target: Warehouse, args: Namespace) -> None:
    """Classify all history by an edited rule file, and show each month's effect."""
    _show(
        backfill.apply_rule_changes(target, args.rule_file, args.run_folder).orderBy(
            "periodo"
        )
    )


def _time_formats(target: Warehouse, args: Namespace) -> None:
    """Have silver read reception times by these formats, and count what that recovers."""
    recovered = backfill.recover_reception_times(target, args.formats)
    _show(recovered.groupBy("outcome", "format_no").count())


def _compact(target: Warehouse, args: Namespace) -> None:
    """Merge the small files of the bronze table."""
    months = maintenance.compact_bronze(
        target.spark, target.bronze_table, args.file_bytes
    )
    _show(months.orderBy("periodo"))


def _mask(target: Warehouse, args: Namespace) -> None:
    """Pseudonymize persons who still stand in clear text in bronze; build again afterwards."""
    maintenance.mask_leaked_persons(target.spark, target.bronze_table, _get_salt())


def _report(target: Warehouse, args: Namespace) -> None:
    """Run a report, audit or learning job on the warehouse, and store its result in gold."""
    _show(publish_report(target, args.name, os.environ.get(SALT_ENV_VAR, "")))


def _stream(target: Warehouse, args: Namespace) -> None:
    """Keep an output folder up to date from files that arrive in a watched folder."""
    spark = target.spark
    output = args.output.rstrip("/")
    settings = {"buckets": args.buckets, "in_progress": args.in_progress}
    feed = Feed(
        spark,
        args.watched,
        args.checkpoint,
        args.files_per_batch,
        args.poll,
        **settings,
    )
    rules = lookups.load_lookups(spark, args.lookups).rules
    start = {
        "ingest": lambda: [
            loads.stream_ingest_workbooks(feed, output, f"{output}_ledger")
        ],
        "bronze": lambda: [
            loads.stream_bronze_load(feed, output, f"{output}_ledger", _get_salt())
        ],
        "silver": lambda: [loads.stream_silver_documents(feed, output)],
        "balance": lambda: [summaries.stream_monthly_balance(feed, rules, output)],
        "customers": lambda: [summaries.stream_customer_status(feed, rules, output)],
        "traffic": lambda: monitors.stream_reception_windows(
            feed, output, f"{output}_quarantine"
        ),
        "alerts": lambda: [
            monitors.stream_outlier_alerts(
                feed, read_bronze(spark, target.bronze_table), output
            )
        ],
        "answers": lambda: [monitors.stream_invoice_acknowledgements(feed, output)],
    }
    await_streams(*start[args.name]())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cuadre", description="Electronic-invoice analytics on Spark."
    )
    parser.add_argument("--bronze-table", default=Warehouse.bronze_table)
    parser.add_argument("--silver-layer", default=Warehouse.silver_layer)
    parser.add_argument("--gold-layer", default=Warehouse.gold_layer)
    parser.add_argument(
        "--lookups", help="folder of lookup CSV files; default: the built-in ones"
    )
    parser.add_argument(
        "--in-progress", help="regular expression for workbooks still uploading"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *paths: str) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    command(_init_lookups, "folder")
    command(_init_bronze).add_argument("buckets", type=int)
    command(_validate, "drop_folder")
    command(_profile, "source", "report").add_argument(
        "--decoded",
        action="store_true",
        help="the source is a Parquet table of export rows",
    )
    command(_profile_files, "drop_folder", "reports")
    command(_ingest, "drop_folder", "landing", "rejected")
    command(_land, "exports", "landing", "quarantine")
    command(_load, "landing").add_argument(
        "--inherited",
        action="store_true",
        help="the folder's months differ in numeric types",
    )
    command(_build)
    command(_check).add_argument("--more-checks", help="JSON file with further checks")
    command(_run, "drop_folder", "landing", "run_folder")
    command(_close, "landing", "run_folder")
    command(_preview, "landing", "report")
    command(_merge, "landing", "documents")
    command(_apply_rules, "rule_file", "run_folder")
    command(_time_formats).add_argument("formats", nargs="*", default=[ISO_TIME_FORMAT])
    command(_compact).add_argument(
        "--file-bytes", type=int, default=maintenance.TARGET_FILE_BYTES
    )
    command(_mask)
    command(_report).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    for path in ("watched", "checkpoint", "output"):
        stream.add_argument(path)
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--buckets", type=int, default=Feed.buckets, help="parts of kept tables"
    )
    stream.add_argument(
        "--poll", help="keep running and look this often, such as '1 minute'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    target = Warehouse(spark, args.bronze_table, args.silver_layer, args.gold_layer)
    return args.job(target, args) or 0
