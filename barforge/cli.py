"""The command line: one subcommand per job. The exit status is 1 if an audit or a model test fails."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from barforge.operators.scopes import Scope
from barforge.plans.audits import run_table_audit
from barforge.plans.bulk import bulk_load
from barforge.plans.daily import run_daily
from barforge.plans.files import load_files, get_unpublished_files
from barforge.plans.load import get_finished_runs
from barforge.plans.refresh import Refresh, build_models, run_model_tests
from barforge.plans.replace import publish_scope
from barforge.plans.warehouse import DEFAULT_NAME, Warehouse, open_warehouse
from barforge.quality.audit import QualityError, Verdict
from barforge.registry import discover_queries
from barforge.runtime import build_session, tidy_scratch
from barforge.schemas import PUBLISHED_SCHEMA
from barforge.sources.inputs import read_input
from barforge.sources.jdbc import Database
from barforge.sources.lake import LAKE_FORMATS, export_lake
from barforge.sources.vendor_files import read_downloads
from barforge.streaming.bars import ContinuousGate, RollingBands
from barforge.streaming.deliveries import (
    BreakoutAlerts,
    DeliveryLanding,
    HourlyQuality,
    QuoteBoard,
)
from barforge.streaming.tasks import FailureIncidents, TaskAttempts

MAX_DISPLAY_ROWS = 25
STREAM_JOBS = {
    job.name: job
    for job in (
        ContinuousGate,
        RollingBands,
        DeliveryLanding,
        QuoteBoard,
        HourlyQuality,
        BreakoutAlerts,
        TaskAttempts,
        FailureIncidents,
    )
}


def init(args: argparse.Namespace) -> None:
    """Create the raw and published tables, from those in the input folder if it has them."""
    warehouse = open_warehouse(
        args.spark, args.warehouse, args.input, args.name, args.symbol_buckets
    )
    warehouse.raw.create()
    warehouse.published.create()


def daily(args: argparse.Namespace) -> None:
    """Load, audit and publish all unfinished runs, and rebuild the models."""
    options = {
        name: getattr(args, name)
        for name in ("name", "refresh", "suite", "suite_only", "retry")
    }
    rerun_at = datetime.now(UTC) if args.rerun_failed else None
    warehouse = run_daily(
        args.spark, args.input, args.warehouse, rerun_at=rerun_at, **options
    )
    _show_rows(
        get_finished_runs(warehouse)
        .groupBy("status", "failed_rules")
        .count()
        .orderBy("status", "failed_rules")
    )


def load_downloads(args: argparse.Namespace) -> None:
    """Load, audit and publish each vendor file of a folder, and list those that were held back."""
    warehouse, scope = _open_warehouse(args), None
    if args.start or args.end or args.symbol:
        scope = Scope(args.start or date.min, args.end or date.max, args.symbol)
    load_files(warehouse, read_downloads(args.spark, args.folder), scope)
    _show_rows(
        get_unpublished_files(warehouse).select(
            "symbol", "received_at", "status", "reason"
        )
    )


def load_batches(args: argparse.Namespace) -> None:
    """Load prepared record batches and publish their windows without an audit."""
    batches = read_input(args.spark, args.input, "record_batches")
    report = bulk_load(
        _open_warehouse(args), batches, raw_only=args.raw_only, dry_run=args.dry_run
    )
    _show_rows(
        report.groupBy("status")
        .agg({"batch_id": "count", "inserted_rows": "sum"})
        .orderBy("status")
    )


def audit(args: argparse.Namespace) -> None:
    """Evaluate the stored rules on a whole table and keep the report."""
    _report_validation_result(
        run_table_audit(_open_warehouse(args), args.table, args.run_name)
    )


def publish(args: argparse.Namespace) -> None:
    """Republish a date range from raw without an audit, for some symbols or all."""
    rows = publish_scope(
        _open_warehouse(args), Scope(args.start, args.end, args.symbol)
    )
    print(f"Published {rows} rows.")


def build(args: argparse.Namespace) -> None:
    """Rebuild both views and the snapshot table."""
    for model, name in build_models(_open_warehouse(args), Refresh.FORCED).items():
        print(f"{model}: {name}")


def check_models(args: argparse.Namespace) -> None:
    """Bring the models up to date, run their data tests and keep the report."""
    warehouse = _open_warehouse(args)
    _report_validation_result(
        run_model_tests(warehouse, build_models(warehouse), args.run_name)
    )


def export_files(args: argparse.Namespace) -> None:
    """Copy the raw table into monthly folders of files."""
    export_lake(_open_warehouse(args).raw.read(), args.folder, args.format)


def export_database(args: argparse.Namespace) -> None:
    """Bring the table published_bars of a relational warehouse in line with the published bars."""
    Database(args.spark, args.url).export_bars(
        _open_warehouse(args).published.read(), "published_bars", PUBLISHED_SCHEMA
    )


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in its input table's folder, resuming where it stopped."""
    job = STREAM_JOBS[args.stream](args.spark, args.input, args.warehouse)
    job.start(job.watch(), args.every).awaitTermination()
    _show_rows(job.result())


def superseded(args: argparse.Namespace) -> None:
    """List the folders that no table uses any more, for a retention job to expire."""
    for folder in _open_warehouse(args).superseded_folders():
        print(folder)


def query(args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write all of them to a new folder."""
    result = discover_queries()[args.query](args.spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_rows(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barforge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[argparse.Namespace], None], reads_input: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        if reads_input:
            added.add_argument(
                "--input", required=True, help="folder with the input tables"
            )
        if job is not query:
            added.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            added.add_argument(
                "--name", default=DEFAULT_NAME, help="prefix of the catalog namespaces"
            )
        return added

    command(init, reads_input=True).add_argument(
        "--symbol-buckets",
        type=int,
        help="parts of each month; by default one per gigabyte of history",
    )
    running = command(daily, reads_input=True)
    running.add_argument(
        "--refresh",
        type=Refresh,
        choices=Refresh,
        default=Refresh.FULL,
        help="of the snapshot",
    )
    running.add_argument(
        "--suite", help="a suite in audit_rules that runs must pass as well"
    )
    running.add_argument(
        "--suite-only",
        action="store_true",
        help="the suite replaces the built-in rules on values",
    )
    again = running.add_mutually_exclusive_group()
    again.add_argument(
        "--retry",
        type=int,
        nargs="+",
        default=(),
        metavar="RUN_ID",
        help="failed runs to run again",
    )
    again.add_argument(
        "--rerun-failed",
        action="store_true",
        help="run only the failed runs, after all finished ones",
    )
    dropping = command(load_downloads)
    dropping.add_argument(
        "--folder", required=True, help="holds symbol=<symbol>/<name>.csv or .jsonl"
    )
    dropping.add_argument(
        "--start", type=date.fromisoformat, help="first day to take, as yyyy-MM-dd"
    )
    dropping.add_argument("--end", type=date.fromisoformat, help="last day to take")
    dropping.add_argument(
        "--symbol", action="append", help="may be repeated; all symbols if left out"
    )
    loading = command(load_batches, reads_input=True)
    loading.add_argument("--raw-only", action="store_true", help="publish nothing")
    loading.add_argument(
        "--dry-run", action="store_true", help="only report what would happen"
    )
    auditing = command(audit)
    auditing.add_argument(
        "--table", default="raw_bars", help="raw_bars, or a table in the catalog"
    )
    publishing = command(publish)
    publishing.add_argument(
        "--start",
        required=True,
        type=date.fromisoformat,
        help="first day, as yyyy-MM-dd",
    )
    publishing.add_argument(
        "--end", required=True, type=date.fromisoformat, help="last day, included"
    )
    publishing.add_argument(
        "--symbol", action="append", help="may be repeated; all symbols if left out"
    )
    command(build)
    for reporting in (auditing, command(check_models)):
        reporting.add_argument(
            "--run-name",
            default=f"{datetime.now(UTC):%Y%m%dT%H%M%S}",
            help="name of the report",
        )
    exporting = command(export_files)
    exporting.add_argument("--folder", required=True, help="root of the copies")
    exporting.add_argument("--format", default="parquet", choices=LAKE_FORMATS)
    command(export_database).add_argument("--url", required=True, help="JDBC URL")
    streaming = command(stream, reads_input=True)
    streaming.add_argument("stream", choices=STREAM_JOBS)
    streaming.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    command(superseded)

    queries = discover_queries()
    querying = command(query, reads_input=True)
    querying.add_argument(
        "query", choices=queries, metavar="NAME", help="one of the queries below"
    )
    querying.add_argument("--output", help="new folder for the result as Parquet")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name:27}{inspect.getdoc(function)}" for name, function in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barforge").setLevel(logging.INFO)
    args.spark = build_session()
    try:
        with tidy_scratch(args.spark):
            args.job(args)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    """The existing warehouse. A mistyped folder must not pass for an empty one and, say, empty an export."""
    warehouse = Warehouse(args.spark, args.warehouse, args.name)
    if not warehouse.raw.current().number:
        raise SystemExit(
            f"There is no warehouse in {args.warehouse}; create one with 'init' or 'daily'."
        )
    return warehouse


def _report_validation_result(verdict: Verdict) -> None:
    _show_rows(verdict.report)
    verdict.raise_for_failure()


def _show_rows(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
