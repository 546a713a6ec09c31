"""Retail sales reports on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillroll.catalog import JOBS, STREAMS
from tillroll.loading.compaction import compact_sales
from tillroll.loading.corrections import SalesTable
from tillroll.loading.incremental import InputChangedError
from tillroll.plans.object_store import run_bucket_job
from tillroll.plans.report_job import RunOptions, run_job
from tillroll.plans.spec import InvalidSpecError
from tillroll.quality.integrity import SalesLostError
from tillroll.reports.archive import YearlyArchive
from tillroll.reports.delivery import ReportMismatchError
from tillroll.session import build_session
from tillroll.sinks.report_files import UnsupportedFormatError
from tillroll.sources.exports import MalformedRecordError
from tillroll.sources.feeds import FILES_PER_BATCH
from tillroll.sources.layouts import MissingColumnError
from tillroll.sources.warehouse import Warehouse

# Errors the user can fix. These print a one-line message and exit with status 2; others show a traceback.
USER_ERRORS = (
    MalformedRecordError,
    FileExistsError,
    FileNotFoundError,
    InputChangedError,
    InvalidSpecError,
    MissingColumnError,
    ReportMismatchError,
    SalesLostError,
    UnsupportedFormatError,
)
SPARK_USER_ERROR_CONDITIONS = ("PATH_ALREADY_EXISTS", "PATH_NOT_FOUND")

TABLES_HELP = "the folder that holds each input table as NAME.parquet"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        arguments.action(build_session(arguments.master), arguments)
    except (*USER_ERRORS, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in SPARK_USER_ERROR_CONDITIONS
        ):
            raise
        print(f"tillroll: {error}", file=sys.stderr)
        return 2
    return 0


def _handle_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    runner = run_bucket_job if arguments.buckets else run_job
    options = {
        field.name: getattr(arguments, field.name) for field in fields(RunOptions)
    }
    runner(
        spark,
        arguments.spec,
        **{name: value for name, value in options.items() if value is not None},
    )


def _handle_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    if arguments.output is None:
        job(spark, arguments.tables).show()
    elif "output" in inspect.signature(job).parameters:
        job(spark, arguments.tables, arguments.output)
    else:
        job(spark, arguments.tables).write.parquet(arguments.output)


def _handle_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.job](Warehouse(spark, arguments.tables), arguments.folder)
    feed = job.watch(arguments.feed, arguments.files_per_batch)
    if arguments.compact:
        job.compact()
    if arguments.every:
        job.start(feed, processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up(feed)


def _handle_archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    archive = YearlyArchive(spark, arguments.folder)
    star = Warehouse(spark, arguments.tables).star()
    if arguments.rebuild is None:
        archive.create(star)
    else:
        archive.rebuild(star, arguments.rebuild)


def _handle_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sales = SalesTable(spark, arguments.folder)
    if not sales.table.version:
        raise FileNotFoundError(f"there is no sales table in {arguments.folder}")
    for obsolete_dir in compact_sales(sales):
        print(f"no longer needed: {obsolete_dir}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides that"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    report = subparsers.add_parser(
        "report", help="write the report that a JSON specification describes"
    )
    report.add_argument("spec", help="the path of the specification")
    report.add_argument(
        "--buckets",
        action="store_true",
        help="the specification names object-store buckets",
    )
    report.add_argument(
        "--retail-weeks",
        action="store_true",
        help="report on inferred retail weeks 1 to 52",
    )
    report.add_argument(
        "--file-per-key",
        action="store_true",
        help="give every business key a file of its own",
    )
    report.add_argument(
        "--multi-line", action="store_true", help="quoted values may hold line breaks"
    )
    report.add_argument(
        "--max-lost",
        type=float,
        metavar="SHARE",
        help="refuse to leave out more of the sales",
    )
    report.set_defaults(
        action=_handle_report, retail_weeks=None, file_per_key=None, multi_line=None
    )

    subparsers.add_parser("list", help="list the jobs that run on a folder of tables")

    run = subparsers.add_parser("run", help="run one of the listed jobs")
    run.add_argument("job", choices=sorted(JOBS), metavar="job")
    run.add_argument("tables", help=TABLES_HELP)
    run.add_argument(
        "output",
        nargs="?",
        help="where the result goes; without it, the first rows are shown",
    )
    run.set_defaults(action=_handle_run)

    stream = subparsers.add_parser(
        "stream", help="process the files that arrive in a folder"
    )
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("tables", help=TABLES_HELP)
    stream.add_argument("feed", help="the folder to watch")
    stream.add_argument(
        "folder",
        help="where the job keeps its tables and checkpoint; the same folder resumes it",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files, e.g. every '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    stream.add_argument(
        "--compact",
        action="store_true",
        help="first merge the files that earlier batches added",
    )
    stream.set_defaults(action=_handle_stream)

    archive = subparsers.add_parser(
        "archive", help="store the yearly report with one folder per year"
    )
    archive.add_argument("tables", help=TABLES_HELP)
    archive.add_argument("folder", help="where the archive lies")
    archive.add_argument(
        "--rebuild",
        type=int,
        metavar="YEAR",
        help="replace this year of an existing archive",
    )
    archive.set_defaults(action=_handle_archive)

    compact = subparsers.add_parser(
        "compact",
        help="put the merged sales in id order, so that merges touch few files",
    )
    compact.add_argument("folder", help="the output folder of sales_merge_changes")
    compact.set_defaults(action=_handle_compact)
    return parser
