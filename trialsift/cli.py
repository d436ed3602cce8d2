"""Command-line interface: process a CSV export or run a built-in job on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialsift import exports
from trialsift.analysis import Analysis, clean
from trialsift.functions.csv_lines import SEPARATORS
from trialsift.functions.dates import DatePolicy
from trialsift.plans.catalog import JOBS
from trialsift.registry import COMPLETED, DIABETES_TERMS, MIN_ROWS, TOP_K
from trialsift.reporting import REPORT_FOLDER_SETTING, log
from trialsift.session import build_session, session_settings
from trialsift.sources.csv_files import CsvExport


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    result, source, dialect, dates, output, analysis = (
        make_parent_parser() for _ in range(6)
    )
    result.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows to print"
    )
    result.add_argument(
        "--save", metavar="PATH", help="new Parquet folder for the whole result"
    )
    result.add_argument(
        "--reports", metavar="PATH", help="folder in which to store the reports"
    )
    result.add_argument(
        "--quiet", action="store_true", help="log only warnings, not reports"
    )
    source.add_argument("path", help="a CSV file, a folder of them or a pattern")
    dialect.add_argument(
        "--multiline", action="store_true", help="allow quoted line breaks"
    )
    dialect.add_argument(
        "--by-name", action="store_true", help="find fields by header name"
    )
    dialect.add_argument(
        "--separator", choices=SEPARATORS, default="comma", help="between fields"
    )
    dates.add_argument(
        "--missing-day",
        choices=["drop", "first"],
        default="drop",
        help="drop dates without a day, or read them as the first of the month",
    )
    dates.add_argument(
        "--lenient", action="store_true", help="also read dates like 'May 9, 2015'"
    )
    output.add_argument("output", help="folder in which to store the tables")
    analysis.add_argument(
        "--min-rows", type=int, default=MIN_ROWS, help="of a frequent study type"
    )
    analysis.add_argument(
        "--top", type=int, default=TOP_K, help="number of conditions to rank"
    )
    analysis.add_argument(
        "--term", action="append", help="text to count by year; may be repeated"
    )
    analysis.add_argument(
        "--status", default=COMPLETED, help="of the trials counted by year"
    )
    analysis.add_argument(
        "--ignore-case", action="store_true", help="in conditions and terms"
    )

    parser = argparse.ArgumentParser(prog="trialsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, help_text, parents in [
        ("inspect", "show each file's first lines and separator", [source]),
        ("reconcile", "count each file's sound and malformed lines", [source]),
        ("validate", "set malformed lines aside", [source, output]),
        ("combine", "load files with differing headers into one table", [source]),
        ("explore", "profile every column", [source, dialect]),
        ("schema", "infer every column's type", [source, dialect]),
        (
            "prepare",
            "store the records with real dates",
            [source, output, dialect, dates],
        ),
        (
            "analyze",
            "answer the four standard questions",
            [source, dialect, dates, analysis],
        ),
    ]:
        commands.add_parser(name, help=help_text, parents=[*parents, result])
    sql = commands.add_parser(
        "sql",
        help="query the export's views",
        parents=[source, dialect, dates, analysis, result],
    )
    sql.add_argument(
        "statement", help="Spark SQL over trials and q1_filtered to q4_filtered"
    )
    sql.add_argument(
        "--header-names", action="store_true", help="name fields as the header does"
    )
    commands.add_parser("jobs", help="list the ready-made jobs")
    run = commands.add_parser("run", help="run a ready-made job", parents=[result])
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("data_dir", help="folder of Parquet tables")
    run.add_argument(
        "--output", help="where a job that stores or resumes keeps its tables"
    )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "run":
        return JOBS[args.job](
            spark, args.data_dir, *([args.output] if args.output else [])
        )
    if args.command == "inspect":
        return exports.inspect(CsvExport(spark, args.path).leading_lines())
    if args.command == "reconcile":
        return exports.reconcile(CsvExport(spark, args.path).lines())
    if args.command == "validate":
        return exports.validate(CsvExport(spark, args.path).lines(), args.output)
    if args.command == "combine":
        return exports.load_by_header(CsvExport(spark, args.path))
    separator = SEPARATORS[args.separator]
    export = CsvExport(spark, args.path, args.multiline, args.by_name, separator)
    if args.command == "explore":
        return exports.explore(export)
    if args.command == "schema":
        return exports.infer_schema(export)
    policy = DatePolicy(args.missing_day, lenient=args.lenient)
    if args.command == "prepare":
        return exports.prepare(export, args.output, policy)
    make_analysis = partial(
        Analysis,
        min_rows=args.min_rows,
        top_k=args.top,
        topic=args.term[0].lower() if args.term else Analysis.topic,
        terms=args.term or DIABETES_TERMS,
        status=args.status,
        ignore_case=args.ignore_case,
    )
    if args.command == "sql":
        make_analysis(clean(export.records(), policy)).register_views(args.header_names)
        return spark.sql(args.statement)
    return exports.analyze(spark, export, policy, make_analysis)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, print the first rows of its result and save its reports."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.output:
        if "output" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} stores no tables; use --save to keep its result")

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    spark = build_session()
    with session_settings(
        spark, {REPORT_FOLDER_SETTING: args.reports} if args.reports else {}
    ):
        result = _run_command(spark, args)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)
