"""Command-line interface for ``python -m assaymill``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from assaymill import plans, streaming
from assaymill.plans.analysis import tools
from assaymill.plans.batch.job import InputPaths
from assaymill.plans.batch.queue import EXIT_REJECTED, attempt_batch
from assaymill.session import build_session
from assaymill.sources.datasets import dataset_writer
from assaymill.sources.filesystem import exists

log = logging.getLogger("assaymill")

EXIT_BAD_INPUT = 2
# Root directory for job output tables when ``--output`` is not set. Each run gets a new subdirectory.
_DEFAULT_OUTPUTS = "assaymill-output"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, tables, ...) -> DataFrame`` functions in ``plans`` and ``streaming``, by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
        if function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        return _run(spark, args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", str(error).strip().partition("\n")[0])
        return EXIT_BAD_INPUT


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.command == "batch":
        paths = InputPaths(args.cohorts, args.registrations, args.results)
        return attempt_batch(spark, paths, args.output).exit_status
    rejection_reasons: list[str] = []
    if args.save:
        if exists(spark, args.save):
            raise ValueError(f"{args.save} already exists.")
        write = dataset_writer(args.save)
        write(_execute_query(spark, args, rejection_reasons.append), args.save)
    else:
        _execute_query(spark, args, rejection_reasons.append).show(
            args.rows, truncate=60
        )
    for reason in rejection_reasons:
        log.error("Refused: %s", reason)
    return EXIT_REJECTED if rejection_reasons else 0


def _execute_query(
    spark: SparkSession, args: argparse.Namespace, on_refusal: Callable[[str], None]
) -> DataFrame:
    match args.command:
        case "search":
            return tools.search_dataset(
                spark,
                args.dataset,
                {predicate: predicate for predicate in args.predicates},
            )
        case "sql":
            return tools.query_dataset(spark, args.dataset, args.question)
        case "histogram":
            return tools.dataset_histograms(
                spark, args.dataset, args.columns or None, args.bins
            )
        case "counts":
            return tools.dataset_value_counts(spark, args.dataset, args.columns or None)
        case "boxplot":
            return tools.dataset_boxplots(spark, args.dataset, args.columns, args.by)
        case "check":
            return tools.validate_csv_files(spark, args.dataset)
        case "monitor":
            return tools.monitor_dataset(spark, args.dataset, args.marks_are_missing)
    query = discover_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"There is no query {args.name}. The command 'list' shows all."
        )
    parameters = inspect.signature(query).parameters
    options = {"on_refusal": on_refusal} if "on_refusal" in parameters else {}
    if "output" in parameters:
        options["output"] = (
            args.output
            or f"{_DEFAULT_OUTPUTS}/{args.name}-{datetime.now():%Y%m%d-%H%M%S-%f}"
        )
        log.info("%s keeps its tables in %s", args.name, options["output"])
    elif args.output:
        raise ValueError(
            f"{args.name} keeps no tables of its own. Use --save to store its result."
        )
    return query(spark, args.tables, **options)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaymill", description="Curate and analyse lab study data on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_query_command(
        name: str, help_text: str, positional_arg: str = "dataset"
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(positional_arg)
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole answer to a new .csv or .parquet path",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show if it is not saved",
        )
        return command

    batch = subparsers.add_parser(
        "batch", help="join, clean, validate and publish three CSV inputs"
    )
    for option in ("--cohorts", "--registrations", "--results", "--output"):
        batch.add_argument(option, required=True, metavar="PATH")
    add_query_command("search", "find all rows that match SQL predicates").add_argument(
        "predicates", nargs="+"
    )
    add_query_command(
        "sql", "answer a SQL query over the table 'dataset'"
    ).add_argument("question")
    histogram = add_query_command(
        "histogram",
        "bin numbers and times and count other values, by default of all columns",
    )
    histogram.add_argument("columns", nargs="*")
    histogram.add_argument("--bins", type=int, default=10)
    add_query_command(
        "counts", "count rows per value, by default of all text columns"
    ).add_argument("columns", nargs="*")
    boxplot = add_query_command(
        "boxplot", "quartiles, whiskers and outliers of numeric columns"
    )
    boxplot.add_argument("columns", nargs="+")
    boxplot.add_argument("--by", nargs="+", default=[])
    monitor = add_query_command(
        "monitor", "report missing values, duplicate rows and anomalies"
    )
    monitor.add_argument(
        "--marks-are-missing",
        action="store_true",
        help="read text such as NA in Parquet as null",
    )
    add_query_command(
        "check",
        "find the malformed files in a folder of CSV files, and measure the others",
    )
    subparsers.add_parser("list", help="list the queries over the lab's tables")
    query = add_query_command(
        "run", "run a query over the lab's tables", positional_arg="name"
    )
    query.add_argument("--tables", required=True, metavar="FOLDER")
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job keeps its tables; a stream resumes from there",
    )
    return parser
