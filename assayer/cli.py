"""The command line: ``python -m assayer <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assayer.errors import InputError, NotFoundError
from assayer.functions.delimited import DELIMITERS
from assayer.operators import large_files, timeseries, validation
from assayer.operators.features import Holdout
from assayer.operators.requests import DEFAULT_MODE, MODES
from assayer.plans import (
    algorithms,
    auto_analysis,
    full_analysis,
    intake,
    pdf_folder,
    request_queue,
    runs,
    statistics,
)
from assayer.session import build_session
from assayer.sources import uploads
from assayer.storage import exports, files
from assayer.storage.results import ResultStore
from assayer.storage.tables import Table

Report = dict[str, Any]


def _build_settings(args: argparse.Namespace) -> algorithms.Settings:
    return algorithms.Settings(
        label=args.label,
        features=tuple(args.features),
        holdout=Holdout(key=tuple(args.key)),
        clusters=args.clusters,
        time=args.time,
        value=args.value,
        frequency=args.frequency,
        basket=args.basket,
        min_support=args.min_support,
    )


def _count_by_column(frame: DataFrame, column: str) -> Report:
    return dict(sorted(frame.groupBy(column).count().collect(), key=str))


def _stats(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Profile every column of a dataset."""
    return statistics.run_statistics(spark, args.path, args.report).report()


def _ml(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a list of algorithms on a dataset."""
    outcomes = algorithms.run_batch(
        spark, args.path, args.algorithms, args.report, _build_settings(args)
    )
    return algorithms.build_batch_report(outcomes)


def _auto(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Analyse a dataset with no configuration."""
    return auto_analysis.run_auto_analysis(spark, args.path, args.report, args.pad)


def _full(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Profile a dataset and run a list of algorithms on it, in one report."""
    settings = _build_settings(args)
    return full_analysis.run_full_analysis(
        spark, args.path, args.algorithms, args.report, settings
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Analyse a dataset and store the results under a run id."""
    store = ResultStore(spark, args.store)
    names = algorithms.parse_algorithms(args.algorithms)
    runs.analyze_dataset(
        spark, args.run_id, args.path, store, args.mode, names, _build_settings(args)
    )
    return {"run_id": args.run_id, "store": args.store}


def _validate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Check whether the files in a folder can be read, and store the findings as a table."""
    findings = Table(spark, args.output)
    findings.replace(
        validation.validate(uploads.read_uploads(spark, args.folder), ["filename"])
    )
    return {"valid": _count_by_column(findings.read(), "valid")}


def _audit(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Count the good and bad records of large CSV and JSON Lines files, and store the findings."""
    findings = Table(spark, args.output)
    delimiter = DELIMITERS[args.delimiter]
    findings.replace(
        large_files.validate_folder(spark, args.folder, delimiter, args.max_bytes)
    )
    return _count_by_column(findings.read(), "outcome")


def _pdf(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Load the lines of a folder of PDF documents into a table."""
    lines = Table(spark, args.output)
    return _count_by_column(
        pdf_folder.load_pdf_folder(spark, args.folder, lines), "status"
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Store the acceptable files of a folder, and record why the others were rejected."""
    store = intake.UploadStore(spark, args.output)
    store.take_in(uploads.read_uploads(spark, args.folder))
    return _count_by_column(store.outcomes(), "outcome")


def _queue(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Serve all requests that have no result yet."""
    store = ResultStore(spark, args.store)
    read = spark.read.parquet
    request_queue.process_queue(read(args.requests), read(args.uploads), store)
    return _count_by_column(store.overview(), "status")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Show one job's stored figures."""
    figures = (
        ResultStore(spark, args.store).fetch(args.job_id, args.mode).drop("job_id")
    )
    return {
        "job_id": args.job_id,
        "figures": [row.asDict() for row in figures.collect()],
    }


def _export(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Export every job's stored results."""
    exports.Export(spark, args.output, args.format).write(
        ResultStore(spark, args.store).read()
    )
    return {"export": args.output, "format": args.format}


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    default = algorithms.Settings()
    group = command.add_argument_group("algorithm settings")
    group.add_argument("--label", default=default.label, help="the column to predict")
    group.add_argument("--features", nargs="+", default=default.features)
    group.add_argument(
        "--key", nargs="+", default=(), help="columns that identify a row"
    )
    group.add_argument("--clusters", type=int, default=default.clusters)
    group.add_argument("--time", default=default.time, help="the time column")
    group.add_argument(
        "--value", default=default.value, help="the column to aggregate over time"
    )
    group.add_argument(
        "--frequency", choices=timeseries.FREQUENCIES, default=default.frequency
    )
    group.add_argument(
        "--basket", default=default.basket, help="a column of comma-separated items"
    )
    group.add_argument("--min-support", type=float, default=default.min_support)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(prog="assayer")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(handler, *positional: str) -> argparse.ArgumentParser:
        summary = handler.__doc__
        command = commands.add_parser(
            handler.__name__[1:], help=summary, description=summary
        )
        for name in positional:
            command.add_argument(name)
        command.set_defaults(handler=handler, report=None)
        return command

    batch = add(_ml, "path", "algorithms")
    full = add(_full, "path", "algorithms")
    auto = add(_auto, "path")
    auto.add_argument(
        "--pad", action="store_true", help="add constants for columns that lack"
    )
    for command in (add(_stats, "path"), batch, full, auto):
        command.add_argument("--report", help="also write the report to this new file")
    run = add(_run, "run_id", "path", "store")
    run.add_argument("--algorithms", default="", help="a comma-separated list")
    for command in (batch, full, run):
        _add_settings_arguments(command)
    for command in (run, add(_fetch, "store", "job_id")):
        command.add_argument("--mode", choices=MODES, default=DEFAULT_MODE)
    add(_validate, "folder", "output")
    audit = add(_audit, "folder", "output")
    audit.add_argument("--delimiter", choices=DELIMITERS, default="comma")
    audit.add_argument("--max-bytes", type=int, default=validation.Policy.max_bytes)
    add(_pdf, "folder", "output")
    add(_intake, "folder", "output")
    add(_queue, "requests", "uploads", "store")
    export = add(_export, "store", "output")
    export.add_argument("--format", choices=exports.FORMATS, default="json")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON and return the exit code."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        print(files.serialize_report(args.handler(spark, args)))
    except (InputError, NotFoundError) as error:
        print(f"assayer: {error}", file=sys.stderr)
        return 1
    return 0
