"""Command-line interface; see ``python -m screenforge --help``."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from screenforge.errors import ScreenforgeError
from screenforge.jobs.benchmark import (
    build_from_bundles,
    load_and_write_benchmark,
    write_benchmark,
)
from screenforge.jobs.intake import load_datasets
from screenforge.plans.genes import ANNOTATION_COLUMNS
from screenforge.plans.response import LIST_SCOPES
from screenforge.plans.settings import DEFAULT_SETTINGS, BenchmarkSettings
from screenforge.plans.splits import SPLIT_UNITS, SplitOptions
from screenforge.session import build_session
from screenforge.sources.screens import Screens
from screenforge.storage.work_folder import WorkFolder

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its summary as tab-separated lines, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level.upper())
    if args.command == "build":
        try:
            args.settings = _build_settings(args)
        except ValueError as error:
            parser.error(str(error))
    try:
        summary = args.run(build_session(), args)
    except ScreenforgeError as error:
        log.error("%s", error)
        return 1
    for row in [summary.columns, *summary.collect()]:
        print(*row, sep="\t")
    return 0


def _build_settings(args: argparse.Namespace) -> BenchmarkSettings:
    split_options = SplitOptions(
        args.split_type, args.num_splits, args.seeds, args.ratio, args.scope
    )
    renames = dict(args.output_name)
    return BenchmarkSettings(
        split_options,
        args.metrics,
        args.call_edges,
        args.calls,
        args.header_order,
        renames,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    summary = load_datasets(
        spark, args.input, work_dir=args.work_dir, overwrite=args.overwrite
    )
    return summary.orderBy("dataset", "kind")


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source == "bundles":
        output_options = {
            "settings": args.settings,
            "work_dir": args.work_dir,
            "overwrite": args.overwrite,
        }
        return build_from_bundles(
            spark,
            args.input,
            args.datasets,
            renames=dict(args.rename),
            **output_options,
        )
    work_folder = WorkFolder.at(spark, args.work_dir, args.overwrite)
    write_fn = (
        load_and_write_benchmark if args.source == "downloads" else write_benchmark
    )
    return write_fn(Screens.open(spark, args.input), work_folder, args.settings)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    work_folder = WorkFolder.at(spark, args.work_dir, args.overwrite)
    work_folder.claim(args.job.__name__)
    return work_folder.save(args.job(spark, args.input), args.job.__name__).selectExpr(
        "count(*) AS n_rows"
    )


def _job(name: str) -> Callable:
    module_name, _, function_name = name.rpartition(".")
    try:
        return pkgutil.resolve_name(f"{__package__}.{module_name}:{function_name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="screenforge")
    subparsers = parser.add_subparsers(dest="command", required=True)
    load = subparsers.add_parser("load", help="turn downloaded files into typed tables")
    build = subparsers.add_parser("build", help="write the whole benchmark")
    report = subparsers.add_parser(
        "report", help="store the result of an audit, analysis or model"
    )
    report.add_argument(
        "job", type=_job, help="such as audits.leakage.split_leakage_audit"
    )
    for subparser, handler in ((load, _load), (build, _build), (report, _report)):
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("work_dir", help="the folder to write in")
        subparser.add_argument(
            "--overwrite", action="store_true", help="set earlier output aside"
        )
        subparser.add_argument(
            "--log-level", choices=["warning", "info", "debug"], default="warning"
        )

    build.add_argument(
        "--source", choices=["tables", "downloads", "bundles"], default="tables"
    )
    build.add_argument(
        "--split-type", choices=list(SPLIT_UNITS), default=SplitOptions.split_type
    )
    build.add_argument("--num-splits", type=int, default=SplitOptions.num_splits)
    build.add_argument(
        "--seeds", type=int, nargs="+", help="one per split; 0, 1, ... by default"
    )
    build.add_argument(
        "--ratio",
        type=float,
        nargs=3,
        default=SplitOptions.ratio,
        help="train, test and val",
    )
    build.add_argument(
        "--scope",
        choices=LIST_SCOPES,
        default=SplitOptions.scope,
        help="whose rows a list holds",
    )
    build.add_argument("--metrics", nargs="+", default=DEFAULT_SETTINGS.metrics)
    build.add_argument(
        "--call-edges", type=float, nargs="+", default=DEFAULT_SETTINGS.call_edges
    )
    build.add_argument("--calls", type=int, nargs="+", default=DEFAULT_SETTINGS.calls)
    build.add_argument(
        "--header-order", choices=ANNOTATION_COLUMNS, nargs=len(ANNOTATION_COLUMNS)
    )
    build.add_argument(
        "--output-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "WRITTEN"),
        help="a column",
    )
    bundle_group = build.add_argument_group("with --source bundles")
    bundle_group.add_argument(
        "--datasets", nargs="+", help="the datasets in order of precedence"
    )
    bundle_group.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("THEIRS", "OURS"),
        help="a column",
    )
    return parser
