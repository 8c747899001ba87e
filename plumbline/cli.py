"""Command-line interface for running a study on CSV files or a single job on a directory of tables."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from plumbline.functions.csv_fields import ISO_DATES
from plumbline.plans.houses.learning_curves import DEFAULT_TITLE
from plumbline.plans.houses.study import HouseStudyConfig
from plumbline.plans.temperatures.rules import HOME_COUNTRY, SEASONAL_DEGREE
from plumbline.plans.temperatures.study import ANALYSES, TemperatureStudyConfig
from plumbline.session import build_session
from plumbline.sources.deliveries import read_lines
from plumbline.sources.reports import Reports


def _parse_rename(text: str) -> tuple[str, str]:
    header, _, column = text.rpartition("=")
    if not (header and column):
        raise argparse.ArgumentTypeError(f"expected HEADER=COLUMN, not {text!r}")
    return header, column


def _resolve_job(name: str) -> Callable:
    try:
        job = pkgutil.resolve_name(f"plumbline.{name}")
    except (ImportError, AttributeError):
        job = None
    if not inspect.isfunction(job) or list(inspect.signature(job).parameters)[:2] != [
        "spark",
        "data_dir",
    ]:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not a job; the README lists them"
        )
    return job


def _run_job(job: Callable, data_dir: str, out_dir: str) -> None:
    spark = build_session()
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    Reports(spark, out_dir).write(
        "result",
        job(spark, data_dir, out_dir) if accepts_out_dir else job(spark, data_dir),
    )


def _build_house_study(options: argparse.Namespace) -> HouseStudyConfig:
    return HouseStudyConfig(
        screening=not options.skip_screening,
        feature_reports=not options.no_feature_reports,
        learning_curve=not options.screening_only,
        title=options.title,
        renames=dict(options.rename),
        extra_features=options.extra_features,
        all_numeric_features=options.all_numeric_features,
    )


def _build_temperature_study(options: argparse.Namespace) -> TemperatureStudyConfig:
    return TemperatureStudyConfig(
        options.analyses,
        options.home,
        options.degree,
        options.home_only,
        dict(options.rename),
        options.date_forms,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("input", help="a CSV file, or a folder of them")
    common_parser.add_argument("output", help="the folder for the reports")
    common_parser.add_argument(
        "--rename",
        nargs="+",
        type=_parse_rename,
        default=[],
        metavar="HEADER=COLUMN",
        help="accept other header names",
    )
    parser = argparse.ArgumentParser(
        prog="plumbline", description="Run a study on CSV files, or a single job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    houses = subparsers.add_parser(
        "houses",
        parents=[common_parser],
        help="feature screening and the price's learning curve",
    )
    screening_group = houses.add_mutually_exclusive_group()
    screening_group.add_argument(
        "--screening-only", action="store_true", help="leave out the learning curve"
    )
    screening_group.add_argument(
        "--skip-screening", action="store_true", help="leave out the feature screening"
    )
    houses.add_argument(
        "--no-feature-reports",
        action="store_true",
        help="do not write each feature's scatter points",
    )
    houses.add_argument(
        "--title", default=DEFAULT_TITLE, help="the name of the learning curve's report"
    )
    houses.add_argument(
        "--extra-features",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="further numeric features",
    )
    houses.add_argument(
        "--all-numeric-features",
        action="store_true",
        help="use all columns that are always numeric",
    )
    houses.set_defaults(study=_build_house_study)

    temperatures = subparsers.add_parser(
        "temperatures", parents=[common_parser], help="seasonal statistics and curves"
    )
    temperatures.add_argument(
        "--analyses",
        nargs="+",
        choices=ANALYSES,
        default=ANALYSES,
        help="all by default",
    )
    temperatures.add_argument("--home", default=HOME_COUNTRY, help="the home country")
    temperatures.add_argument(
        "--degree",
        type=int,
        default=SEASONAL_DEGREE,
        help="of the curve that is scored abroad",
    )
    temperatures.add_argument(
        "--home-only",
        action="store_true",
        help="fit that curve to the home country alone",
    )
    temperatures.add_argument(
        "--date-forms",
        nargs="+",
        default=ISO_DATES,
        metavar="FORM",
        help="such as dd/MM/yyyy",
    )
    temperatures.set_defaults(study=_build_temperature_study)

    job = subparsers.add_parser("job", help="one job on a folder of Parquet tables")
    job.add_argument(
        "job",
        type=_resolve_job,
        help="the job's path in the package, such as plans.houses.trials.trial_losses",
    )
    job.add_argument("input", help="the folder of tables")
    job.add_argument(
        "output", help="the folder for the job's tables and for its result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected study or job."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "job":
        _run_job(options.job, options.input, options.output)
    else:
        try:
            study = options.study(options)
        except ValueError as exc:
            parser.error(str(exc))
        spark = build_session()
        study.run(read_lines(spark, options.input), Reports(spark, options.output))
    print(f"The results are in {options.output}")
