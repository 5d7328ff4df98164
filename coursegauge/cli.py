"""Command-line interface: ``python -m coursegauge JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import logging
import typing
import warnings
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coursegauge.plans import (
    archive,
    catalogs,
    course_pages,
    drills,
    imports,
    ingestion,
    insights,
    korean,
    languages,
    learners,
    review_text,
    reviews,
    scorecards,
    sentiment,
    service,
    skills,
    star_estimates,
    tags,
    thumbnails,
    vectors,
)
from coursegauge.sources.folders import BuiltInTableWarning, Outputs
from coursegauge.streaming import backfill, jobs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    imports,
    ingestion,
    thumbnails,
    catalogs,
    archive,
    reviews,
    review_text,
    scorecards,
    insights,
    tags,
    learners,
    skills,
    vectors,
    korean,
    languages,
    sentiment,
    star_estimates,
    course_pages,
    service,
    drills,
    jobs,
    backfill,
)


def available_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="coursegauge", description="Run a course analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the job's datasets go",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "source":
                subparser.add_argument(
                    "--input",
                    dest="source",
                    action="append",
                    required=True,
                    metavar="FOLDER",
                    help="a folder of input tables; may be repeated, and the first one that has a table wins",
                )
            elif parameter.name not in ("spark", "output"):
                _add_option(subparser, parameter)
    return parser


@contextmanager
def _capture_warnings() -> Iterator[set[str]]:
    """Log warnings as they are raised in the block and collect the names of any built-in tables used."""
    tables = set()

    def log_warning(warning: Warning, *_: object) -> None:
        logging.getLogger(__name__).warning("%s", warning)
        if isinstance(warning, BuiltInTableWarning):
            tables.add(warning.table)

    with warnings.catch_warnings(action="default", category=BuiltInTableWarning):
        warnings.showwarning = log_warning
        yield tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a single job. If the job has no ``output`` parameter, write its result to ``<job>.parquet``.

    Built-in tables used as fallbacks for missing inputs are listed in ``report.json`` in the output directory.
    """
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursegauge").setLevel(logging.INFO)
    name = options.pop("job")
    job = available_jobs()[name]
    spark = SparkSession.builder.appName(f"coursegauge {name}").getOrCreate()
    writer = Outputs(spark, options["output"])
    with _capture_warnings() as fallback_tables:
        if "output" in inspect.signature(job).parameters:
            job(spark, **options)
        else:
            del options["output"]
            writer.parquet(job(spark, **options), name)
    writer.add_to_report(built_in_tables=sorted(fallback_tables))
