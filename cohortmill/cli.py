"""Command-line interface: ``python -m cohortmill JOB SOURCE OUTPUT [options]``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Mapping, Sequence

from cohortmill.plans.catalog import (
    BATCH_JOBS,
    DATABASE_JOBS,
    JOBS,
    STREAMING_JOBS,
    TEXT_JOBS,
    Job,
)
from cohortmill.runtime import build_session
from cohortmill.sources.delimited import DIALECT_SETTINGS
from cohortmill.sources.workspace import Workspace

_SOURCE_HELP = {
    **dict.fromkeys(BATCH_JOBS, "the folder of a release"),
    **dict.fromkeys(STREAMING_JOBS, "the folder of arriving files"),
    **dict.fromkeys(DATABASE_JOBS, "a JDBC URL"),
    **dict.fromkeys(TEXT_JOBS, "a text file or a folder of them"),
}
_DIALECT_OPTIONS = ("separator", "escape", "null_marker")


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="cohortmill", description="Cohort extraction and analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "source", help=_SOURCE_HELP.get(name, "the folder of the tables")
        )
        subparser.add_argument(
            "output", help="the folder for the result, step tables and reports"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                option_type = type(parameter.default)
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=(
                        option_type.fromisoformat
                        if option_type is datetime.date
                        else option_type
                    ),
                    default=parameter.default,
                    help="default: %(default)s",
                )
        for option in _DIALECT_OPTIONS if name in BATCH_JOBS else ():
            subparser.add_argument(
                f"--text-{option.replace('_', '-')}",
                help="of tables stored as text; default: detected",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, save its result as ``<job>_result`` in the output directory, and print the row count and path."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)

    dialect = {
        DIALECT_SETTINGS + option: options.pop(f"text_{option}", None)
        for option in _DIALECT_OPTIONS
    }
    spark = build_session(
        settings={key: value for key, value in dialect.items() if value is not None}
    )
    job = jobs[name]
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    workspace = Workspace(spark, output)
    result_df = workspace.save(f"{name}_result", job(spark, source, **options))
    print(f"{result_df.count()} rows in {workspace.path(f'{name}_result')}")
