"""Expose jobs as CLI subcommands, with options from the function signature and help from the docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from presslens.session import build_session

Job = Callable[..., DataFrame]


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Sequence[Job]
) -> argparse.Action:
    """Add the :func:`run_job` options and one subcommand per job. Return the subparsers action."""
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=10, help="rows of the result to print (default 10)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=summary(job),
            description=job.__doc__.replace("``", ""),
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=parameter.annotation,
                required=required,
                default=parameter.default,
                help=None if required else f"default: {parameter.default}",
            )
    return subparsers


def run_job(job: Job, master: str | None, show: int, **options: object) -> None:
    """Run a job with console logging and print the first ``show`` rows of its result."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("presslens").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if show:
        result.show(show)


def summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
