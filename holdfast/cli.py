"""Run any job from the command line: `python -m holdfast <job> <data folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.plans import (
    campaigns,
    datasets,
    estimates,
    evaluation,
    exploration,
    features,
    modelling,
    outreach,
    streams,
    texts,
)
from holdfast.runtime import build_session

_JOB_MODULES = (
    datasets,
    features,
    texts,
    campaigns,
    modelling,
    outreach,
    evaluation,
    exploration,
    estimates,
    streams,
)

# Parameters that take Python objects and are not exposed as CLI options.
_PYTHON_ONLY = ("spark", "encoder", "calculation")

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_jobs() -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run one job, then write its result as Parquet or show the first rows."""
    available = available or get_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    job = available[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


def _build_parser(available: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Member-retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _PYTHON_ONLY:
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="a new folder to save the result in, as Parquet"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    is_list = isinstance(default, tuple)
    sample_value = default[0] if is_list else default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_list else None,
        help=None if default is None else f"default: {default}",
    )
