"""Command-line interface: `python -m tillhouse <job> <locations> [options]`."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType

from tillhouse.jobs import JOB_GROUPS, Job
from tillhouse.session import build_session

JobGroups = Mapping[str, Sequence[Job]]

_ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, Mapping: json.loads}


def _index_jobs_by_name(groups: JobGroups) -> dict[str, Job]:
    return {job.__name__: job for group in groups.values() for job in group}


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default.

    Callable parameters are skipped and can only be set from Python.
    """
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    origin_type = typing.get_origin(param_type)
    if origin_type is Callable:
        return
    if param_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif origin_type is Sequence:
        (item_type,) = typing.get_args(param_type)
        options = {"type": _ARGUMENT_PARSERS.get(item_type, item_type), "nargs": "*"}
    else:
        options = {"type": _ARGUMENT_PARSERS.get(origin_type or param_type, param_type)}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def build_parser(groups: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    overview = "\n\n".join(
        f"{title}:\n"
        + "\n".join(f"  {job.__name__:<30} {_get_job_summary(job)}" for job in jobs)
        for title, jobs in groups.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tillhouse", epilog=overview, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _index_jobs_by_name(groups).items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=raw_formatter
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, groups: JobGroups = JOB_GROUPS) -> None:
    """Run a job and show the first rows of its result, or write the full result to Parquet."""
    options = vars(build_parser(groups).parse_args(argv))
    job = _index_jobs_by_name(groups)[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
