"""Command-line interface with one subcommand per job and an option for each job parameter."""

import argparse
import inspect
import json
import logging
import types
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import get_args, get_origin

from fleetlens.jobs import JOBS
from fleetlens.session import build_session
from fleetlens.streaming.runner import TriggerConfig, StopCondition


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = get_args(param_type)[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if param_type is TriggerConfig:
        parser.add_argument(
            "--until", choices=get_args(StopCondition), help="when the stream stops"
        )
        parser.add_argument("--files-per-batch", type=int, metavar="N")
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif get_origin(param_type) is Mapping:
        parser.add_argument(flag, type=_load_json_file, metavar="JSON_FILE")
    else:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(flag, type=param_type, default=default, help=help_text)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Run a telemetry job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", required=True, help="the folder of landed tables"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saved"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    if "until" in args:
        args.pacing = TriggerConfig(args.until, args.files_per_batch)
    job = JOBS[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    result_df = job(build_session(), args.source, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show)
