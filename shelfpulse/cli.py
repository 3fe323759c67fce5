"""Command-line interface: `python -m shelfpulse JOB SOURCE [options]`.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from inspect import Parameter, getdoc, signature
from types import NoneType, UnionType
from typing import get_args, get_origin

from shelfpulse.jobs import get_all_jobs
from shelfpulse.session import build_session

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse",
        description="Ranking, price and review analytics for top lists.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a warehouse, or a folder of <table>.parquet"
        )
        for parameter in list(signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder instead"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: Parameter) -> None:
    if parameter.default is Parameter.empty:
        parser.add_argument(parameter.name)
        return
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs = (
        {"nargs": "+"}
        if get_origin(arg_type) is Sequence
        else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
