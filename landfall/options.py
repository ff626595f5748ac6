"""Command-line options derived from a job function's name, docstring and keyword-only arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterable
from typing import Any


def _defaults(job: Callable) -> dict[str, Any]:
    """Return the defaults of the job's keyword-only arguments, which define its options."""
    return job.__kwdefaults__ or {}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        option_type = float if default is None else type(default)
        parser.add_argument(
            flag, type=option_type, default=default, help="default: %(default)s"
        )


def _option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: getattr(args, field) for field in dataclasses.asdict(default)}
        )
    return getattr(args, name)


def add_jobs(
    parser: argparse.ArgumentParser,
    jobs: Iterable[Callable],
    common_parser: argparse.ArgumentParser,
) -> None:
    """Register each ``run_*`` function as a subcommand with its own options and those of ``common_parser``."""
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for option, default in _defaults(job).items():
            _add_option(subparser, option, default)


def job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job, ``args.job``."""
    return {
        name: _option_value(args, name, default)
        for name, default in _defaults(args.job).items()
    }
