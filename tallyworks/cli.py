"""CLI entry point. Each function in `tallyworks.commands` becomes a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from tallyworks import commands
from tallyworks.errors import InvalidRequestError
from tallyworks.plans.registry import get_public_functions, get_docstring_summary
from tallyworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("show")
    spark = build_session(master=args.pop("master"), settings=dict(args.pop("conf")))
    try:
        result_df = command(spark, **args)
    except InvalidRequestError as exc:
        raise SystemExit(f"tallyworks: {exc}") from exc
    if result_df is not None:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, else this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=get_docstring_summary(command),
            description=command.__doc__,
        )
        _add_arguments(subparser, command)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(
        command, eval_str=True
    ).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        arg_type = int if parameter.annotation in (int, int | None) else str
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
