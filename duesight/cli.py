"""Command-line interface. Each report or job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from duesight.catalog import Command, discover_commands
from duesight.session import build_session
from duesight.sources.csv_files import write_csv
from duesight.sources.storage import publish

# Argument parsers by type annotation. Parameters of other types can only be set from Python.
PARSERS = {
    str: str,
    str | None: str,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_cli_parameters(command: Command) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(command).parameters.values()
        if param.annotation in PARSERS
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per catalog entry."""
    parser = argparse.ArgumentParser(
        prog="duesight", description="Debt-collection analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in discover_commands().items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for param in _get_cli_parameters(command):
            parse = PARSERS[param.annotation]
            default = param.default
            if default is param.empty:
                subparser.add_argument(param.name, type=parse)
            else:
                option = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    option, type=parse, default=default, help="default: %(default)s"
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the whole result in this folder"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format for --save",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print; default: 40",
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN",
            help="print order; default: all columns",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, optionally save its result, and print the first rows."""
    args = build_parser().parse_args(argv)
    command = args.command
    result = command(
        build_session(),
        **{
            param.name: getattr(args, param.name)
            for param in _get_cli_parameters(command)
        },
    )
    if args.save and args.format == "csv":
        result = write_csv(result, f"{args.save}/{command.__name__}.csv")
    elif args.save:
        result = publish(result, args.save, command.__name__)
    result.orderBy(*(args.order_by or result.columns)).show(args.show, truncate=False)
