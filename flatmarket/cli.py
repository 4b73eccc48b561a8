"""Command-line interface: ``python -m flatmarket QUERY DATA_DIR [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from flatmarket.queries import QUERIES
from flatmarket.session import build_session


def build_parser(
    queries: Mapping[str, Callable] = QUERIES,
    program: str = "flatmarket",
    description: str = "Apartment price analytics on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per optional query parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="folder of input tables")
        command.add_argument(
            "--save-to",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.default is not parameter.empty:
                option = f"--{parameter.name.replace('_', '-')}"
                option_kwargs = _argument_options(parameter.annotation)
                command.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **option_kwargs,
                )
    return parser


def _argument_options(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flatmarket").setLevel(logging.INFO)

    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
