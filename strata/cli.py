"""CLI that exposes the ``strata.commands`` functions as subcommands, with parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from strata.commands import COMMANDS
from strata.errors import LakeError
from strata.session import build_session
from strata.sources.discovery import discover_tables
from strata.storage.layout import write_parquet

log = logging.getLogger(__name__)

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif get_origin(param_type) is list:
        kwargs = {"nargs": "+"}
    else:
        param_type, *_ = get_args(param_type) or [param_type]
        kwargs = {"type": _TYPE_PARSERS.get(param_type, param_type)}
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in signature.parameters.items():
        if name != "spark":
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_build_option_kwargs(parameter)
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="write the result to this new folder, as Parquet"
        )
    key_value_kwargs = {"type": _pair, "action": "append", "default": []}
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_kwargs
    )
    parser.add_argument(
        "--attach",
        metavar="DATABASE=FOLDER",
        help="first register the tables in a folder, for sessions without a lasting catalog",
        **key_value_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "strata", description="Run a job of the retail lake."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.partition("\n")[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a ``LakeError`` and 2 for invalid arguments."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    spark = build_session(
        f"strata {command.__name__}", settings=dict(options.pop("conf"))
    )
    try:
        for database, folder in options.pop("attach"):
            discover_tables(spark, folder, database)
        result = command(spark, **options)
    except LakeError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    if save_to:
        write_parquet(result, save_to)
    elif result is not None:
        result.show(truncate=False)
    return 0
