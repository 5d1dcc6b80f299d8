"""Helpers for declaring CLI commands and their options."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


class CliOption(NamedTuple):
    """The arguments of one ``add_argument`` call."""

    flag: str
    settings: dict[str, Any]


def option(flag: str, help_text: str, **settings: Any) -> CliOption:
    default_suffix = (
        " (default: %(default)s)" if settings.get("default") is not None else ""
    )
    return CliOption(flag, {"help": help_text + default_suffix, **settings})


def topic(flag: str, help_text: str) -> CliOption:
    return option(flag, help_text, metavar="TOPIC", required=True)


def folder(flag: str, help_text: str) -> CliOption:
    return option(flag, help_text, metavar="FOLDER", required=True)


SOURCE_OPTION = topic("--source", "topic to read")
ENRICHED_OPTION = topic("--enriched", "topic that should answer the source")
OUTPUT_OPTION = topic("--output", "topic to write")
TABLE_OPTION = folder("--table", "table that the job keeps")
CHECKPOINT_OPTION = folder(
    "--checkpoint", "progress and state; a restart from it carries on"
)
COMMITS_OPTION = option(
    "--commits", "Parquet table of offset commits", metavar="PATH", required=True
)
GROUP_OPTION = option("--group", "reader group", default="enricher")
RESULT_OPTIONS = (
    option(
        "--save", "write the whole result to this new Parquet folder", metavar="FOLDER"
    ),
    option(
        "--show", "rows to print if it is not saved", type=int, default=20, metavar="N"
    ),
)


def output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    """Save or print the result of a command that accepts ``RESULT_OPTIONS``."""
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


class Command(NamedTuple):
    name: str
    summary: str
    options: Sequence[CliOption]
    execute: CommandHandler


class CommandGroup(list[Command]):
    """A group of commands, each using its handler's docstring as help text."""

    def add_to(self, subparsers: Any) -> None:
        """Register each command with the object returned by ``add_subparsers``."""
        for command in self:
            parser = subparsers.add_parser(command.name, help=command.summary)
            parser.description = command.summary
            for flag, settings in command.options:
                parser.add_argument(flag, **settings)
            parser.set_defaults(execute=command.execute)

    def add(
        self, name: str, *options: CliOption
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(name, handler.__doc__, options, handler))
            return handler

        return register
