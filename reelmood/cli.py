"""Command-line interface. Exposes each command in :mod:`reelmood.commands` as a subcommand."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmood.commands import COMMANDS
from reelmood.errors import ReelmoodError

OPTION_HELP = {
    "data": "the folder of input tables",
    "location": "the folder under which this job keeps its tables",
    "features": "the location of the feature table",
    "table": "the catalog name of the feature table",
    "split": "the split of the corpus to use",
    "trial_size": "use only this many reviews, those with the lowest ids",
    "registry": "the location of the model registry",
    "run_id": "names this training run; give the same id again to resume it",
    "model": "the name of the registered model",
    "selector": "a stage, or a version number",
    "stage": "Staging or Production",
    "version": "a version number",
    "landing": "the folder in which new Parquet files arrive",
    "feedback": "the folder in which new Parquet files of feedback arrive",
    "interval": "keep running and look for files this often, such as '1 minute'",
    "name": "the name of a ready-made query",
    "output": "a new folder for the result, as Parquet",
    "source": "the files to read",
    "since": "recompute only the days from this one on, as YYYY-MM-DD",
    "corpus": "the location of a corpus table",
    "file_format": "csv or json",
    "columns": "the files' names for id, split, text and label, with commas between",
    "log": "the predictions of a scoring job, to read in place of the endpoint's log",
    "instant": "a date and time, such as 2025-03-01T12:00; UTC unless it says otherwise",
    "by_arrival": "answer with the version that was in Production when a review was received",
    "fresh_models": "train a new model for each fold",
}


def build_parser(
    program: str = "reelmood",
    description: str = "Film review sentiment on Spark.",
    commands: Sequence[Callable] = COMMANDS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter, option_help[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the sentiment commands and return the exit status."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the selected command, show the first rows of its result and return the exit status."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.builder.appName(f"reelmood {command.__name__}").getOrCreate()
    try:
        result = command(spark, **options)
    except ReelmoodError as error:
        print(f"reelmood: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    return 0


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, summary: str
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = {int: int, int | None: int, float: float}.get(parameter.annotation, str)
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=summary)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True, help=summary)
    else:
        help_text = (
            summary
            if parameter.default is None
            else f"{summary} (default: %(default)s)"
        )
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )
