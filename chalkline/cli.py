"""Command-line interface: ``python -m chalkline <job> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chalkline.errors import ChalklineError
from chalkline.jobs import Job, get_all_jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="chalkline", description="Prepare datasets for a statistics class."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job_fn in get_all_jobs().items():
        description = inspect.getdoc(job_fn).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job_fn)
        subparser.add_argument("data_dir", help="the folder that holds the inputs")
        _add_options(subparser, job_fn)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, then save its result as Parquet or print its first rows."""
    options = vars(build_parser().parse_args(argv))
    job_fn = options.pop("function")
    output_path = options.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"chalkline {job_fn.__name__}").getOrCreate()
    try:
        result_df = job_fn(spark, **options)
    except ChalklineError as error:
        print(f"chalkline: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 0


def _add_options(subparser: argparse.ArgumentParser, job_fn: Job) -> None:
    type_hints = typing.get_type_hints(job_fn)
    for parameter in list(inspect.signature(job_fn).parameters.values())[2:]:
        param_type = type_hints[parameter.name]
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is list:
            arg_kwargs = {"nargs": "+"}
        else:
            arg_kwargs = {"type": param_type}
        help_text = (
            None if parameter.default in (None, "") else f"default: {parameter.default}"
        )
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help=help_text, **arg_kwargs
        )
