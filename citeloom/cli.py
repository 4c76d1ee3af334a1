"""Command-line interface: ``citeloom JOB --data-dir ... [--out-dir ...]``, with one option per job parameter."""

import argparse
import inspect
import logging
import pkgutil
import shlex
import typing
from collections.abc import Callable, Sequence
from numbers import Number
from types import NoneType, UnionType

from citeloom.jobs import JOBS
from citeloom.session import session_builder


def _argparse_options(annotation) -> dict:
    """Map a type annotation to ``add_argument`` options. Callables are passed as ``module:function``."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (UnionType, typing.Union):
        return _argparse_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "*"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )


def _describe_default(default) -> str | None:
    values = default if isinstance(default, tuple) else (default,)
    if values and all(isinstance(value, (str, Number)) for value in values):
        return f"default: {shlex.join(map(str, values))}"
    return None


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=_describe_default(parameter.default),
            **_argparse_options(parameter.annotation),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Load, link and analyse scholarly graphs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="NEW_FOLDER",
            help="also write the returned rows there as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print; default: 20",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting; wins over all others",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, result_dir, show_rows, spark_conf = (
        options.pop(key) for key in ("job", "result", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citeloom").setLevel(logging.INFO)

    spark = (
        session_builder(f"citeloom {job_name}")
        .config(map=dict(spark_conf or ()))
        .getOrCreate()
    )
    result_df = JOBS[job_name](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    if show_rows:
        result_df.show(show_rows)


if __name__ == "__main__":
    main()
