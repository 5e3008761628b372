"""Command-line interface: `python -m brandweave JOB --data FOLDER [options]`.

A job is any public function in the job packages that takes `spark` first and returns a DataFrame. Its keyword-only
parameters become CLI options, and its docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType

from pyspark.sql import DataFrame

from brandweave import learning, plans, streaming
from brandweave.schemas import INPUT_SCHEMAS
from brandweave.session import build_session
from brandweave.sources.tables import Tables

TEXT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in sorted(dict(functions).items())
        if _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="brandweave", description="Brand resolution jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "data" in parameters:
            command.add_argument(
                "--data",
                metavar="FOLDER",
                help="holds each input table as NAME.parquet",
            )
            command.add_argument(
                "--table",
                metavar="NAME=LOCATION",
                type=_table_location,
                action="append",
                default=[],
                help="read one input from elsewhere: a Parquet path, table:NAME, csv:PATH, json:PATH or latest:PATH",
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if "data" in options:
        options["data"] = Tables(options["data"], dict(options.pop("table")))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("brandweave").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        function.__module__.startswith(
            (plans.__name__, streaming.__name__, learning.__name__)
        )
        and not function.__name__.startswith("_")
        and next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation is DataFrame
    )


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, typing.Any]:
    """Derive the `add_argument` options for a job parameter from its type annotation and default."""
    param_type = parameter.annotation
    param_type = (
        typing.get_args(param_type)[0]
        if isinstance(param_type, UnionType)
        else param_type
    )
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {
            "default": parameter.default,
            "help": None if parameter.default is None else "default: %(default)s",
        }
    if typing.get_origin(param_type) is Sequence:
        return {**options, "nargs": "+", "type": typing.get_args(param_type)[0]}
    if typing.get_origin(param_type) is Mapping:
        # Read mappings from a file because these settings can include passwords.
        return {
            **options,
            "metavar": "JSON_FILE",
            "type": lambda path: json.loads(Path(path).read_text()),
        }
    return {**options, "type": TEXT_PARSERS.get(param_type, param_type)}


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, location
