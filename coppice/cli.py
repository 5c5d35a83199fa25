"""Run a job or report by name, like ``python -m coppice build-profiles DATA_DIR``.

Every public function of ``(spark, data_dir)`` in the job modules is a command. Its other parameters
are the command's options, with one option per field for a settings object.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType

from pyspark.sql import DataFrame

from coppice.plans import (
    assignment,
    audits,
    builds,
    case_data,
    challengers,
    corrections,
    evidence,
    feeds,
    follow_up,
    monitoring,
    published,
    releasing,
    saved_trees,
    trees,
    tuning,
)
from coppice.session import PROFILE_STORE, configured, get_session
from coppice.settings import SettingsError
from coppice.sources.schemas import SchemaError
from coppice.streaming import arrivals, outcomes

Job = Callable[..., DataFrame]

_MODULES = (
    builds,
    releasing,
    case_data,
    feeds,
    corrections,
    assignment,
    arrivals,
    outcomes,
    trees,
    saved_trees,
    published,
    monitoring,
    follow_up,
    evidence,
    tuning,
    audits,
    challengers,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one command. On invalid settings or input tables, print an error and exit with status 2."""
    parser = _build_parser(jobs or discover_jobs())
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    job = args["job"]
    try:
        options = {
            option.name: _resolve_option_value(option, args)
            for option in _get_job_options(job)
        }
        spark = get_session()
        store_table = args["store_table"]
        with configured(spark, {PROFILE_STORE: store_table} if store_table else {}):
            result_df = job(spark, args["data_dir"], **options)
    except (SettingsError, SchemaError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args["result_dir"]:
        result_df.write.parquet(args["result_dir"])
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coppice", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--result-dir", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--store-table", help="the catalog table of profile sets"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the parameters after ``spark`` and ``data_dir``, except the common ``store_table``."""
    options = list(inspect.signature(job).parameters.values())[2:]
    return [option for option in options if option.name != "store_table"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_get_arg_converter(type_hint),
        nargs="*" if typing.get_origin(type_hint) in (tuple, Sequence) else None,
        default=default,
        help="default: %(default)s",
    )


def _get_arg_converter(type_hint: type) -> Callable[[str], object]:
    """Return the converter for one CLI token, given a scalar, optional or sequence type hint."""
    item_type = next(
        (arg for arg in typing.get_args(type_hint) if arg is not NoneType), type_hint
    )
    return date.fromisoformat if item_type is date else item_type


def _resolve_option_value(
    option: inspect.Parameter, args: Mapping[str, object]
) -> object:
    if not dataclasses.is_dataclass(option.default):
        return args[option.name]
    fields = {
        field.name: args[field.name] for field in dataclasses.fields(option.default)
    }
    return dataclasses.replace(option.default, **fields)
