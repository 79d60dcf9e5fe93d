"""Command-line interface. Each command wraps a library function and exposes its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from meterlens.jobs import (
    appliance_validation,
    curation,
    heater_validation,
    household_store,
    household_validation,
    inspection,
    maps,
    prepare_dataset,
    publication,
)
from meterlens.plans import (
    appliances,
    customers,
    heaters,
    households,
    learning,
    quality,
)
from meterlens.session import build_session
from meterlens.streaming import heaters as heater_streams
from meterlens.streaming import households as household_streams
from meterlens.streaming.base import follow_dataset
from meterlens.streaming.ingest import HouseholdIngest, ingest_csv_files

JOB_MODULES = (
    household_store,
    curation,
    prepare_dataset,
    household_validation,
    heater_validation,
    appliance_validation,
    inspection,
    publication,
    maps,
)
ANALYSIS_MODULES = (quality, households, heaters, appliances, customers, learning)
STREAMING_JOBS = {
    "household_ingest": HouseholdIngest,
    "daily_completeness": household_streams.DailyCompleteness,
    "slot_profile": household_streams.SlotProfile,
    "contract_alerts": household_streams.ContractAlerts,
    "fleet_load": heater_streams.FleetLoad,
    "heater_household_match": heater_streams.HeaterHouseholdMatch,
    "heater_cycles": heater_streams.HeaterCycles,
    "timer_gaps": heater_streams.TimerGaps,
}


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected command, and save or display its result."""
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    save_path = arguments.pop("save", None)
    spark = SparkSession.getActiveSession() or build_session()
    result = command(spark, **arguments)
    if save_path:
        result.write.parquet(save_path, compression="snappy")
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print("tables written:", ", ".join(result))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlens", description=__doc__)
    groups = parser.add_subparsers(required=True)

    def add_group(group: str, summary: str):
        return groups.add_parser(group, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )

    add_function_commands(
        add_group("job", "run a batch job from input paths to output paths"),
        JOB_MODULES,
    )
    add_function_commands(
        add_group("analysis", "compute one table from a data set"), ANALYSIS_MODULES
    )

    stream_group = add_group("stream", "keep a stored table current as files arrive")
    for name, job_class in STREAMING_JOBS.items():
        _add_command(
            stream_group, name, partial(follow_dataset, job_class), job_class.__doc__
        )
    _add_command(stream_group, "csv_ingest", ingest_csv_files, ingest_csv_files.__doc__)
    return parser


def add_function_commands(subparsers, modules: Sequence[ModuleType]) -> None:
    """Register the modules' functions as subcommands, with ``--save`` if they return a DataFrame."""
    for name, function in _find_session_functions(modules):
        command = _add_command(subparsers, name, function, function.__doc__)
        if inspect.signature(function).return_annotation is DataFrame:
            command.add_argument(
                "--save", metavar="PATH", help="write the table to a new Parquet folder"
            )


def _find_session_functions(
    modules: Sequence[ModuleType],
) -> list[tuple[str, Callable]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return [
        (name, function)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    ]


def _add_command(
    subparsers, name: str, function: Callable, doc: str
) -> argparse.ArgumentParser:
    summary = doc.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=doc)
    command.set_defaults(command=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    return command


def _get_argument_options(annotation) -> dict:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if isinstance(annotation, UnionType):
        return _get_argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return _get_argument_options(*get_args(annotation)) | {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {int: int, float: float, date: date.fromisoformat}.get(annotation, str)
    }
