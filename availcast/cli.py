"""Command-line interface for running built-in queries and jobs by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from availcast.jobs import (
    billing,
    cell_forecast,
    charts,
    deal_history,
    forecast,
    full_run,
    ingest,
    merges,
    prepare,
    report,
    sql_reports,
)
from availcast.plans import (
    audiences,
    deals,
    forecasts,
    learned,
    performance,
    planning,
    pricing,
    traffic,
)
from availcast.policy import Assumptions, Campaign, Smoothing
from availcast.session import build_session
from availcast.sources.datasets import Dataset, csv_scan
from availcast.sources.inputs import PROPOSAL
from availcast.sources.retention import obsolete_folders
from availcast.streaming import bookings as booking_streams
from availcast.streaming import pacing
from availcast.streaming import traffic as traffic_streams
from availcast.streaming.runner import Pace

_JOBS = (
    full_run,
    prepare,
    forecast,
    cell_forecast,
    charts,
    report,
    sql_reports,
    billing,
)
_MERGE_JOBS = (ingest, merges, deal_history)
_STREAMS = (traffic_streams, booking_streams, pacing)
_QUERIES = (
    traffic,
    performance,
    audiences,
    pricing,
    planning,
    forecasts,
    deals,
    learned,
)
_MODULES = (*_JOBS, *_MERGE_JOBS, *_STREAMS, *_QUERIES)

Commands = dict[str, Callable[..., DataFrame]]


def discover_commands(modules: Sequence[ModuleType] = _MODULES) -> Commands:
    """Find the public functions with the signature ``(spark, input_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one command and print the first rows of its result."""
    commands = discover_commands(modules)
    args = vars(_build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.get("master"))
    if args["command"] == "obsolete_folders":
        for folder in obsolete_folders(spark, args["output"].rstrip("/")):
            print(folder)
    else:
        _run_command(spark, commands[args["command"]], args)


def _run_command(
    spark: SparkSession, command: Callable[..., DataFrame], args: dict
) -> None:
    params = inspect.signature(command).parameters
    if "campaign" in args:
        args["campaign"] = Campaign(*args["campaign"])
    if "proposals" in args:
        args["proposals"] = csv_scan(spark, args["proposals"], PROPOSAL)
    options = args | {
        "output_dir": args.get("output"),
        "assumptions": _build_assumptions(args),
        "pace": Pace(**_extract_field_overrides(Pace, args)),
        "script_path": args.get("script"),
    }
    result = command(
        spark, args["input"], **{k: v for k, v in options.items() if k in params}
    )
    if "output" in args and "output_dir" not in params:
        dataset = Dataset(f"queries/{args['command']}", result.schema, args["format"])
        result = dataset.store(result, args["output"])
    result.show(args["rows"], truncate=40)


def _build_parser(commands: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="availcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        docstring = inspect.getdoc(command)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(
            subparser.add_argument, list(inspect.signature(command).parameters)
        )
    obsolete_parser = subparsers.add_parser(
        "obsolete_folders", help="List the output that was superseded."
    )
    obsolete_parser.add_argument(
        "--output", required=True, help="folder that jobs have written below"
    )
    obsolete_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _add_options(add: Callable[..., object], params: Sequence[str]) -> None:
    add("--input", required=True, help="folder of the input tables")
    add("--output", required="output_dir" in params, help="folder to write below")
    add("--master", help="Spark master, unless spark-submit sets it")
    add("--rows", type=int, default=20, help="rows to print")
    if "output_dir" not in params:
        add("--format", choices=["parquet", "csv"], default="parquet")
    if "assumptions" in params:
        add(
            "--max-ctr",
            type=_fraction,
            help="click-through fraction above which a row is invalid",
        )
        add(
            "--max-velocity",
            type=float,
            help="impressions per hour above which a row is invalid",
        )
        add(
            "--smoothing",
            type=float,
            nargs=3,
            metavar=Smoothing._fields,
            help="skip estimation",
        )
        add("--horizon-weeks", type=int, help="weeks to forecast")
        add(
            "--uplift",
            type=float,
            nargs="*",
            help="traffic factor for each forecast week",
        )
        add(
            "--buffer", type=_fraction, help="fraction of supply that is never promised"
        )
        add(
            "--floor-quantile",
            type=float,
            help="quantile of weekly prices that sets the floor",
        )
    if "assumptions" in params or "campaign" in params:
        add(
            "--campaign",
            type=date.fromisoformat,
            nargs=2,
            metavar=("FIRST_DAY", "LAST_DAY"),
        )
    if "proposals" in params:
        add(
            "--proposals", help=f"CSV file with the columns {', '.join(PROPOSAL.names)}"
        )
    if "compact" in params:
        add(
            "--compact",
            action="store_true",
            help="fold all changes into the stored table",
        )
    if "as_of" in params:
        add(
            "--as-of",
            type=_instant,
            help="show the book at this ISO time, in UTC by default",
        )
    if "pace" in params:
        add("--files-per-batch", type=int)
        add("--interval", help='keep running, with a batch every e.g. "1 minute"')
    if "stage" in params:
        add("--stage", choices=list(full_run.STAGES), help="run only this stage")
    if "script_path" in params:
        add("--script", help="SQL script to run in place of the standard reports")


def _fraction(text: str) -> Decimal:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return Decimal(text)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _extract_field_overrides(config_cls: type, args: dict) -> dict:
    return {
        field.name: args[field.name]
        for field in fields(config_cls)
        if field.name in args
    }


def _build_assumptions(args: dict) -> Assumptions:
    overrides = _extract_field_overrides(Assumptions, args)
    if "smoothing" in overrides:
        overrides["smoothing"] = Smoothing(*overrides["smoothing"])
    if "uplift" in overrides:
        overrides["uplift"] = tuple(overrides["uplift"])
    return Assumptions(**overrides)
