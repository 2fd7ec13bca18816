"""Command-line interface: list the named queries, run one, or analyze a batch of CSV files."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.calendar import CalendarMode
from curbline.functions.geo import BoundingBox
from curbline.jobs.analysis import DEFAULT_SETTINGS, AnalysisSettings, analyze
from curbline.models.forest import ForestSize
from curbline.operators.cleaning import CleaningRules
from curbline.plans.catalog import discover_queries
from curbline.runtime.session import get_session
from curbline.sinks.outputs import OutputFolder
from curbline.sources.weather_csv import WeatherFields

# Options of ``run`` that are forwarded to the query as keyword arguments of the same name.
_QUERY_OPTIONS = ("layout", "interval", "require_weather")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "run":
        if args.save and not args.output:
            parser.error("--save needs --output")
        query_params = inspect.signature(discover_queries()[args.query]).parameters
        for option in _get_query_options(args).keys() - query_params.keys():
            parser.error(f"{args.query} does not take --{option.replace('_', '-')}")
    result = args.handler(get_session(args.master), args)
    result.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.query]
    options = _get_query_options(args)
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = args.output
    result = query(spark, args.data, **options)
    if args.output and (args.save or "output_dir" not in options):
        return OutputFolder(spark, args.output).table(args.query, result)
    return result


def _get_query_options(args: argparse.Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)}


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = AnalysisSettings(
        rules=CleaningRules(*args.duration, box=BoundingBox(*args.box)),
        weather_fields=WeatherFields(*args.weather_fields),
        require_weather=args.require_weather,
        calendar=CalendarMode(args.calendar),
        regions=args.regions,
        holdout_cutoff=args.first_test_day,
        forest_size=ForestSize(*args.forest),
        seed=args.seed,
    )
    return analyze(spark, args.trips, args.weather, args.output, settings)


def _parse_index_or_name(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def _parse_day_or_date(text: str) -> int | date:
    return int(text) if text.isdigit() else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbline", description="Taxi trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    common.add_argument(
        "--require-weather",
        action="store_true",
        help="fail if a clean trip has no reading",
    )

    run_cmd = subparsers.add_parser(
        "run", parents=[common], help="run a named query on a data folder"
    )
    run_cmd.set_defaults(handler=_run_query)
    run_cmd.add_argument(
        "query", choices=discover_queries(), metavar="QUERY", help="see 'curbline list'"
    )
    run_cmd.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    run_cmd.add_argument(
        "--output", help="folder for the query's outputs, or else for its result"
    )
    run_cmd.add_argument(
        "--save", action="store_true", help="store the result beside the outputs"
    )
    run_cmd.add_argument("--layout", help="zone layout, for queries on given zones")
    run_cmd.add_argument(
        "--interval", help="keep a stream running at this pace, such as '1 minute'"
    )

    analyze_cmd = subparsers.add_parser(
        "analyze", parents=[common], help="analyze CSV files end to end"
    )
    analyze_cmd.set_defaults(handler=_run_analysis)
    analyze_cmd.add_argument(
        "--trips", required=True, help="trip CSV file, folder or pattern"
    )
    analyze_cmd.add_argument(
        "--weather", required=True, help="weather CSV file, folder or pattern"
    )
    analyze_cmd.add_argument(
        "--output", required=True, help="folder for all tables and reports"
    )
    _add_analysis_arguments(analyze_cmd)
    return parser


def _add_analysis_arguments(parser: argparse.ArgumentParser) -> None:
    defaults = DEFAULT_SETTINGS
    rules = DEFAULT_SETTINGS.rules

    def add_tuple_arg(
        option: str, metavars: str, default: tuple, help_text: str, arg_type=int
    ) -> None:
        names = tuple(metavars.split())
        parser.add_argument(
            option,
            type=arg_type,
            nargs=len(names),
            metavar=names,
            default=default,
            help=help_text,
        )

    add_tuple_arg(
        "--duration",
        "MIN MAX",
        (rules.min_duration, rules.max_duration),
        "plausible seconds",
    )
    add_tuple_arg(
        "--box",
        "WEST EAST SOUTH NORTH",
        astuple(rules.box),
        "city limits in degrees",
        float,
    )
    add_tuple_arg(
        "--weather-fields",
        "TIME TEMPERATURE PRESSURE PRECIPITATION",
        defaults.weather_fields,
        "positions in a weather line, from 0, or names in its header",
        _parse_index_or_name,
    )
    add_tuple_arg(
        "--forest", "TREES DEPTH", defaults.forest_size, "size of the random forest"
    )
    parser.add_argument(
        "--regions", type=int, default=defaults.regions, help="clusters to find"
    )
    parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="for k-means and forest"
    )
    parser.add_argument(
        "--calendar",
        choices=[mode.value for mode in CalendarMode],
        default=defaults.calendar.value,
    )
    parser.add_argument(
        "--first-test-day",
        type=_parse_day_or_date,
        default=defaults.holdout_cutoff,
        help="day of the month, or a date, from which trips are held out",
    )
