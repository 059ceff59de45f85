"""Load, clean, test and analyse bike-share trips. The exit status is 1 if a data test fails, and 2 on an error."""

import inspect
import logging
import traceback
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators.period import NoTripsError
from pedalflow.plans import build, catalog, corrections, history, load, run
from pedalflow.plans.models import MONTHLY_LAYOUTS, LAYERS, Models
from pedalflow.plans.refresh import Services
from pedalflow.quality.checks import Report
from pedalflow.queries import (
    audits,
    estimates,
    gold,
    ingest,
    insights,
    network,
    replays,
    staging,
)
from pedalflow.session import build_session
from pedalflow.sources.tables import read_input
from pedalflow.sources.warehouse import Warehouse
from pedalflow.streaming import alerts, arrivals, corrected, departures, feed, settled

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, staging, gold, audits, insights, network, estimates, replays)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "clean-trips": corrected.keep_clean_trips,
    "daily-counts": corrected.keep_daily_counts,
    "feed": feed.publish_enriched_trips,
    "departures": departures.count_departures,
    "settled-hours": settled.publish_settled_hours,
    "alerts": alerts.watch_loads,
}
# How often a running stream polls for files that Spark skips as hidden.
RELAY_INTERVAL_SECONDS = 60

# argparse options for query-specific parameters, keyed by type annotation.
_PARAMETER_OPTIONS = {
    int: {"type": int},
    date: {"type": date.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    str | None: {},
}


def _get_csv_folders(args: Namespace) -> load.CsvFolders:
    return load.CsvFolders(args.trips, args.weather, args.holidays)


def _get_retry_policy(args: Namespace) -> run.Retries:
    return run.Retries(args.retries, args.retry_delay)


def _get_response_source(args: Namespace) -> str | Services:
    return args.responses or Services(*args.services)


def _create_models(warehouse: Warehouse, args: Namespace) -> Models:
    return Models(warehouse.spark, args.raw or warehouse.root, warehouse)


def _finalize_report(warehouse: Warehouse, report: Report) -> int:
    history.record_run(warehouse, report.results)
    print(
        *(f"FAILED {check}" for check in report.failed),
        f"{len(report.failed)} tests failed",
        sep="\n",
    )
    return 0 if report.passed else 1


def _run(warehouse: Warehouse, args: Namespace) -> int:
    """Load new trip files, refresh weather and holidays, build every model, and test."""
    report = run.run_all(
        warehouse,
        args.trips,
        _get_response_source(args),
        _get_retry_policy(args),
        args.incremental,
    )
    run.run_summary(warehouse, report).show(truncate=False)
    return _finalize_report(warehouse, report)


def _rebuild(warehouse: Warehouse, args: Namespace) -> int:
    """Reload all raw tables from CSV folders, build every model, and test."""
    report = run.rebuild_from_files(
        warehouse, _get_csv_folders(args), _get_retry_policy(args)
    )
    run.run_summary(warehouse, report).show(truncate=False)
    return _finalize_report(warehouse, report)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append the trip files that have not been loaded yet."""
    print(
        "{} files, {} rows, {} lines rejected".format(
            *load.load_new_trips(warehouse, args.trips)
        )
    )


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the three raw tables from CSV folders."""
    load.reload_raw(warehouse, _get_csv_folders(args)).show()


def _quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Quarantine the CSV lines rejected during loading."""
    load.quarantine_rejects(warehouse, _get_csv_folders(args)).groupBy(
        "folder", "reason"
    ).count().show(truncate=False)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh raw weather and holidays for the date range of the loaded trips."""
    run.refresh_conditions(
        warehouse,
        _get_response_source(args),
        run.stored_period(warehouse),
        _get_retry_policy(args),
    )


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Build the selected layers (all by default)."""
    build.build_models(_create_models(warehouse, args), args.layers)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Register the stored marts in a catalog schema."""
    catalog.publish_marts(warehouse, args.schema)


def _test(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data tests and add their results to the history."""
    return _finalize_report(
        warehouse,
        build.check_models(
            build.prepare_models_for_tests(_create_models(warehouse, args))
        ),
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill one month of the date-based marts."""
    corrections.backfill_month(_create_models(warehouse, args), args.month)


def _restate(warehouse: Warehouse, args: Namespace) -> None:
    """Apply revised weather readings to the clean weather table and the date-based marts."""
    responses = read_input(
        warehouse.spark, args.responses or warehouse.root, "weather_responses"
    )
    mart = corrections.restate_weather(
        Models.of(warehouse), corrections.weather_revisions(responses, args.since)
    )
    print(f"{mart.where('restated').count()} rows of the daily mart restated")


def _withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back the rows loaded from faulty files, and correct the clean trips and marts."""
    raw_trips = warehouse.trip_loads.read()
    corrections.withdraw_loads(
        warehouse, raw_trips.where(raw_trips.source_file.isin(args.files))
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table as trip files land in a folder."""
    relay_log = warehouse.log(f"hidden_files_of_{args.job}")
    if args.trips:
        trips = arrivals.trip_file_stream(args.trips, relay_log)
    else:
        trips = arrivals.raw_trip_stream(warehouse.spark, args.raw_trips)
    job = STREAMS[args.job](trips, warehouse, interval=args.interval)
    while not job.awaitTermination(RELAY_INTERVAL_SECONDS):
        if args.trips:
            arrivals.relay_hidden_files(args.trips, relay_log)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a warehouse or a folder of input tables."""
    query = QUERIES[args.query]
    result = query(
        spark,
        args.folder,
        **{
            param.name: getattr(args, param.name)
            for param in _get_query_parameters(query)
        },
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _trip_option(parser: ArgumentParser) -> None:
    parser.add_argument("--trips", required=True, help="folder of trip CSV files")


def _csv_options(parser: ArgumentParser) -> None:
    _trip_option(parser)
    parser.add_argument("--weather", required=True, help="folder of weather CSV files")
    parser.add_argument("--holidays", required=True, help="folder of holiday CSV files")


def _retry_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retries",
        type=int,
        default=run.Retries.times,
        help="further attempts at a failed step",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=run.Retries.delay_seconds,
        help="seconds between them",
    )


def _response_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", help="folder that holds weather_responses and holiday_responses"
    )
    source.add_argument(
        "--services",
        nargs=2,
        metavar=("WEATHER_URL", "HOLIDAY_URL"),
        help="URL templates to call",
    )


def _incremental_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="clean only the new trips and merge them in",
    )


def _raw_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw", help="folder of raw tables, if they are not the warehouse's own"
    )


def _layer_option(parser: ArgumentParser) -> None:
    parser.add_argument("--layers", nargs="+", choices=LAYERS, default=list(LAYERS))


def _month_option(parser: ArgumentParser) -> None:
    def month(text: str) -> date:
        return date.fromisoformat(f"{text}-01")

    parser.add_argument("--month", type=month, required=True, help="as yyyy-MM")


def _schema_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema", required=True, help="schema of the catalog, created if absent"
    )


def _files_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files",
        required=True,
        nargs="+",
        help="paths below the trip folder, as they were loaded",
    )


def _restate_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first date of the responses to use",
    )
    parser.add_argument(
        "--responses", help="folder that holds weather_responses, if not the warehouse"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAMS)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--trips", help="folder of trip CSV files")
    source.add_argument(
        "--raw-trips", help="folder of Parquet files with the columns of raw_trips"
    )
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job ends once it has caught up",
    )


_WAREHOUSE_COMMANDS = {
    "run": (_run, _trip_option, _response_options, _incremental_option, _retry_options),
    "rebuild": (_rebuild, _csv_options, _retry_options),
    "load": (_load, _trip_option),
    "reload": (_reload, _csv_options),
    "quarantine": (_quarantine, _csv_options),
    "refresh": (_refresh, _response_options, _retry_options),
    "build": (_build, _raw_option, _layer_option),
    "publish": (_publish, _schema_option),
    "test": (_test, _raw_option),
    "backfill": (_backfill, _month_option, _raw_option),
    "restate": (_restate, _restate_options),
    "withdraw": (_withdraw, _files_option),
    "stream": (_stream, _stream_options),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pedalflow", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, *options) in _WAREHOUSE_COMMANDS.items():
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.add_argument("warehouse", help="folder of the stored tables")
        command.add_argument(
            "--by-month",
            action="store_true",
            help="partition clean trips and dated marts by month",
        )
        command.set_defaults(action=action)
        for add_options in options:
            add_options(command)

    query_parser = commands.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_commands = query_parser.add_subparsers(
        dest="query", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        command = query_commands.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        command.add_argument("folder", help="a warehouse, or a folder of input tables")
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print if the result is not saved",
        )
        for param in _get_query_parameters(query):
            flag = f"--{param.name.replace('_', '-')}"
            command.add_argument(
                flag, default=param.default, **_PARAMETER_OPTIONS[param.annotation]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pedalflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    try:
        if args.command == "query":
            return _query(spark, args) or 0
        return (
            args.action(
                Warehouse(
                    spark, args.warehouse, MONTHLY_LAYOUTS if args.by_month else None
                ),
                args,
            )
            or 0
        )
    except (NoTripsError, AnalysisException, FileNotFoundError) as error:
        parser.exit(2, f"{error}\n")
    except Exception:
        parser.exit(2, traceback.format_exc())
