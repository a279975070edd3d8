"""Run the trip and weather jobs on Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareweather.functions.weather import LABEL_SCHEMES
from fareweather.jobs import (
    dictionary,
    landing,
    loading,
    marts,
    publishing,
    refresh,
    weather,
)
from fareweather.operators.cleaning import clean_trips
from fareweather.operators.dashboard import PANELS
from fareweather.operators.staging import label_weather
from fareweather.operators.weather_responses import CITY
from fareweather.plans.catalog import TOPICS, get_all_queries, get_topic_queries
from fareweather.session import build_session, build_local_session
from fareweather.sources import tables
from fareweather.sources.streams import read_response_stream, read_trip_stream
from fareweather.sources.trip_files import (
    ANY_FILE,
    read_month_catalog,
    read_trip_files,
    read_trip_folder,
)
from fareweather.sources.warehouse import Warehouse
from fareweather.sources.weather_files import read_weather_days, read_weather_responses
from fareweather.streaming import trips as trip_streams
from fareweather.streaming import weather as weather_streams
from fareweather.streaming.sinks import await_all

logger = logging.getLogger(__name__)

EXIT_TEST_FAILED = 1
EXIT_BAD_INPUT = 2
MAX_DISPLAY_ROWS = 120

Handler = Callable[[Namespace], int | None]

_TRIP_STREAMS = {
    "raw": trip_streams.ingest_new_files,
    "reissued": trip_streams.stream_reissued_months,
    "distinct": trip_streams.stream_dedupe_trips,
    "quality": trip_streams.stream_quality_profile,
    "zone-hours": trip_streams.stream_zone_demand,
    "corrections": trip_streams.stream_daily_corrections,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--source": {
        "required": True,
        "help": "Parquet table of all trips, with file_month",
    },
    "--catalog": {
        "required": True,
        "help": "Parquet table of the months that can be landed",
    },
    "--landing": {"required": True, "help": "folder of monthly trip files"},
    "--pattern": {
        "default": ANY_FILE,
        "help": "names of the trip files (default: %(default)s)",
    },
    "--responses": {
        "required": True,
        "help": "Parquet file or folder of weather responses",
    },
    "--weather-days": {
        "help": "files of daily readings to load instead of the ingested weather"
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--months": {
        "nargs": "*",
        "metavar": "YYYY-MM",
        "help": "default: every known month",
    },
    "--site": {
        "default": CITY,
        "help": "weather site of the trips (default: %(default)s)",
    },
    "--only-site": {"help": "default: all sites"},
    "--labels": {
        "choices": LABEL_SCHEMES,
        "default": "default",
        "help": "condition names",
    },
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--save-to": {
        "help": "new Parquet folder for all rows; default: print the first rows"
    },
    "--batch-bytes": {
        "type": int,
        "help": "trip files to take per batch (default: all there are)",
    },
    "--export": {"required": True, "help": "exported mart file"},
    "panel": {"choices": PANELS, "help": "the dashboard panel"},
    "table": {"help": "table or view, such as raw.trips"},
    "column": {"help": "column that must not be null"},
    "target": {"choices": _TRIP_STREAMS, "help": "the table to keep current"},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "see list-queries",
    },
    "data_dir": {"help": "folder of the input tables"},
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.handler(args) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        loading.LoadError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return EXIT_BAD_INPUT


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="fareweather", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of the warehouse's namespaces"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _spark(args: Namespace) -> SparkSession:
    return build_local_session(args.cores) if args.cores else build_session()


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(args), args.warehouse, args.prefix)


def _read_source_and_catalog(args: Namespace) -> tuple[DataFrame, DataFrame]:
    spark = _spark(args)
    return read_trip_files(spark, [args.source]), read_month_catalog(
        spark, args.catalog
    )


def _read_landed_trips(args: Namespace) -> DataFrame:
    return read_trip_folder(_spark(args), args.landing, args.pattern)


def _read_ingested_weather(args: Namespace) -> DataFrame:
    if args.weather_days:
        return label_weather(read_weather_days(_spark(args), args.weather_days))
    return weather.read_ingested_weather(_get_warehouse(args), args.site)


def _read_trip_stream(args: Namespace) -> DataFrame:
    return read_trip_stream(_spark(args), args.landing, args.batch_bytes)


def _read_weather_responses(args: Namespace) -> DataFrame:
    return read_weather_responses(_spark(args), args.responses)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(args: Namespace, df: DataFrame) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        _show(df)


@_register_command("land", "--source", "--catalog", "--landing", "--months")
def _land(args: Namespace) -> None:
    """Copy missing monthly trip files to the landing directory."""
    source, catalog = _read_source_and_catalog(args)
    for month in landing.land_trip_files(source, catalog, args.landing, args.months):
        print(*month, sep="\t")


@_register_command(
    "ingest-weather", "--warehouse", "--responses", "--only-site", "--labels"
)
def _ingest_weather(args: Namespace) -> None:
    """Ingest labelled daily weather from the latest valid response per site and start month."""
    responses = _read_weather_responses(args)
    if args.only_site:
        responses = responses.filter(col("site") == args.only_site)
    weather.ingest_weather(_get_warehouse(args), responses, LABEL_SCHEMES[args.labels])


@_register_command("load-trips", "--warehouse", "--landing", "--pattern")
def _load_trips(args: Namespace) -> None:
    """Overwrite the raw trip table."""
    loading.load_raw_trips(_get_warehouse(args), _read_landed_trips(args))


@_register_command("load-weather", "--warehouse", "--weather-days", "--site")
def _load_weather(args: Namespace) -> None:
    """Overwrite the raw weather table."""
    loading.load_raw_weather(_get_warehouse(args), _read_ingested_weather(args))


@_register_command(
    "load", "--warehouse", "--landing", "--pattern", "--weather-days", "--site"
)
def _load(args: Namespace) -> None:
    """Overwrite both raw tables and print the data quality report."""
    _show(
        loading.load_warehouse(
            _get_warehouse(args), _read_landed_trips(args), _read_ingested_weather(args)
        )
    )


@_register_command("check-not-null", "--warehouse", "table", "column")
def _check_not_null(args: Namespace) -> int:
    """Check a column for nulls and exit with code 1 if any are found."""
    warehouse = _get_warehouse(args)
    relation = tables.RELATIONS_BY_NAME.get(args.table)
    name = warehouse.require(relation) if relation else args.table
    result = loading.check_not_null(warehouse.spark, name, args.column).first()
    status = "PASS" if result.passed else "FAIL"
    print(
        f"{status} {name}.{args.column}: {result.failures} nulls in {result.checked_rows} rows"
    )
    return 0 if result.passed else EXIT_TEST_FAILED


@_register_command("build", "--warehouse")
def _build(args: Namespace) -> None:
    """Publish the staging views and rebuild the daily mart."""
    marts.build_daily_mart(_get_warehouse(args))


@_register_command("export", "--warehouse", "--output")
def _export(args: Namespace) -> None:
    """Export the daily mart as a single Parquet file."""
    publishing.export_mart(_get_warehouse(args), args.output)


@_register_command("dashboard", "--warehouse", "--output")
def _dashboard(args: Namespace) -> None:
    """Write the data for every dashboard panel."""
    publishing.refresh_dashboard(_get_warehouse(args), args.output)


@_register_command("panel", "panel", "--warehouse", "--save-to")
def _panel(args: Namespace) -> None:
    """Compute a dashboard panel from the stored mart."""
    _save_or_show(
        args, publishing.serve_panel(_spark(args), args.panel, _get_warehouse(args))
    )


@_register_command("exported-panel", "panel", "--export", "--save-to")
def _exported_panel(args: Namespace) -> None:
    """Compute a dashboard panel from an exported mart, without accessing the warehouse."""
    _save_or_show(args, publishing.serve_panel(_spark(args), args.panel, args.export))


@_register_command("hourly-profile", "--warehouse", "--save-to")
def _hourly_profile(args: Namespace) -> None:
    """Aggregate staged trips and their fares by hour and payment method."""
    _save_or_show(args, publishing.serve_hourly_profile(_get_warehouse(args)))


@_register_command("describe", "--warehouse", "--save-to")
def _describe(args: Namespace) -> None:
    """Generate the data dictionary for the raw, staging and mart layers."""
    _save_or_show(args, dictionary.describe_warehouse(_get_warehouse(args)))


@_register_command(
    "refresh",
    *(
        "--source",
        "--catalog",
        "--responses",
        "--site",
        "--landing",
        "--warehouse",
        "--output",
    ),
)
def _refresh(args: Namespace) -> None:
    """Run all stages from landing through export."""
    source, catalog = _read_source_and_catalog(args)
    refresh.full_refresh(
        _get_warehouse(args),
        source,
        catalog,
        _read_weather_responses(args),
        args.landing,
        args.output,
        args.site,
    )


@_register_command("replace-months", "--warehouse", "--landing", "--pattern")
def _replace_months(args: Namespace) -> None:
    """Load corrected and new monthly files into the raw trip table, overwriting those months."""
    _show(
        loading.replace_months(_get_warehouse(args), _read_landed_trips(args)).orderBy(
            "file_month"
        )
    )


@_register_command("sync-mart", "--warehouse")
def _sync_mart(args: Namespace) -> None:
    """Update mart dates that are out of sync with the raw tables, reading only changed months."""
    marts.update_daily_mart(_get_warehouse(args))


@_register_command("update-mart", "--warehouse", "--landing", "--pattern")
def _update_mart(args: Namespace) -> None:
    """Apply corrected and new monthly files to both the raw trip table and the mart."""
    marts.apply_trip_files(_get_warehouse(args), _read_landed_trips(args))


@_register_command("backfill-weather", "--warehouse", "--responses", "--site")
def _backfill_weather(args: Namespace) -> None:
    """Backfill missing weather in the daily mart."""
    _show(
        marts.backfill_mart_weather(
            _get_warehouse(args), _read_weather_responses(args), args.site
        )
    )


@_register_command("upsert-weather", "--warehouse", "--responses")
def _upsert_weather(args: Namespace) -> None:
    """Upsert responses into the current weather table, keyed by site and day."""
    weather.upsert_weather_days(_get_warehouse(args), _read_weather_responses(args))


@_register_command("weather-history", "--warehouse", "--responses")
def _weather_history(args: Namespace) -> None:
    """Rebuild the version history table for daily weather."""
    weather.write_weather_history(_get_warehouse(args), _read_weather_responses(args))


@_register_command("quarantine-weather", "--warehouse", "--responses")
def _quarantine_weather(args: Namespace) -> None:
    """Rebuild the quarantine table for invalid weather responses."""
    rejected = weather.quarantine_weather_responses(
        _get_warehouse(args), _read_weather_responses(args)
    )
    _show(rejected.groupBy("reason").count())


@_register_command("quarantine-trips", "--warehouse", "--landing", "--pattern")
def _quarantine_trips(args: Namespace) -> None:
    """Rebuild the quarantine table for rejected trips."""
    _show(
        loading.quarantine_trips(_get_warehouse(args), _read_landed_trips(args))
        .groupBy("reason")
        .count()
    )


@_register_command("store-by-date", "--warehouse", "--landing", "--pattern")
def _store_by_date(args: Namespace) -> None:
    """Rebuild the staged trips, partitioned by pickup date."""
    loading.store_trips_by_date(_get_warehouse(args), _read_landed_trips(args))


@_register_command("build-zone-mart", "--warehouse", "--landing", "--pattern")
def _build_zone_mart(args: Namespace) -> None:
    """Rebuild the daily mart at pickup zone grain."""
    warehouse = _get_warehouse(args)
    marts.build_zone_mart(
        warehouse,
        clean_trips(_read_landed_trips(args)),
        warehouse.read(tables.RAW_WEATHER),
    )


@_register_command(
    "stream-trips", "target", "--warehouse", "--landing", "--batch-bytes", "--every"
)
def _stream_trips(args: Namespace) -> None:
    """Incrementally update a table as trip files arrive in the landing directory."""
    await_all(
        _TRIP_STREAMS[args.target](
            _get_warehouse(args), _read_trip_stream(args), args.every
        )
    )


@_register_command(
    "stream-mart", "--warehouse", "--landing", "--batch-bytes", "--every"
)
def _stream_mart(args: Namespace) -> None:
    """Incrementally update the daily mart from incoming trip files and the raw weather table."""
    warehouse = _get_warehouse(args)
    weather_df = warehouse.read(tables.RAW_WEATHER)
    await_all(
        trip_streams.stream_daily_metrics(
            warehouse, _read_trip_stream(args), weather_df, args.every
        )
    )


@_register_command("stream-weather", "--warehouse", "--responses", "--every")
def _stream_weather(args: Namespace) -> None:
    """Ingest weather responses as they arrive in a directory."""
    responses = read_response_stream(_spark(args), args.responses)
    await_all(
        weather_streams.stream_ingest_weather(
            _get_warehouse(args), responses, args.every
        )
    )


@_register_command(
    "stream-join",
    "--warehouse",
    "--landing",
    "--batch-bytes",
    "--responses",
    "--site",
    "--every",
)
def _stream_join(args: Namespace) -> None:
    """Join the trip and weather streams by date, using each day's latest weather."""
    responses = read_response_stream(_spark(args), args.responses)
    await_all(
        weather_streams.stream_trip_weather_join(
            _get_warehouse(args),
            _read_trip_stream(args),
            responses,
            args.site,
            args.every,
        )
    )


@_register_command("query", "query", "data_dir", "--save-to")
def _query(args: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _save_or_show(args, get_all_queries()[args.query](_spark(args), args.data_dir))


@_register_command("list-queries")
def _list_queries(_args: Namespace) -> None:
    """List the predefined queries."""
    lines = []
    for topic in TOPICS:
        queries = get_topic_queries(topic).items()
        lines += [
            topic,
            *(f"  {name:<30}{inspect.getdoc(query)}" for name, query in queries),
        ]
    print("\n".join(lines))
