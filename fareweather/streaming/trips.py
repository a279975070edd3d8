"""Streaming jobs for trip files. ``files`` comes from ``sources.streams.read_trip_stream``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from fareweather import schemas
from fareweather.frames import (
    HOT_KEY_SAMPLE_FRACTION,
    HOT_KEY_SAMPLE_THRESHOLD,
    collect_distinct_values,
    extend,
    create_local_dataframe,
    materialize,
    aggregate_duplicates,
    named,
    union_all,
)
from fareweather.functions.clock import calendar_date, truncate_to_hour
from fareweather.operators import marts
from fareweather.operators.cleaning import clean_trips, filter_positive, raw_trips
from fareweather.operators.quality import profile_trip_files, aggregate_trip_file_totals
from fareweather.operators.staging import stage_trips, stage_weather
from fareweather.schemas import PICKUP, ZONE
from fareweather.session import run_concurrently
from fareweather.sources import tables
from fareweather.sources.streams import (
    read_batch_trips,
    list_completed_files,
    read_completed_trips,
)
from fareweather.sources.trip_files import read_trip_files
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.sinks import merge_batch_totals, start

logger = logging.getLogger(__name__)


def ingest_new_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each new file's trips to the raw trip table exactly once.

    Only the stream tracks which files have been ingested, so it must be the table's only writer.
    """
    table = tables.RAW_TRIPS
    if warehouse.has_folder(table) and not warehouse.is_stream_sink(table):
        raise ValueError(
            f"{warehouse.name(table)} was loaded in batch; a stream would repeat that"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(
            table, raw_trips(read_batch_trips(warehouse.spark, batch_df)), batch_id
        )

    return start(files, append_batch, warehouse, table, every)


def stream_reissued_months(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Overwrite or add whole month partitions in the raw trip table from each incoming file.

    If a batch contains several versions of a month, the most recently written one is used.
    """
    spark = warehouse.spark

    def read_with_months(path: str) -> tuple[DataFrame, set[str]]:
        df = read_trip_files(spark, [path])
        return df, set(collect_distinct_values(df, "file_month"))

    def overwrite_months(batch_df: DataFrame, _batch_id: int) -> None:
        latest_first = reversed(list_completed_files(spark, batch_df))
        month_dfs = [create_local_dataframe(spark, [], schemas.TRIP_FILE)]
        seen_months = set()
        for df, months in run_concurrently(
            spark, [partial(read_with_months, path) for path in latest_first]
        ):
            month_dfs.append(df.filter(col("file_month").isin(months - seen_months)))
            seen_months |= months
        warehouse.replace_partitions(
            tables.RAW_TRIPS, raw_trips(union_all(month_dfs)), seen_months
        )

    return start(files, overwrite_months, warehouse, tables.RAW_TRIPS, every)


def stream_daily_metrics(
    warehouse: Warehouse, files: DataFrame, weather: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily mart, correcting earlier days for late-arriving trips."""
    staged_weather_df = stage_weather(weather)
    state_table = tables.DAY_STATE

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage_trips(
            filter_positive(read_batch_trips(warehouse.spark, batch_df))
        )
        totals_df = merge_batch_totals(
            warehouse,
            state_table,
            ["pickup_date"],
            marts.aggregate_daily_totals(staged_df),
            batch_id,
        )
        metrics_df = marts.join_weather(
            marts.compute_daily_metrics(totals_df), staged_weather_df
        )
        warehouse.upsert(tables.DAILY_MART, materialize(metrics_df), ["pickup_date"])

    return start(files, upsert_metrics, warehouse, tables.DAILY_MART, every)


def stream_zone_demand(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running trip, passenger and revenue totals per pickup zone and wall-clock hour."""
    agg_exprs = named(
        trips="count(*)", passengers="sum(passenger_count)", revenue="sum(total_amount)"
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        clean_df = clean_trips(read_batch_trips(warehouse.spark, batch_df))
        hourly_df = clean_df.groupBy(
            ZONE, *named(hour_start=truncate_to_hour(PICKUP))
        ).agg(*agg_exprs)
        merge_batch_totals(
            warehouse, tables.ZONE_HOURS, [ZONE, "hour_start"], hourly_df, batch_id
        )

    return start(files, update_totals, warehouse, tables.ZONE_HOURS, every)


def stream_quality_profile(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish an updated data quality profile of every monthly file after each batch."""
    state_table = tables.FILE_STATE
    agg_functions = {
        "earliest_pickup": "min",
        "latest_pickup": "max",
        "min_fare": "min",
        "max_fare": "max",
    }

    def publish_profile(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate_trip_file_totals(
            read_batch_trips(warehouse.spark, batch_df)
        )
        merge_batch_totals(
            warehouse, state_table, ["file_month"], totals_df, batch_id, **agg_functions
        )
        warehouse.replace(
            tables.FILE_QUALITY, profile_trip_files(warehouse.stored_rows(state_table))
        )

    return start(files, publish_profile, warehouse, tables.FILE_QUALITY, every)


def stream_dedupe_trips(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct meter record once, no matter how late its duplicates arrive.

    Records are deduplicated against the target table, since a state store would have to retain
    every trip indefinitely. A replayed batch appends nothing because its rows already exist.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _deduplicate_and_append(
            warehouse, read_batch_trips(warehouse.spark, batch_df).drop("file_month")
        )

    return start(files, append_batch, warehouse, tables.DISTINCT_TRIPS, every)


def stream_daily_corrections(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log a new revision of a day's totals for each incoming file that contains trips for that day.

    Files are processed whole, in month order within a batch. Logged rows are immutable, so a new
    version of an already logged month is skipped with a warning. Each batch writes its own
    partition, so replays are idempotent.
    """
    table = tables.DAILY_CORRECTIONS

    def write_revisions(batch_df: DataFrame, batch_id: int) -> None:
        landed_df = read_completed_trips(warehouse.spark, batch_df)
        history_df = warehouse.stored_rows(table).filter(f"batch_id < {batch_id}")
        reissued_df = (
            landed_df.select("file_month")
            .distinct()
            .join(history_df, "file_month", "semi")
        )
        if logged_months := collect_distinct_values(reissued_df, "file_month"):
            logger.warning(
                "Months %s are already in %s", logged_months, warehouse.name(table)
            )
        trips_df = clean_trips(landed_df.filter(~col("file_month").isin(logged_months)))
        revisions_df = extend(
            _build_next_revisions(trips_df, history_df), batch_id=str(batch_id)
        )
        warehouse.replace_partitions(table, revisions_df)

    return start(files, write_revisions, warehouse, table, every)


def _deduplicate_and_append(warehouse: Warehouse, df: DataFrame) -> None:
    """Deduplicate records and append those not already in the table.

    Duplicates share a pickup time, so only the batch's day partitions are read. Files are sorted by
    pickup time, so filtering on the batch's time range enables data skipping within each day.
    """
    table = tables.DISTINCT_TRIPS
    day_stats = _collect_pickup_day_stats(df)
    pickup_filter = f"{PICKUP} IS NULL"
    if dated_stats := sorted(
        (row for row in day_stats if row.first), key=lambda row: row.number
    ):
        min_ts, max_ts = (
            f"TIMESTAMP_NTZ '{ts}'"
            for ts in (dated_stats[0].first, dated_stats[-1].last)
        )
        pickup_filter += f" OR {PICKUP} >= {min_ts} AND {PICKUP} <= {max_ts}"
    partition_sizes = {row.day: row.rows for row in day_stats}
    existing_df = warehouse.stored_rows(table, partition_sizes).filter(pickup_filter)
    combined_df = extend(df, is_stored="false").unionByName(
        extend(existing_df, is_stored="true")
    )
    row_count = sum(partition_sizes.values()) + existing_df.count()
    # Existing records are distinct, so hot keys can only come from the batch's skewed days.
    skewed_days = [row.day for row in day_stats if row.is_crowded]
    skewed_df = df.filter(expr(table.partitioning.expression).isin(skewed_days))
    # Unlike an anti join, aggregation combines duplicates map-side, before the shuffle.
    keys = list(schemas.METER_RECORD)
    deduped_df = aggregate_duplicates(
        combined_df, keys, row_count, skewed_df, is_stored="bool_or(is_stored)"
    )
    warehouse.append(table, deduped_df.filter("NOT is_stored"), partition_sizes)


def _collect_pickup_day_stats(df: DataFrame) -> list[Row]:
    """Collect each day's row count and min/max pickup time in a single scan.

    ``is_crowded`` flags days where one pickup time repeats often enough to be a hot key. Only a
    small sample is grouped by pickup time, to keep cardinality low; all rows are counted.
    """
    tagged_df = extend(
        df,
        day=tables.DISTINCT_TRIPS.partitioning.expression,
        # Hashing treats a null pickup time like any other value. Unsampled rows share the key 0.
        sampled_time=f"if(rand(0) < {HOT_KEY_SAMPLE_FRACTION}, xxhash64({PICKUP}), 0)",
    )
    time_stats_df = tagged_df.groupBy("day", "sampled_time").agg(
        *named(trips="count(*)", earliest=f"min({PICKUP})", latest=f"max({PICKUP})")
    )
    agg_exprs = named(
        number=f"unix_date({calendar_date('min(earliest)')})",
        rows="sum(trips)",
        first="string(min(earliest))",
        last="string(max(latest))",
        is_crowded=f"bool_or(sampled_time != 0 AND trips >= {HOT_KEY_SAMPLE_THRESHOLD})",
    )
    return time_stats_df.groupBy("day").agg(*agg_exprs).collect()


def _build_next_revisions(trips_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build one revision per pickup date and file, continuing the totals in ``history_df``."""
    increments_df = trips_df.groupBy("pickup_date", "file_month").agg(
        *named(added_trips="count(*)", added_revenue="sum(total_amount)")
    )
    latest_df = history_df.groupBy("pickup_date").agg(
        *named(
            last_revision="max(revision)",
            last_trips="max_by(total_trips, revision)",
            last_revenue="max_by(total_revenue, revision)",
        )
    )
    window_spec = "OVER (PARTITION BY pickup_date ORDER BY file_month)"
    return extend(
        increments_df.join(latest_df, "pickup_date", "left").fillna(0),
        revision=f"last_revision + row_number() {window_spec}",
        total_trips=f"last_trips + sum(added_trips) {window_spec}",
        total_revenue=f"last_revenue + sum(added_revenue) {window_spec}",
    )
