"""Jobs that ingest stored weather responses into warehouse tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fareweather.frames import cached, extend, named, temporary_table
from fareweather.functions.literals import LabelRanges
from fareweather.functions.weather import DEFAULT_LABELS
from fareweather.operators.staging import label_weather
from fareweather.operators.weather_history import weather_revision_history
from fareweather.operators.weather_responses import (
    RESPONSE_ORDER,
    current_readings,
    flatten_days,
    filter_invalid_responses,
    latest,
    parse_responses,
    filter_valid_responses,
)
from fareweather.session import run_concurrently
from fareweather.sources import tables
from fareweather.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SITE_MONTH_KEYS = ["site", "file_month"]
_RESPONSE_VERSION_EXPR = f"struct({', '.join(RESPONSE_ORDER)})"


class IngestReport(NamedTuple):
    """Counts of quarantined responses and of daily rows now stored for the ingested months."""

    invalid_responses: int
    saved_rows: int


def ingest_weather(
    warehouse: Warehouse, responses: DataFrame, labels: LabelRanges = DEFAULT_LABELS
) -> IngestReport:
    """Save labelled daily rows from the latest valid response for each site and start month.

    A stored month is overwritten only by the same or a newer response, so run order does not
    matter. Other months are unchanged. Invalid responses go to the quarantine table.
    """
    with cached(_parse_and_drop_valid_bodies(responses)) as parsed_df:
        partitions, invalid_count = _save_parsed(warehouse, parsed_df, labels)
        daily_df = warehouse.stored_rows(tables.WEATHER_MONTHS, partitions).dropna(
            subset="weather_date"
        )
        row_count = daily_df.join(
            filter_valid_responses(parsed_df), _SITE_MONTH_KEYS, "semi"
        ).count()
    logger.info(
        "Saved %d weather rows in %s", row_count, warehouse.name(tables.WEATHER_MONTHS)
    )
    return IngestReport(invalid_count, row_count)


def ingest_weather_batch(
    warehouse: Warehouse, responses: DataFrame, labels: LabelRanges = DEFAULT_LABELS
) -> None:
    """Ingest responses like ``ingest_weather``, without reading the table back for a report."""
    with cached(_parse_and_drop_valid_bodies(responses)) as parsed_df:
        _save_parsed(warehouse, parsed_df, labels)


def set_aside(
    warehouse: Warehouse, invalid: DataFrame, reasons: dict | None = None
) -> int:
    """Append invalid responses to the quarantine table, skipping request IDs already present.

    ``reasons`` optionally provides precomputed counts by rejection reason. Returns the number of
    invalid responses, including those skipped.
    """
    table = tables.REJECTED_RESPONSES
    if reasons is None:
        reasons = _count_by_reason(invalid)
    if reasons:
        logger.warning(
            "Invalid weather responses, kept in %s: %s", warehouse.name(table), reasons
        )
        warehouse.append(
            table, invalid.join(warehouse.stored_rows(table), "request_id", "anti")
        )
    return sum(reasons.values())


def read_ingested_weather(warehouse: Warehouse, site: str | None = None) -> DataFrame:
    """Read the daily rows saved by ``ingest_weather``, optionally filtered to one site."""
    df = warehouse.read(tables.WEATHER_MONTHS).filter("weather_date IS NOT NULL")
    return (df if site is None else df.filter(col("site") == site)).drop(
        *RESPONSE_ORDER
    )


def upsert_weather_days(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the latest reading per site and date, and return the current weather table.

    An older reading never overwrites a newer one, so loads are idempotent and order-independent.
    """
    table = tables.CURRENT_WEATHER
    with temporary_table(current_readings(responses)) as readings_df:

        def keep_latest(existing_df: DataFrame) -> DataFrame:
            return latest(
                existing_df.unionByName(readings_df),
                ["site", "weather_date"],
                RESPONSE_ORDER,
            )

        warehouse.merge(table, readings_df, keep_latest)
    return warehouse.read(table)


def write_weather_history(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Rebuild and return the history table with every version of each day's weather."""
    warehouse.replace(tables.WEATHER_HISTORY, weather_revision_history(responses))
    return warehouse.read(tables.WEATHER_HISTORY)


def quarantine_weather_responses(
    warehouse: Warehouse, responses: DataFrame
) -> DataFrame:
    """Rebuild and return the table of invalid responses, with their body and rejection reason."""
    warehouse.replace(
        tables.REJECTED_RESPONSES, filter_invalid_responses(parse_responses(responses))
    )
    return warehouse.read(tables.REJECTED_RESPONSES)


def _count_by_reason(invalid: DataFrame) -> dict:
    return dict(invalid.groupBy("reason").count().collect())


def _parse_and_drop_valid_bodies(responses: DataFrame) -> DataFrame:
    """Parse responses and set ``body`` to null for valid ones, to avoid caching it."""
    return parse_responses(responses).withColumn(
        "body", expr("if(is_valid, NULL, body)")
    )


def _save_parsed(
    warehouse: Warehouse, parsed_df: DataFrame, labels: LabelRanges
) -> tuple[set, int]:
    """Merge valid responses and quarantine the rest.

    Returns the affected partitions and the number of invalid responses.
    """
    valid_df = filter_valid_responses(parsed_df)
    invalid_df = filter_invalid_responses(parsed_df)
    # This action populates the cache. Otherwise both concurrent jobs below would parse the bodies.
    reason_counts = _count_by_reason(invalid_df)

    def replace_stale_months(existing_df: DataFrame) -> DataFrame:
        return _get_latest_weather_days(
            existing_df, latest(valid_df, _SITE_MONTH_KEYS, RESPONSE_ORDER), labels
        )

    affected_partitions, invalid_count = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.merge, tables.WEATHER_MONTHS, valid_df, replace_stale_months
            ),
            partial(set_aside, warehouse, invalid_df, reason_counts),
        ],
    )
    return affected_partitions, invalid_count


def _get_latest_weather_days(
    existing_df: DataFrame, incoming_df: DataFrame, labels: LabelRanges
) -> DataFrame:
    """Return daily rows per site and month, using the incoming response unless it is older.

    All existing rows for a site and month share one response version, so a single join determines
    which side to keep, and neither side is scanned twice.
    """
    stored_aliases = {
        name: f"stored_{name}"
        for name in existing_df.columns
        if name not in _SITE_MONTH_KEYS
    }
    window = f"OVER (PARTITION BY {', '.join(_SITE_MONTH_KEYS)} ORDER BY weather_date)"
    ranked_df = extend(
        existing_df, stored_stamp=_RESPONSE_VERSION_EXPR, place=f"row_number() {window}"
    )
    joined_df = extend(
        ranked_df.withColumnsRenamed(stored_aliases).join(
            incoming_df, _SITE_MONTH_KEYS, "full"
        ),
        is_new=f"daily IS NOT NULL AND (stored_stamp IS NULL OR {_RESPONSE_VERSION_EXPR} >= stored_stamp)",
    )
    # Keep one row per new or updated month to explode into days. Other rows get a null `daily`.
    filtered_df = joined_df.filter("NOT is_new OR coalesce(place, 1) = 1")
    filtered_df = filtered_df.withColumn("daily", expr("if(is_new, daily, NULL)"))
    daily_df = label_weather(flatten_days(filtered_df, keep_empty=True), labels)
    exprs = {
        name: f"if(is_new, {name}, {alias})" for name, alias in stored_aliases.items()
    }
    return daily_df.select(*_SITE_MONTH_KEYS, *named(**exprs))
