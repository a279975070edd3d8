"""Data quality checks and profiling for loaded data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fareweather import schemas
from fareweather.frames import (
    collect_distinct_values,
    extend,
    create_local_dataframe,
    materialize,
    named,
    union_all,
)
from fareweather.functions.clock import start_of_day
from fareweather.functions.literals import text, lookup_by_index
from fareweather.functions.numeric import percentage, round_measure, total
from fareweather.functions.trips import PAID_BY_CARD
from fareweather.operators.cleaning import IS_RAW
from fareweather.operators.quantiles import with_binned_cumulative_counts, value_counts
from fareweather.schemas import PICKUP

NUMERIC_RAW_COLUMNS = tuple(
    name
    for name, sql_type in schemas.RAW_TRIP.items()
    if sql_type in ("bigint", "double")
)

# Maps each measure constrained by the cleaning bounds to its column in the clean trips.
MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "duration": "duration_seconds",
}


def load_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named table."""
    return union_all(
        df.agg(*named(table_name=text(name), row_count="count(*)"))
        for name, df in tables.items()
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Check that a column has no nulls. Returns one row, even on empty input or a failed check."""
    return df.agg(*named(**build_not_null_aggregates(column)))


def build_not_null_aggregates(column: str) -> dict[str, str]:
    """Return the aggregate expressions used by ``check_not_null``."""
    null_count = f"count_if(`{column}` IS NULL)"
    return {
        "column_name": text(column),
        "checked_rows": "count(*)",
        "failures": null_count,
        "passed": f"{null_count} = 0",
    }


def profile_trips(raw: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return a single-row profile of raw trips: row count, time range, fares, tips and card share.

    ``extra_aggs`` are computed in the same scan.
    """
    metrics = {
        "total_rows": "count(*)",
        "earliest_pickup": f"min({PICKUP})",
        "latest_pickup": f"max({PICKUP})",
        "min_fare": round_measure("min(fare_amount)", 2),
        "max_fare": round_measure("max(fare_amount)", 2),
        "avg_fare": round_measure("avg(fare_amount)", 2),
        "avg_tip": round_measure("avg(tip_amount)", 2),
        "pct_card_payments": percentage(f"count_if({PAID_BY_CARD})", "count(*)"),
    }
    return raw.agg(*named(**metrics, **extra_aggs))


def aggregate_trip_file_totals(landed_trips: DataFrame) -> DataFrame:
    """Aggregate rows per file into ``schemas.FILE_TOTALS``, which can be merged across batches."""
    raw_filter = f"FILTER (WHERE {IS_RAW})"
    return landed_trips.groupBy("file_month").agg(
        *named(
            total_rows=f"count(*) {raw_filter}",
            rejected_rows=f"count_if(({IS_RAW}) IS NOT TRUE)",
            earliest_pickup=f"min({PICKUP}) {raw_filter}",
            latest_pickup=f"max({PICKUP}) {raw_filter}",
            min_fare=f"min(fare_amount) {raw_filter}",
            max_fare=f"max(fare_amount) {raw_filter}",
            fares=f"sum(fare_amount) {raw_filter}",
            tips=f"sum(tip_amount) {raw_filter}",
            rows_with_tip=f"count(tip_amount) {raw_filter}",
            card_rows=f"count_if({PAID_BY_CARD}) {raw_filter}",
        )
    )


def profile_trip_files(totals: DataFrame) -> DataFrame:
    """Add unrounded averages and card share to the output of ``aggregate_trip_file_totals``."""
    return extend(
        totals,
        avg_fare="try_divide(fares, total_rows)",
        avg_tip="try_divide(tips, rows_with_tip)",
        pct_card_payments=percentage("card_rows", "total_rows"),
    )


def profile_weather(weather: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile daily weather, overall or per ``by`` group. Dates are not deduplicated."""
    return weather.groupBy(*by).agg(
        *named(
            days="count(*)",
            start_date="min(weather_date)",
            end_date="max(weather_date)",
            avg_high_c=round_measure("avg(temp_max_c)", 1),
            total_rain_mm=round_measure("sum(precipitation)", 1),
        )
    )


def quality_report(raw: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the trip and weather profiles as (dataset, metric, number_value, time_value) rows."""
    return unpivot_profiles(
        {"trips": profile_trips(raw), "weather": profile_weather(weather)}
    )


def unpivot_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot single-row profiles, keyed by dataset, into ``quality_report`` rows."""

    def unpivot_profile(dataset: str, profile: DataFrame) -> DataFrame:
        structs = []
        for metric, sql_type in profile.dtypes:
            is_numeric = sql_type in ("bigint", "double")
            number_expr, time_expr = (
                (metric, "NULL") if is_numeric else ("NULL", metric)
            )
            structs.append(
                f"struct({text(metric)} AS metric, double({number_expr}) AS number_value,"
                f" {start_of_day(time_expr)} AS time_value)"
            )
        return profile.selectExpr(
            f"{text(dataset)} AS dataset", f"inline(array({', '.join(structs)}))"
        )

    return union_all(
        unpivot_profile(dataset, profile) for dataset, profile in profiles.items()
    )


def trip_column_profile(
    landed_trips: DataFrame, columns: Sequence[str] = NUMERIC_RAW_COLUMNS
) -> DataFrame:
    """Profile numeric columns per monthly file: nulls, zeros, negatives, distinct values, range.

    All metrics are derived from the same value counts, so the trips are scanned once.
    """
    unpivoted = landed_trips.selectExpr("file_month", _unpivot_expr(columns))
    return (
        value_counts(unpivoted, ["file_month", "place"], "value")
        .groupBy("file_month", *named(column_name=lookup_by_index("place", columns)))
        .agg(
            *named(
                row_count="sum(n)",
                null_count=total("n", "value IS NULL"),
                zero_count=total("n", "value = 0"),
                negative_count=total("n", "value < 0"),
                distinct_count="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value=f"try_divide(sum(value * n), {total('n', 'value IS NOT NULL')})",
            )
        )
    )


def monthly_distribution_drift(clean_trips: DataFrame) -> DataFrame:
    """Measure fare, distance and duration distribution drift between consecutive monthly files.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic. A spike suggests a tariff or
    meter change.
    """
    unpivoted = clean_trips.selectExpr(
        "file_month", _unpivot_expr(list(MEASURES.values()))
    )
    frequencies = materialize(value_counts(unpivoted, ["file_month", "place"], "value"))
    months = collect_distinct_values(frequencies, "file_month")
    month_pairs = create_local_dataframe(
        clean_trips.sparkSession,
        [(month, *pair) for pair in zip(months, months[1:]) for month in pair],
        {"file_month": "string", "previous_month": "string", "later_month": "string"},
    )
    keys = ["later_month", "previous_month", "place"]
    paired_counts = (
        frequencies.join(month_pairs, "file_month")
        .groupBy(*keys, "value")
        .agg(
            *named(
                later=total("n", "file_month = later_month"),
                previous=total("n", "file_month = previous_month"),
            )
        )
    )
    cumulative_counts = with_binned_cumulative_counts(
        paired_counts,
        keys,
        "value",
        "floor(ln(value) * 256)",
        counts=["later", "previous"],
    )
    return cumulative_counts.groupBy(
        *named(
            file_month="later_month", measure=lookup_by_index("place", list(MEASURES))
        ),
        "previous_month",
    ).agg(
        *named(
            trips="max(later_in_all)",
            previous_trips="max(previous_in_all)",
            max_gap="max(abs(later_so_far / later_in_all - previous_so_far / previous_in_all))",
        )
    )


def _unpivot_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that unpivots ``columns`` to (place, value) rows.

    ``place`` is the column index, which is a cheaper grouping key than the column name.
    """
    values = ", ".join(f"double({column})" for column in columns)
    return f"posexplode(array({values})) AS (place, value)"
