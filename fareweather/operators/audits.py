"""Data quality audits that explain discrepancies between the mart and actual trips and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareweather import schemas
from fareweather.frames import (
    broadcast_if_small,
    collect_distinct_values,
    extend,
    count_rows_by_key,
    create_local_dataframe,
    aggregate_duplicates,
    named,
)
from fareweather.functions.clock import month_key
from fareweather.functions.literals import double, lookup_by_index
from fareweather.functions.numeric import total
from fareweather.functions.weather import is_bad_weather
from fareweather.operators.cleaning import (
    IS_RAW,
    PICKUP_DATE,
    filter_positive,
    is_clean,
)
from fareweather.schemas import DROPOFF, PICKUP, ROUTE

# The amounts that should add up to a trip's total.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
HALF_A_CENT = 0.005

_IS_TRIP_OR_REFUND = f"{is_clean()} OR total_amount < 0"


def reconcile_layers(landed: DataFrame, weather: DataFrame) -> DataFrame:
    """Reconcile each monthly file's row counts and revenue from the landed layer to the mart.

    ``mart_trips`` exceeds ``staged_rows`` when duplicate weather dates cause join fan-out.
    """
    layer_filters = {"landed": "true", "raw": IS_RAW, "staged": is_clean()}
    counts = {
        f"{layer}_rows": f"count_if({cond})" for layer, cond in layer_filters.items()
    }
    revenue = {
        f"{layer}_revenue": total("total_amount", cond)
        for layer, cond in layer_filters.items()
    }
    file_daily_df = landed.groupBy("file_month", *named(pickup_date=PICKUP_DATE)).agg(
        *named(**counts, **revenue)
    )
    return (
        file_daily_df.join(_count_weather_rows_by_date(weather), "pickup_date", "left")
        .groupBy("file_month")
        .agg(
            *named(
                **{column: f"sum({column})" for column in counts},
                mart_trips="sum(staged_rows * coalesce(weather_rows, 1))",
                **{column: f"sum({column})" for column in revenue},
            )
        )
    )


def late_trip_audit(landed: DataFrame) -> DataFrame:
    """Count rows by file and pickup month to detect late-arriving trips and bad timestamps."""
    file_daily_df = landed.groupBy("file_month", *named(pickup_date=PICKUP_DATE)).agg(
        *named(day_rows="count(*)", day_trips=f"count_if({is_clean()})")
    )
    timing = """CASE
        WHEN pickup_date IS NULL THEN 'undated'
        WHEN pickup_month < file_month THEN 'late'
        WHEN pickup_month = file_month THEN 'on time'
        ELSE 'early'
    END"""
    return (
        extend(
            file_daily_df,
            pickup_month=f"coalesce({month_key('pickup_date')}, 'unknown')",
        )
        .groupBy("file_month", "pickup_month", *named(timing=timing))
        .agg(
            *named(
                row_count="sum(day_rows)",
                clean_trips="sum(day_trips)",
                mart_dates="count_if(day_trips > 0)",
            )
        )
    )


def weather_coverage_audit(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Check the weather join for unmatched dates on either side and duplicates causing fan-out."""
    daily_df = clean.groupBy("pickup_date").agg(*named(trips="count(*)"))
    status = """CASE
        WHEN weather_rows = 0 THEN 'no weather'
        WHEN trips = 0 THEN 'no trips'
        WHEN bad_rows NOT IN (0, weather_rows) THEN 'conflicting'
        WHEN weather_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END"""
    return (
        daily_df.join(_count_weather_rows_by_date(weather), "pickup_date", "full")
        .fillna(0, ["trips", "weather_rows"])
        .select(
            *named(calendar_date="pickup_date"),
            "trips",
            "weather_rows",
            *named(
                status=status, overcounted_trips="trips * greatest(weather_rows - 1, 0)"
            ),
        )
    )


def duplicate_trips(landed: DataFrame) -> DataFrame:
    """Find duplicate meter records, within a file or across files.

    Each monthly file is assigned an index, and a record's source files are tracked in a bitmask.
    Unlike a distinct count, this needs only one shuffle, and heavily duplicated records are
    combined map-side before it.
    """
    row_counts = count_rows_by_key(landed, "file_month")
    months = sorted(row_counts)
    file_index_df = create_local_dataframe(
        landed.sparkSession, enumerate(months), {"file": "int", "file_month": "string"}
    )
    files_per_word = (
        f"bit_count(bit_or(if(file div 64 = {word}, shiftleft(1L, file - {64 * word}), 0L)))"
        for word in range(len(months) // 64 + 1)
    )
    records_df = aggregate_duplicates(
        landed.join(broadcast_if_small(file_index_df, len(months)), "file_month"),
        list(schemas.METER_RECORD),
        sum(row_counts.values()),
        copies="count(*)",
        source_files=f"bigint({' + '.join(files_per_word)})",
        first_file_month=lookup_by_index("min(file)", months),
    )
    return records_df.filter("copies > 1").select(
        PICKUP,
        DROPOFF,
        *ROUTE,
        "total_amount",
        "copies",
        "source_files",
        "first_file_month",
    )


def reissue_diff(loaded: DataFrame, reissued: DataFrame) -> DataFrame:
    """Diff reissued monthly files against their loaded versions, counting rows per pickup date.

    Rows have no primary key, so versions are compared as multisets: an updated trip counts as one
    removal and one addition. Only months present in both inputs are read.
    """
    months = set(collect_distinct_values(reissued, "file_month"))
    loaded = loaded.filter(col("file_month").isin(months))
    reissued = reissued.filter(
        col("file_month").isin(collect_distinct_values(loaded, "file_month"))
    )
    versions_df = extend(loaded, is_new="false").unionByName(
        extend(reissued, is_new="true")
    )
    return (
        versions_df.groupBy(*schemas.TRIP_FILE)
        .agg(*named(old="count_if(NOT is_new)", new="count_if(is_new)"))
        .groupBy("file_month", *named(pickup_date=PICKUP_DATE))
        .agg(
            *named(
                old_rows="sum(old)",
                new_rows="sum(new)",
                unchanged_rows="sum(least(old, new))",
                removed_rows="sum(old - least(old, new))",
                added_rows="sum(new - least(old, new))",
            )
        )
    )


def fare_component_audit(
    landed: DataFrame, tolerance: float = HALF_A_CENT
) -> DataFrame:
    """Check per month and vendor that the totals of raw trips equal the sum of their charges."""
    charges_sum = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGES)
    is_over = f"gap > {double(tolerance)}"
    is_under = f"gap < {double(-tolerance)}"
    return (
        extend(filter_positive(landed), gap=f"total_amount - ({charges_sum})")
        .groupBy("file_month", "vendorid")
        .agg(
            *named(
                trips="count(*)",
                over_trips=f"count_if({is_over})",
                under_trips=f"count_if({is_under})",
                over_amount=total("gap", is_over),
                under_amount=total("-gap", is_under),
            )
        )
    )


def refunded_revenue(landed: DataFrame) -> DataFrame:
    """Compute how much daily revenue is overstated because the load rules filter out refunds."""
    matched_df = _match_refunds(landed.filter(_IS_TRIP_OR_REFUND))
    return matched_df.groupBy(*named(pickup_date=PICKUP_DATE)).agg(
        *named(
            trips="sum(paid)",
            gross_revenue="sum(paid * amount)",
            refunded_trips="sum(cancelled)",
            refunded_revenue="sum(cancelled * amount)",
        )
    )


def net_daily_revenue(landed: DataFrame) -> DataFrame:
    """Return daily trips and revenue, both as loaded and net of duplicates and refunds.

    Records are deduplicated first, so a duplicated refund still cancels only one trip.
    """
    deduplicated_df = (
        landed.filter(_IS_TRIP_OR_REFUND).groupBy(*schemas.METER_RECORD).count()
    )
    matched_df = _match_refunds(
        deduplicated_df, loaded=total("count", "total_amount > 0")
    )
    return matched_df.groupBy(*named(pickup_date=PICKUP_DATE)).agg(
        *named(
            loaded_trips="sum(loaded)",
            surplus_copies="sum(loaded - paid)",
            refunded_trips="sum(cancelled)",
            net_trips="sum(paid - cancelled)",
            loaded_revenue="sum(loaded * amount)",
            net_revenue="sum((paid - cancelled) * amount)",
        )
    )


def _match_refunds(df: DataFrame, **aggregates: str) -> DataFrame:
    """Count the ``paid`` trips and the trips ``cancelled`` by refunds for each match key.

    A refund has the same vendor, timestamps and zones as a trip with the total negated, and
    cancels at most one trip. Counting both per key matches them without a join, however many rows
    share the key.
    """
    paid_count = "count_if(total_amount > 0)"
    refund_count = "count_if(total_amount < 0)"
    return (
        df.groupBy(
            "vendorid", PICKUP, DROPOFF, *ROUTE, *named(amount="abs(total_amount)")
        )
        .agg(
            *named(
                paid=paid_count,
                cancelled=f"least({paid_count}, {refund_count})",
                **aggregates,
            )
        )
        .filter("paid > 0")
    )


def _count_weather_rows_by_date(weather: DataFrame) -> DataFrame:
    return weather.groupBy(*named(pickup_date="weather_date")).agg(
        *named(weather_rows="count(*)", bad_rows=f"count_if({is_bad_weather()})")
    )
