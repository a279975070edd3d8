"""Datasets for the dashboard, which shows whether bad weather increases demand.

Panels read the mart without deduplication or weighting: a date with two weather rows is counted
twice, and an outlier date with a single trip has the same weight as any other day.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fareweather.frames import extend, named, union_all
from fareweather.functions.literals import text
from fareweather.functions.numeric import (
    from_minor_units,
    percent_change,
    to_minor_units,
    total,
)
from fareweather.operators.marts import DAYPART_COLUMNS, sort_by_date
from fareweather.operators.quantiles import (
    LOWER_FENCE,
    UPPER_FENCE,
    quartiles,
    with_cumulative_counts,
)


def headline_kpis(mart: DataFrame) -> DataFrame:
    """Return one row with total trips and revenue, and unweighted means of three daily averages."""
    return mart.agg(
        *named(
            total_trips=total("total_trips"),
            total_revenue=from_minor_units(
                total(to_minor_units("total_revenue", 2)), 2
            ),
            avg_fare="avg(avg_fare)",
            avg_tip_pct="avg(avg_tip_pct)",
            pct_card_payments="avg(pct_card_payments)",
        )
    )


def weather_demand_lift(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare mean ``total_trips`` on bad- and fair-weather days, optionally grouped by ``by``.

    Rows whose ``is_bad_weather_day`` is null are in neither cohort. The lift is null if a cohort
    is empty or the fair-weather mean is 0.
    """
    cohorts_df = days.groupBy(*by).agg(
        *named(
            fair_days="count_if(NOT is_bad_weather_day)",
            bad_days="count_if(is_bad_weather_day)",
            fair_avg_trips="avg(total_trips) FILTER (WHERE NOT is_bad_weather_day)",
            bad_avg_trips="avg(total_trips) FILTER (WHERE is_bad_weather_day)",
        )
    )
    return extend(
        cohorts_df, lift_pct=percent_change("bad_avg_trips", "fair_avg_trips")
    )


def split_by_weather(mart: DataFrame) -> DataFrame:
    """Return the days in each weather cohort, flagging outliers beyond the box plot fences."""
    return _with_cohort_quartiles(mart).select(
        "pickup_date", "cohort", "total_trips", "is_outlier"
    )


def weather_demand_distribution(mart: DataFrame) -> DataFrame:
    """Return box plot statistics of daily trips per cohort: quartiles, whiskers, outlier count."""
    return (
        _with_cohort_quartiles(mart)
        .groupBy("cohort")
        .agg(
            *named(
                days="count(*)",
                q1="any_value(q1)",
                median="any_value(median)",
                q3="any_value(q3)",
                lower_whisker="min(total_trips) FILTER (WHERE NOT is_outlier)",
                upper_whisker="max(total_trips) FILTER (WHERE NOT is_outlier)",
                outlier_days="count_if(is_outlier)",
            )
        )
    )


def precipitation_vs_demand(mart: DataFrame) -> DataFrame:
    """Return scatter plot data for daily trips against precipitation."""
    return mart.select(
        "pickup_date",
        "precipitation_mm",
        "total_trips",
        "weather_label",
        "total_revenue",
        "avg_fare",
        "temp_avg_c",
    )


def daily_revenue_series(mart: DataFrame) -> DataFrame:
    """Return daily revenue, trips and the bad-weather flag, sorted by date."""
    return sort_by_date(
        mart.select("pickup_date", "total_revenue", "total_trips", "is_bad_weather_day")
    )


def card_share_series(mart: DataFrame) -> DataFrame:
    """Return the daily percentage of trips paid by card, sorted by date."""
    return sort_by_date(mart.select("pickup_date", "pct_card_payments"))


def daypart_averages(mart: DataFrame) -> DataFrame:
    """Return mean daily trips for the morning rush, evening rush and night dayparts."""
    means = {daypart: f"avg({column})" for daypart, column in DAYPART_COLUMNS.items()}
    return mart.agg(*named(**means)).unpivot([], list(means), "period", "avg_trips")


def hourly_payment_profile(staged: DataFrame) -> DataFrame:
    """Return trip count and mean meter fare by pickup hour and payment method, sorted by hour."""
    return (
        staged.groupBy("pickup_hour", "time_of_day", "payment_method")
        .agg(
            *named(
                avg_fare=from_minor_units(
                    f"avg({to_minor_units('fare_amount', 2)})", 2
                ),
                trips="count(*)",
            )
        )
        .orderBy("pickup_hour", "payment_method")
    )


PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    panel.__name__: panel
    for panel in (
        headline_kpis,
        precipitation_vs_demand,
        weather_demand_distribution,
        weather_demand_lift,
        daily_revenue_series,
        daypart_averages,
        card_share_series,
    )
}

_ITEM_COLUMNS = ("pickup_date", "cohort", "period")
_NUMBER_TYPES = ("bigint", "double")


def unpivot_panel_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the panels' numeric columns into (panel, item, metric, metric_value) rows.

    ``item`` is the row's date, cohort or period, or 'all' for a single-row panel.
    """

    def unpivot_panel(name: str, panel_df: DataFrame) -> DataFrame:
        item = _item_expr(panel_df)
        metrics = {
            column: f"CAST({column} AS double)"
            for column, sql_type in panel_df.dtypes
            if sql_type in _NUMBER_TYPES
        }
        wide_df = panel_df.select(
            *named(panel=text(name), item=f"CAST({item} AS string)", **metrics)
        )
        return wide_df.unpivot(
            ["panel", "item"], list(metrics), "metric", "metric_value"
        )

    return union_all(unpivot_panel(name, panel_df) for name, panel_df in panels.items())


def unpivot_panel_cells(name: str, panel_df: DataFrame) -> DataFrame:
    """Unpivot a panel into (panel, item, column_name, number_value, text_value) rows."""
    item, cells = _item_expr(panel_df), []
    for column, sql_type in panel_df.dtypes:
        if column != item:
            number_expr, text_expr = (
                (column, "NULL") if sql_type in _NUMBER_TYPES else ("NULL", column)
            )
            cells.append(f"{text(column)}, double({number_expr}), string({text_expr})")
    stack_expr = f"stack({len(cells)}, {', '.join(cells)}) AS (column_name, number_value, text_value)"
    return panel_df.selectExpr(
        f"{text(name)} AS panel", f"string({item}) AS item", stack_expr
    )


def _item_expr(panel_df: DataFrame) -> str:
    return next(
        (column for column in _ITEM_COLUMNS if column in panel_df.columns), text("all")
    )


def _with_cohort_quartiles(mart: DataFrame) -> DataFrame:
    """Add cohort quartiles to each day with weather data. A cohort has at most one row per day."""
    daily_df = mart.filter("is_bad_weather_day IS NOT NULL").select(
        "pickup_date",
        "total_trips",
        *named(cohort="if(is_bad_weather_day, 'Bad weather', 'Fair weather')", n="1L"),
    )
    ranked_df = with_cumulative_counts(daily_df, ["cohort"], "total_trips")
    stats_df = extend(
        ranked_df, **quartiles("total_trips", over="OVER (PARTITION BY cohort)")
    )
    return extend(
        stats_df,
        is_outlier=f"total_trips < {LOWER_FENCE} OR total_trips > {UPPER_FENCE}",
    )
