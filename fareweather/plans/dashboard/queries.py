"""Dashboard queries: one per panel and one for the whole page."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.frames import named, union_all
from fareweather.functions.literals import text
from fareweather.jobs import publishing
from fareweather.operators import dashboard
from fareweather.plans.inputs import Inputs
from fareweather.session import new_work_folder


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels from the stored mart and return their metrics in long format."""
    warehouse = Inputs(spark, data_dir).warehouse_with_mart()
    panels = publishing.refresh_dashboard(
        warehouse, new_work_folder(spark, "dashboard")
    )
    return dashboard.unpivot_panel_metrics(
        {name: panels[name] for name in dashboard.PANELS}
    )


def serve_dashboard_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each panel individually from both the mart and its export, and return the cell values."""
    warehouse = Inputs(spark, data_dir).warehouse_with_mart()
    export = publishing.export_mart(warehouse, new_work_folder(spark, "export"))
    return union_all(
        dashboard.unpivot_panel_cells(
            panel, publishing.serve_panel(spark, panel, source)
        ).select(*named(source=text(name)), "*")
        for name, source in {"mart": warehouse, "export": export.path}.items()
        for panel in dashboard.PANELS
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline KPIs: trips, revenue, average fare, average tip and card share."""
    return dashboard.headline_kpis(Inputs(spark, data_dir).mart)


def weather_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily demand lift in bad weather relative to fair weather."""
    return dashboard.weather_demand_lift(Inputs(spark, data_dir).mart)


def weather_demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of daily trips for fair and bad weather."""
    return dashboard.weather_demand_distribution(Inputs(spark, data_dir).mart)


def split_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days in each weather cohort, with box plot outliers flagged."""
    return dashboard.split_by_weather(Inputs(spark, data_dir).mart)


def precipitation_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for daily trips against precipitation."""
    return dashboard.precipitation_vs_demand(Inputs(spark, data_dir).mart)


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and trips, with bad-weather days flagged."""
    return dashboard.daily_revenue_series(Inputs(spark, data_dir).mart)


def daypart_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily trips for the morning rush, evening rush and night."""
    return dashboard.daypart_averages(Inputs(spark, data_dir).mart)


def card_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of trips paid by card."""
    return dashboard.card_share_series(Inputs(spark, data_dir).mart)


def hourly_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and average metered fare by pickup hour and payment method."""
    return dashboard.hourly_payment_profile(Inputs(spark, data_dir).staged)
