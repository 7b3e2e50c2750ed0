"""Expose a warehouse as named views for dashboards and ad hoc Spark SQL."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from kerbwatch.operators import arrivals, pings, timetable
from kerbwatch.plans import dashboard, forecasting, jobs
from kerbwatch.plans.views import MartViews
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.sources.warehouse import Warehouse

VIEWS: dict[str, Callable[[Warehouse, MartViews], DataFrame]] = {
    "pings": lambda _, views: views.log,
    "recent_pings": lambda _, views: pings.normalize_pings(
        pings.filter_valid_coordinates(views.recent)
    ),
    "tracked_pings": lambda _, views: views.tracked,
    "scheduled_stop_times": lambda _, views: timetable.parse_stop_times(
        views.network("stop_times")
    ),
    "congestion_analysis": lambda _, views: views.congestion_analysis(),
    "arrival_performance": lambda _, views: arrivals.arrival_performance(
        views.scored_arrivals
    ),
    "system_kpis": lambda _, views: dashboard.system_kpis(views),
    "fleet_status": lambda _, views: dashboard.fleet_status(views),
    "stop_level_otp": lambda _, views: dashboard.stop_level_otp(views),
    "daily_congestion_trend": lambda _, views: dashboard.daily_congestion_trend(views),
    "warehouse_audit": dashboard.audit,
    "table_sizes": lambda warehouse, _: warehouse.table_sizes(),
    "live_delay_forecast": forecasting.live_delay_forecast,
    "bottleneck_outlook": forecasting.bottleneck_outlook,
}


def register_views(
    warehouse: Warehouse, names: Iterable[str], rules: Rules = DEFAULT_RULES
) -> None:
    """Register temporary views over the current state of the warehouse.

    Each name should be a key of ``VIEWS`` or a stored table name. Unknown names are ignored.
    """
    views = jobs.load_stored_views(warehouse, rules=rules)
    table_readers = warehouse.readers()
    for name in names:
        if name in VIEWS:
            VIEWS[name](warehouse, views).createOrReplaceTempView(name)
        elif name in table_readers:
            table_readers[name]().createOrReplaceTempView(name)
