"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.reports import (
    delays,
    forecasts,
    ingestion,
    live,
    marts,
    network,
    traffic,
    vehicles,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        marts,
        ingestion,
        network,
        delays,
        traffic,
        vehicles,
        forecasts,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
