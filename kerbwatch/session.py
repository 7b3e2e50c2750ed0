"""Spark session settings. They only affect performance: results are the same in any session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These take effect only when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job that runs every minute reuses its compiled code only if the cache holds all of it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each stream its own class loader, which forces recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
PREFERRED_SETTINGS = {
    # Split skewed join keys even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are small but expensive to process, so even a small shuffle benefits from several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Most collected groups hold a few dozen numbers; the default of 128 groups forces a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # Listing a few days of hourly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Adaptive execution rebuilds the plan description after every stage; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the library's jobs; ``settings`` overrides the defaults."""
    builder = SparkSession.builder.appName("kerbwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_settings = spark.conf.getAll
    for name, value in PREFERRED_SETTINGS.items():
        if name not in existing_settings:
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a setting while any thread is in this context, unless it is already configured."""
    key = spark, name
    with _ref_counts_lock:
        should_apply = key in _setting_ref_counts or spark.conf.get(name, None) is None
        if should_apply:
            spark.conf.set(name, value)
            _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        if should_apply:
            with _ref_counts_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)
