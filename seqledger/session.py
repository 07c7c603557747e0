"""Spark session settings that the warehouse relies on."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, AQE leaves a skewed join key in one task whenever splitting it would add a shuffle
# before the next aggregation.
RUNTIME_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A build compiles several hundred stages, many of them similar; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Without its native library, Hadoop spawns a process for every local file it creates.
_LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC -Xms2g" + (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


def configure_session(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> SparkSession:
    """Apply runtime settings without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the cluster specified by ``spark-submit`` or ``settings``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("seqledger")
        .config(map=merged_settings)
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session sized for development and tests."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _LOCAL_JAVA_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
