"""Spark sessions for the command line, tests and notebooks. Every job also accepts an existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JVM case mapping is sufficient for Portuguese and saves each executor several seconds of loading ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A run compiles several hundred stages, which the next month or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing a local directory on the driver is faster than launching a job to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with `local_cores` threads or, if omitted, one on the master set by spark-submit."""
    builder = SparkSession.builder.appName("tradelake").config(map=SPARK_CONF)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
