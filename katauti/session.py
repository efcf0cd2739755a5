"""SparkSession factory with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when the lookup side's partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single audit generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep explain output cheap, since adaptive query execution re-renders the plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("katauti").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
