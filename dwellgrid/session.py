"""Recommended Spark performance settings. None of them affects results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on a hub cell or a dense tile rely on AQE to split the skewed partition,
    # even when that adds a shuffle to the next step.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing a MiB of pings takes far longer than opening a file, so even the few small files
    # in a micro-batch are worth spreading across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative and streaming jobs build the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "dwellgrid") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
