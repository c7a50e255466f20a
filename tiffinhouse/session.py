"""Spark settings that the jobs rely on, and a session builder for the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Split join partitions skewed by a hot restaurant, user or courier key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew thresholds: rows sharing a key compress so well that partition size understates the work.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

WAREHOUSE_SETTINGS = {
    **RUNTIME_SETTINGS,
    # Spark estimates in-memory size as a fraction of compressed size, so it would broadcast millions of rows through
    # the driver. A join side that this factor overestimates is still broadcast once AQE has runtime statistics.
    "spark.sql.sources.fileCompressionFactor": "16",
    # Sorting by long string keys costs more than the join. Use a shuffled hash join if a side has only small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# Spark broadcasts a few kilobytes per stage and scan, and allocates a full block for each. With the 4 MB default, the
# short queries of a warehouse run inflate the heap with nearly empty buffers.
BROADCAST_BLOCK_SIZE = "256k"

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse run plans several hundred short queries that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def configure(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> SparkSession:
    """Apply runtime settings without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_for_warehouse(spark: SparkSession) -> SparkSession:
    """Apply `WAREHOUSE_SETTINGS` and `BROADCAST_BLOCK_SIZE`, which Spark reads from the context for each broadcast."""
    spark.sparkContext._conf.setIfMissing(
        "spark.broadcast.blockSize", BROADCAST_BLOCK_SIZE
    )
    return configure(spark, WAREHOUSE_SETTINGS)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tiffinhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
