"""Spark session configuration for the CLI. The library itself works with any session."""

import math

from pyspark.sql import SparkSession

from cartlens.sources.storage import stored_bytes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# On-disk bytes per shuffle partition. Compressed columnar data expands about 4x when shuffled.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20

SETTINGS = {
    # A job runs hundreds of small stages; the default 100-entry cache forces most to recompile.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session_builder(name: str = "cartlens") -> SparkSession.Builder:
    """Return a session builder with `SETTINGS` applied. The caller sets master and resources."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, folder: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never splits aggregation partitions.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = math.ceil(
            stored_bytes(spark, folder) / _INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
