"""Spark session setup for the CLI."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Iterative algorithms build many small plans, so they benefit from a larger codegen cache, reusing generated code
# across iterations, and not capturing the Python call site of each column expression. None of this affects results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "linkloom") -> SparkSession:
    """Return a session with `SETTINGS` that logs only warnings and errors.

    The master comes from the SPARK_MASTER environment variable if set, then from spark-submit, and defaults
    to local. Memory, shuffle partitions and the checkpoint directory are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if master := os.environ.get("SPARK_MASTER"):
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
