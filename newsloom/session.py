"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    # A streaming query would otherwise retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults tuned for these jobs, applied only if not already set by the cluster or spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps statistics for this encoding, so time-range scans can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "newsloom") -> SparkSession:
    """Get or create a session. The master and ``spark.checkpoint.dir`` come from the cluster configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
