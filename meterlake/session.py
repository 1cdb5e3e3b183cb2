"""SparkSession setup for the CLI. Library functions accept any session and leave it unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Settings that only take effect when the session starts.
_STARTUP_CONFIG = {
    # Let long-running streams clean up the checkpoints of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Scheduled runs are unattended and do not need the Spark UI.
    "spark.ui.enabled": "false",
}

# Defaults that the submitted configuration can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rebalanced data compresses to about a third in Parquet, so this yields reasonably sized files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def object_store_settings(url: str, region: str = "auto") -> dict[str, str]:
    """Return the Spark settings that point ``s3a://`` paths at the S3-compatible endpoint ``url``.

    Credentials are omitted because they would be exposed in process lists and event logs. Spark and
    Arrow both read them from the standard AWS environment variables.
    """
    parsed_url = urlsplit(url)
    if parsed_url.scheme not in ("http", "https") or not parsed_url.netloc:
        raise ValueError(
            f"Expected an address like https://store.example.com, got {url!r}"
        )
    return {
        "spark.hadoop.fs.s3a.endpoint": f"{parsed_url.scheme}://{parsed_url.netloc}",
        "spark.hadoop.fs.s3a.endpoint.region": region,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a SparkSession, applying ``settings`` on top of any ``spark-submit`` configuration."""
    session_config = {**_STARTUP_CONFIG, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=session_config).getOrCreate()
    )
    submitted_config = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not submitted_config.contains(key):
            spark.conf.set(key, value)
    return spark
