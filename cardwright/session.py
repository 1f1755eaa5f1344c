"""Spark session settings and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from cardwright.errors import ConfigurationError

# Applied to every session that opens tables, because results or skew handling depend on them.
REQUIRED_SETTINGS = {
    # JSON may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even when an aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied to sessions created by this library.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # The next three settings reduce planning and compilation overhead, which dominates small batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # 1 MB of shuffle data can take a second to parse or produce dozens of daily files, so split it across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REDACTION_SETTING = "spark.sql.redaction.string.regex"
_SECRET_PATTERN = "token-secret:[0-9a-f]*"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``master`` defaults to the ``spark-submit`` value; ``settings`` override all other settings."""
    builder = SparkSession.builder.appName("cardwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an externally created session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def secret_literal(spark: SparkSession, secret: str) -> Column:
    """Return a secret as a literal redacted from printed and logged plans, preserving any user redaction pattern."""
    pattern = spark.conf.get(_REDACTION_SETTING, None) or spark.conf.get(
        "spark.redaction.string.regex", None
    )
    if _SECRET_PATTERN not in (pattern or ""):
        spark.conf.set(
            _REDACTION_SETTING,
            f"{_SECRET_PATTERN}|(?:{pattern})" if pattern else _SECRET_PATTERN,
        )
    return lit(f"token-secret:{secret.encode().hex()}")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
