"""Session settings and shared working folders.

Jobs never hard-code where intermediate data goes: anything that must survive
the loss of an executor (stream checkpoints, written intermediate tables,
checkpointed DataFrames) lives under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, which is what unit tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry for these jobs. They are session-level SQL
# settings, so a job may apply them itself with ``apply_recommended``.
RECOMMENDED_SQL_CONF = {
    # Re-plan at stage boundaries: coalesce small shuffle partitions, split
    # skewed join partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let skew splitting apply even when it costs one more exchange; the
    # aggregations that follow our joins are partial before that exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_SQL_CONF`` for settings the session leaves unset."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist; other failures are raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder for durable intermediate data, shared by all executors.

    Read from ``spark.checkpoint.dir``. A local session without it gets a fresh
    temporary folder (and the setting is filled in); a cluster session without
    it is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        root = tempfile.mkdtemp(prefix="bookfin-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
