"""Session settings shared by every job.

Jobs interpret every timestamp in UTC, so each job pins the session time zone before it builds a
plan. Writes that must survive the loss of an executor, and lineage cuts, go to the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry; ``recommended_conf`` returns them for a builder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def recommended_conf() -> dict[str, str]:
    """Settings to put on a session builder for these jobs."""
    return dict(RECOMMENDED_CONF)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates of instants and epoch conversions depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as the URI or path configured.

    On a cluster the setting must be present. A local session without it gets a fresh folder of its
    own, which is also registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unused folder under the shared folder, for one run of one job.

    Spark creates the folder when the job first writes to it.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
