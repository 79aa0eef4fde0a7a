"""Spark session helpers.

Jobs never create their own temporary folders: anything that must
survive an executor loss (stream checkpoints, lineage cuts, staged
tables) lives under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only on sizes measured at run time: the planner's estimates
    # for derived tables (such as per-scenario draw counts) can be far too
    # small, while adaptive execution sees the materialised shuffle size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    memory: str = "8g",
) -> SparkSession:
    """A local session with the settings the library expects.

    ``checkpoint_dir`` is applied only when the session does not already
    name one, so a cluster's own setting always wins.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("riskbands")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", memory)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  When neither is set, a session running in local
    mode gets a fresh temporary folder; on a cluster this raises, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; it must name a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="riskbands-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/riskbands-{purpose}-{uuid.uuid4().hex[:12]}"


def reader_path(path: str) -> str:
    """A folder of the session as pyarrow names it."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path
