"""Spark session settings and the shared work folder.

Jobs that write (loads, the stream, its checkpoint) work under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
every executor can reach. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are planned for: adaptive execution re-plans joins
# (broadcast when a side proves small at run time, split skewed partitions)
# and coalesces small shuffle partitions; timestamps are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quaystar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set
    on the context). A local session without either gets a new folder under
    the system temporary directory (one machine, so that is shared); a
    cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="quaystar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
