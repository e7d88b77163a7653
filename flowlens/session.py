"""Session settings and working folders.

Jobs that write (the cleaned lake, the warehouse facts, streaming
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder, which is what tests need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every flowlens session wants: UTC days, adaptive execution with
#: skew splitting, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing/splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "flowlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: days are UTC calendar days everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a local master without the setting, a fresh temporary folder is made
    and registered as the checkpoint folder. On a cluster the setting must
    be given, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="flowlens-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, under the shared folder."""
    return f"{shared_dir(spark)}/flowlens-runs/{name}-{uuid.uuid4().hex[:12]}"
