"""Session helpers: a configured SparkSession for command-line use, and shared scratch space.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach), never
under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "helio", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the warehouse jobs: AQE on, no UI, Arrow transfer on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Remove checkpoint files once the DataFrames that use them are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: the caller must configure shared
    storage rather than fall back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage the executors can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/helio/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    A checkpoint writes its data in a second pass after the first action;
    the DataFrame is persisted for that moment so its plan runs only once,
    then released.  The result no longer depends on its inputs, so a lost
    executor or an overwrite of a source table cannot disturb it.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
