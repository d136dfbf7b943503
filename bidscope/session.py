"""Session helpers: a local session for development and a shared scratch folder.

Jobs that write intermediate or output tables, and the iterative graph job
that cuts its lineage with ``checkpoint()``, need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "bidscope") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without one gets a new temporary folder; on a
    cluster the setting is required, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="bidscope-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared folder.

    This cuts the lineage: a lost executor reads the saved files again
    instead of recomputing the plan from its start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, marked to be joined by shuffle and sort however small it seems.

    For tables that grow with the input, such as one row per vertex or
    document: Spark may take them for small enough to broadcast, and their
    hash table then has to fit in the driver's memory.
    """
    return df.hint("merge")
