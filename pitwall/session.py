"""Session and storage helpers.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session that has none
(a laptop run or a test) gets a private folder; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitwall", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the plans are tuned for.

    AQE is on so small join sides become broadcasts at run time (a size check
    made on real statistics), skewed shuffle partitions are split, and
    shuffle partitions are coalesced for small inputs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Per-call call-site capture costs several JVM round trips per
        # expression while plans are built; batch jobs do not need it.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a new
    private folder is made and registered as the checkpoint folder, which is
    only meant for single-machine runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="pitwall-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one table written by one run.

    Each run writes a new folder, so a re-run replaces what readers see
    (they read the folder the run returns) without deleting anything.
    """
    return f"{storage_root(spark)}/tables/{name}/run-{uuid.uuid4().hex}"
