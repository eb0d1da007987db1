"""Session settings and the shared working folder.

Jobs that keep state between runs (incremental loads, streams, exports) write
under the folder the cluster names in ``spark.checkpoint.dir``. It must be a
shared file system on a cluster; a private folder is created only when Spark
runs in local mode and nothing is configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerline", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is UTC so day and month boundaries of
    timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FOLDERS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints that outlive one job.

    Read from ``spark.checkpoint.dir``; in local mode without that setting a
    fresh private folder is used for the life of the application.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="ledgerline-")
    return _LOCAL_FOLDERS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs a reliable folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "rdd"))


# Version of the layout of stored job state; a new layout starts from fresh
# folders instead of resuming state it cannot read.
STATE_LAYOUT = 3


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder of one job over given inputs, so a rerun resumes its state."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/ledgerline/state-v{STATE_LAYOUT}/{job}/{digest}"
