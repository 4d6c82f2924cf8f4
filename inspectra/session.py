"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them below the cluster's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a shared
file system that every executor can reach. Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC calendar days, adaptive execution with
#: skew-join splitting, and Arrow for the few pandas-backed steps. Partitions are
#: merged up to 16 MB only, as notes and labels take up to forty times that room
#: once they are sorted in memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


PARTITION_BYTES = 2 << 20


def build_session(master: str | None = None, app_name: str = "inspectra",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def split_by_size(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles start with a partition per 2 MB of stored tables, so that larger tables give more tasks, not larger ones."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, stored_bytes // PARTITION_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="inspectra-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/inspectra/{job_name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (for pandas UDFs), once per application.

    On a cluster the package is deployed with the job (``--py-files`` or an
    installed wheel), so nothing is done there. A local session adds a zip of
    the package code, written to its run folder, with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    folder = new_run_dir(spark, "package")
    if "://" in folder and not folder.startswith("file:"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(folder.replace("file:", ""), "inspectra.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for parent, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(parent, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
