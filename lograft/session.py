"""Session defaults and shared work folders.

Jobs that write intermediate tables, stream checkpoints or published outputs
need a folder every executor can reach.  A cluster names it in
``spark.checkpoint.dir``; :func:`work_dir` always derives folders from that
setting; only a session that runs in a single process may do without it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "lograft", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are interpreted in UTC; adaptive execution re-plans joins and
    splits skewed shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when unset."""
    root = checkpoint_root(spark)
    if root is None:
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        if not re.fullmatch(r"local(\[[^,]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write state need a shared folder")
        # One process runs everything, so its own temporary folder is shared by all tasks.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="lograft-"))
    return f"{root.rstrip('/')}/lograft/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Pandas-based operators pickle references to lograft functions, so every
    executor's Python worker must be able to import the package.
    """
    import os
    import shutil

    if getattr(spark, "_lograft_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive_base = os.path.join(tempfile.mkdtemp(prefix="lograft-pkg-"), "lograft")
    archive = shutil.make_archive(archive_base, "zip", os.path.dirname(pkg_dir), "lograft")
    spark.sparkContext.addPyFile(archive)
    spark._lograft_shipped = True
