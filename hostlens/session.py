"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for day boundaries, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion of small join sides), and binary string order for report keys.
# Python workers get a thousand rows at a time, as a row may hold a long text.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# The shuffles of a log start with many partitions, and adaptive execution joins them up to
# this size, so a larger log gives more tasks and not larger ones.  Settings of the caller win.
SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_LIBRARY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(app_name: str = "hostlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied.

    On a cluster, pass no master and let spark-submit decide.  Settings the
    caller gives win over the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_CONF)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session.

    Python workers on this machine also learn where the library lies, so it need not
    be installed; those of a cluster get it with ``--py-files``.
    """
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    environment = spark.sparkContext.environment
    if _LIBRARY not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [_LIBRARY, environment.get("PYTHONPATH")]))


def bound_shuffle_tasks(spark: SparkSession) -> None:
    """Keep the tasks behind a shuffle small when the log is large."""
    for key, value in SHUFFLE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``, so every
    node sees it and its files outlive an executor.  A local session without
    one gets a new temporary folder; a cluster session without one is refused,
    because executors would write to disks that the others cannot read.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        root = tempfile.mkdtemp(prefix="hostlens-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
