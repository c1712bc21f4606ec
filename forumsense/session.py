"""Session settings and the shared work folder.

Every job that stores intermediate tables, models or stream checkpoints
writes below one work root. On a cluster that root is the shared folder
named by ``spark.checkpoint.dir``; the library never picks a machine-local
folder there. Only a local-mode session without that setting gets a fresh
temporary folder, so that tests and one-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT_KEY = "forumsense.local.workRoot"


def build_session(app_name: str = "forumsense", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from real shuffle sizes (turning a
    small side into a broadcast only once its size is measured), coalesces
    small partitions and splits skewed ones, which matters because one story
    can hold a tenth of all comments. Times are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The folder below which jobs store their tables, models and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="forumsense-")
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
        spark.conf.set(_LOCAL_ROOT_KEY, root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{work_root(spark)}/forumsense/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder that a rerun with the same key finds again (for resumable stages)."""
    return f"{work_root(spark)}/forumsense/{name}/{key}"
