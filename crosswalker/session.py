"""Session settings and the shared work folder.

Jobs that write (snapshots, hand-off files, stream state) put their output under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is on shared storage on a cluster, so a
restarted job, or a replacement executor, finds what an earlier attempt wrote.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings a job on this workload wants; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "crosswalker",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the Spark UI stays off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the cluster names none.

    A folder set at run time with ``SparkContext.setCheckpointDir`` counts too. Every call in a
    session returns the same path.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    if path and current.isEmpty():
        context.setCheckpointDir(path)
    if not path and current.isDefined():
        # Spark keeps its own checkpoints in a new folder inside the one it was given.
        path = current.get().rstrip("/").rpartition("/")[0]
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that write snapshots, hand-off files or stream state")
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, e.g. ``job_dir(spark, 'snapshots', 'broker_crosswalk')``."""
    return "/".join([shared_dir(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared folder, for one run's scratch output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def dataset_key(root: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
