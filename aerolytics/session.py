"""Session settings and the shared working folder of a job run."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on; tuned for large inputs, harmless for small ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Spark deletes a checkpoint's files once nothing refers to its data any more, so
    # the per-step checkpoints of iterative jobs do not pile up in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "aerolytics", checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``checkpoint_dir`` names the shared folder for checkpoints and intermediate tables.
    Spark reads it when the session starts, so it has no effect on a running session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder is the one that ``spark.checkpoint.dir`` names. Where that is unset, a
    folder inside the session's warehouse serves, which every executor reaches as well;
    a machine-local temporary folder never does.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared working folder, named by its parts."""
    return "/".join([work_root(spark), "aerolytics", *parts])


def path_tag(path: str) -> str:
    """A short stable tag for an input folder, used to separate outputs per input."""
    import hashlib

    clean = os.path.normpath(path)
    return os.path.basename(clean) + "-" + hashlib.sha1(clean.encode()).hexdigest()[:8]


def resumable(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Where a job's result in ``folder`` is or should go, and whether it is complete.

    Each attempt has a numbered sub-folder, complete once Spark's ``_SUCCESS`` marker is
    there. What a stopped attempt left behind stays untouched; the next one goes elsewhere.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempt = 0
    while files.exists(path_of(f"{folder}/{attempt}")):
        if files.exists(path_of(f"{folder}/{attempt}/_SUCCESS")):
            return f"{folder}/{attempt}", True
        attempt += 1
    return f"{folder}/{attempt}", False


def table_versions(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """The newest complete version of the table in ``folder``, if any, and where the next one goes.

    Versions are numbered sub-folders. One that a stopped job left behind is never complete,
    stays untouched and counts as taken.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    current, version = None, 0
    while files.exists(path_of(f"{folder}/{version}")):
        if files.exists(path_of(f"{folder}/{version}/_SUCCESS")):
            current = f"{folder}/{version}"
        version += 1
    return current, f"{folder}/{version}"
