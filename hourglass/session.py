"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, ANSI semantics, adaptive execution
# (coalesced shuffle partitions and split skewed join partitions at run time).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hourglass") -> SparkSession:
    """A session with the library's settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Run the session's SQL clock in UTC, which the jobs' date and time semantics assume.

    Dates of entries are text prefixes and stored instants are UTC; local
    times are derived with explicit zone conversions from a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and job output.

    Read from the session's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder, set as its checkpoint folder; a
    cluster session must name a shared folder, since executors on other hosts
    cannot see this machine's disk.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="hourglass-work-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the work folder for one run."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run created itself (its staging copies), through Hadoop's file system API.

    Only paths made by :func:`new_run_dir` in the same run are passed here;
    nothing that came from an argument, a setting or the data is removed.
    """
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    for path in paths:
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
