"""Spark session defaults and the shared output folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for: adaptive execution re-plans joins
# and shuffles at run time (broadcasting a dimension only when its measured
# size is small, splitting skewed partitions), times are UTC, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORKSPACE_CONF = "spark.tillroll.workspace"


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session (``spark.checkpoint.dir`` or the context's setting).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster must name a shared folder, since executors cannot see a
    machine-local one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="tillroll-")
    found = os.path.join(root, "checkpoints")
    sc.setCheckpointDir(found)
    spark.conf.set(WORKSPACE_CONF, os.path.join(root, "workspace"))
    return found


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables, files and models the jobs write.

    ``spark.tillroll.workspace`` wins when set; otherwise it is a folder inside the one that
    ``spark.checkpoint.dir`` names, so that later sessions find what earlier ones published.
    """
    found = spark.conf.get(WORKSPACE_CONF, None)
    if found:
        return found
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    found = spark.conf.get(WORKSPACE_CONF, None) or f"{shared.rstrip('/')}/tillroll"
    spark.conf.set(WORKSPACE_CONF, found)
    return found


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """Output folder for one input folder, so runs over different inputs never mix."""
    src = source_dir.rstrip("/")
    # A URI already names one place; only a plain path depends on where the job was started.
    place = src if "://" in src or src.startswith("file:") else os.path.abspath(src)
    tag = hashlib.md5(place.encode()).hexdigest()[:10]
    name = os.path.basename(src) or "data"
    return f"{workspace(spark).rstrip('/')}/{name}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from compressed Parquet in the shared workspace.

    For a table that several later steps read: they depend on the files alone, which survive the
    loss of the executors that computed them, and each step reads only the columns it needs.
    Nothing is cached, so a large table never fills the executors' memory or spills to their disks.
    """
    path = f"{workspace(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """``df`` in as few partitions as keep every core busy, more only when it is large.

    For a cached table that is read over and over, as model training does: each pass then costs a
    few full tasks, not one tiny task for every partition of the last shuffle.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.coalesce(tasks)


def clustered(df: DataFrame, key: str, rows_per_task: int = 250_000, rows: int | None = None) -> DataFrame:
    """``df`` brought together by ``key``, in more tasks the more rows it has.

    Grouping, sorting or counting the rows of a key then takes the same memory in each task however
    large the table is. Tables stored as Parquet know their number of rows without being read;
    for a table that has to be computed first, ``rows`` saves the count.
    """
    rows = df.count() if rows is None else rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    return df.repartition(tasks, key)
