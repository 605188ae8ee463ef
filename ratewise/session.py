"""Spark session settings and lineage cuts shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "ratewise", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as the session time zone.

    On a cluster, leave ``master`` unset so that the launcher decides; size ``shuffle_partitions`` to the data
    (AQE coalesces small partitions at run time, so erring high is cheap).
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder that the session names in ``spark.checkpoint.dir`` or has been given, else None."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(named)
    return named or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame, needed: bool = False) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors do not recompute its lineage.

    Without such a folder ``df`` comes back as it is, unless the caller needs rows that never change.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    if needed:
        raise ValueError("this job keeps intermediate tables: set spark.checkpoint.dir to a folder that all executors share")
    return df


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of a job that was given none, under the shared checkpoint folder."""
    if checkpoint_dir(spark) is None:
        raise ValueError(f"{job} writes its outputs: name a folder for them, or set spark.checkpoint.dir")
    return f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"
