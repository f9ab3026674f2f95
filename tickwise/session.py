"""Spark session helpers and lineage management."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tickwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so small sides are broadcast only after their
    runtime size is measured, skewed shuffle partitions are split and tiny ones
    coalesced. The UI is off: jobs are batch and need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    return None


def work_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder for tables that later steps read again.

    Where none is set on a single machine, a new temporary folder becomes the checkpoint folder. On a cluster that is an
    error, since other machines could not see it.
    """
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
    return checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Persist a table that several outputs read.

    With a shared checkpoint folder the plan is written there and its lineage
    cut, so a lost executor costs a re-read rather than a recompute of the
    whole chain. Without one the table is cached on memory and disk, which
    Spark rebuilds from lineage if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
