"""Session helpers for running the jobs outside a managed cluster."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC wall-clock timestamps,
    adaptive execution (partition coalescing and skew-join splitting) on, no UI.

    Joins are broadcast only by adaptive execution, from the measured size of a
    finished shuffle stage, never at planning time from file-size estimates.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("rulecast")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, local_fallback: bool = True) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names it. Only a local session that leaves it unset (local runs
    and tests) gets a new local temporary folder, when ``local_fallback`` allows
    it; a cluster session without one is an error, since executors cannot share
    a folder on one machine's disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not local_fallback or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="rulecast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current
