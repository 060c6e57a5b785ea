"""Shared working folders for jobs that write intermediate tables.

Jobs that stage, checkpoint or write a warehouse need a folder every executor
can reach. That is the folder the cluster names in ``spark.checkpoint.dir``;
it is read from the session, never assumed. Only when the session has none
(a bare local session) is one set, under the session's warehouse folder; a
cluster without one is an error, as its machines share no folder by themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scrubline_scratch"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job; never shared between runs."""
    return f"{scratch_root(spark)}/scrubline-{label}-{uuid.uuid4().hex[:12]}"
