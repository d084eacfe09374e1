"""Session conventions shared by every job.

All times in the warehouse are UTC: dates, hours and parsed text times follow
the session time zone, so jobs pin it.  Written state (snapshots, streaming
checkpoints, job outputs) lives under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates and hours are UTC everywhere)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the context's checkpoint folder or ``spark.checkpoint.dir``; jobs that write
    tables need one that all executors share, so there is no local substitute.
    """
    sc = spark.sparkContext
    root = (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None))
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table under a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
