"""Shared folders for job outputs, checkpoints and staged data.

Jobs that write (exports, quarantines, snapshot tables, streaming
checkpoints) need a folder every executor can reach.  The cluster names one
in ``spark.checkpoint.dir``; each run takes a new, uniquely named subfolder of
it, so runs never overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When none is configured and the master is local (one machine, so a local
    folder is shared by every executor), a new temporary folder is set as the
    checkpoint folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statura-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (created by its first writer)."""
    return f"{shared_root(spark)}/statura/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then survive lost executors without recomputing it, and the
    planner knows its size, so it broadcasts small tables and splits hot keys
    of large ones.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
