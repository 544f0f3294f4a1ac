"""Shared working folders for staged writes, run records and quarantines.

Every job that stores a table, a quarantine or a run record writes it under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder is the
one place all executors can reach, so staged outputs survive the loss of any
executor and cut long lineages without ``localCheckpoint``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where all tasks share one machine, a new temporary folder
    serves when the setting is missing.  On a cluster that would scatter state
    over executors that can disappear, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors before running jobs that store tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


# Folders this process created, the only ones it may ever remove.
_CREATED: set[str] = set()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    folder = f"{shared_root(spark)}/tessera/{purpose}-{uuid.uuid4().hex}"
    _CREATED.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove an intermediate folder this process created; any other path is left alone.

    Iterative jobs call this for rounds they no longer read, so the shared
    folder does not grow with the number of rounds.
    """
    if folder not in _CREATED:
        return
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _CREATED.discard(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts the lineage of iterative or reused intermediate results: later
    steps (and retries after a lost executor) read the saved files instead of
    recomputing the plan that produced them.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def materialized_folder(df: DataFrame) -> str | None:
    """The folder a frame returned by :func:`materialize` reads, if it is one of ours."""
    files = df.inputFiles()
    if not files:
        return None
    first = _local_form(files[0])
    for folder in _CREATED:
        if first.startswith(_local_form(folder) + "/"):
            return folder
    return None


def _local_form(path: str) -> str:
    """``file:`` URIs and plain local paths in one form, so they compare equal."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path
