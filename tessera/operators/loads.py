"""Stamped, recorded and restartable appends into stored tables.

Every load gets one run identifier, written on each of its rows and in a
run record (id, source, target, status, rows written, start and end).  A load
that stopped part-way is restarted by removing every row of its run and
loading again under a new run, so each source row lands exactly once even
when the failed attempt wrote some rows twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.transforms import stamp_run_id
from tessera.operators import maintenance

RUN_RECORD_SCHEMA = (
    "run_id string, source string, target string, status string, rows_written bigint, "
    "started_at timestamp_ntz, ended_at timestamp_ntz"
)


def create_run_record(spark: SparkSession) -> str:
    """An empty stored run record; returns its table name."""
    return maintenance.create_stored_table(spark, spark.createDataFrame([], RUN_RECORD_SCHEMA), "load_runs")


def new_run_id() -> str:
    """A random version-4 UUID in canonical lower-case text."""
    return str(uuid.uuid4())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def start_run(spark: SparkSession, run_record: str, run_id: str, source: str, target: str) -> None:
    maintenance.insert_rows(
        spark,
        run_record,
        [{"run_id": run_id, "source": source, "target": target, "status": "started", "started_at": _now()}],
    )


def finish_run(spark: SparkSession, run_record: str, run_id: str, rows_written: int) -> None:
    maintenance.update_where(
        spark,
        run_record,
        {"run_id": run_id},
        {"status": "complete", "rows_written": rows_written, "ended_at": _now()},
    )


def stamped_append(
    spark: SparkSession, source: DataFrame, target: str, run_record: str, source_name: str = "frame"
) -> str:
    """Append ``source`` to the stored ``target`` with a fresh run id; returns the id.

    The run is recorded as started before writing and complete, with the
    rows written counted during the write, afterwards.
    """
    run_id = new_run_id()
    start_run(spark, run_record, run_id, source_name, target)
    stamped, written = maintenance.count_affected(stamp_run_id(source, run_id))
    maintenance.append_frame(spark, target, stamped)
    finish_run(spark, run_record, run_id, written())
    return run_id


def restart_failed_load(
    spark: SparkSession, source: DataFrame, target: str, run_record: str, failed_run_id: str
) -> str:
    """Remove the failed run's rows from ``target`` and load ``source`` again.

    The failed run must be in the run record and not complete.  Rows of other
    runs stay untouched.  Returns the new run id.
    """
    runs = spark.table(run_record).where(F.col("run_id") == failed_run_id).collect()
    if not runs:
        raise ValueError(f"run {failed_run_id} is not in the run record")
    if any(r.status == "complete" for r in runs):
        raise ValueError(f"run {failed_run_id} completed; nothing to restart")
    maintenance.delete_where(spark, target, {"run_id": failed_run_id})
    maintenance.update_where(spark, run_record, {"run_id": failed_run_id}, {"status": "failed", "ended_at": _now()})
    return stamped_append(spark, source, target, run_record, runs[0].source)


def copy_tables(spark: SparkSession, sources: Sequence[DataFrame], target: str) -> int:
    """Append several source tables to one stored target in a single write; returns rows added.

    Sources align to the target by column name; columns a source lacks are
    NULL.  One append job means the copy commits as a unit.
    """
    if not sources:
        return 0
    combined = sources[0]
    for df in sources[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    counted, added = maintenance.count_affected(combined)
    maintenance.append_frame(spark, target, counted)
    return added()
