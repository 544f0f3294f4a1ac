"""Continuous ingestion of landed feed files, and continuous upserts into the employee table.

Both jobs read a landing folder of Parquet files holding feed lines
(``file_name``, ``line_no``, ``line``, ``received_at``) as a file stream.
Progress lives in a checkpoint folder, so a stopped job resumes with the
files it has not yet committed.  Each micro-batch is written idempotently:
lines whose ``(file_name, line_no)`` is already stored are dropped before
writing, so a batch replayed after a failure, or a file landed twice, adds
nothing.  Stored outputs are partitioned by landing date, and the
already-stored check reads only the dates a batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.change_merge import LINE_KEY, MergeTarget, merge_lines, unseen_lines
from tessera.sources import feed
from tessera.workspace import materialize

FEED_LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"


def _stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    records: str,
    quarantine: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest landed feed files into typed records and a quarantine until the landing is drained.

    Runs with an available-now trigger: it processes what has landed, in
    batches of ``files_per_batch`` files, and stops; start it again to pick
    up newer files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_lines(spark, batch, [records, quarantine])
        parsed = materialize(feed.parse_feed(fresh).withColumn("landed_on", F.to_date("received_at")), "feed_batch")
        parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason").write.mode(
            "append"
        ).partitionBy("landed_on").parquet(quarantine)
        parsed.where(F.col("reason").isNull()).select("landed_on", *feed.FEED_RECORD_COLUMNS).write.mode(
            "append"
        ).partitionBy("landed_on").parquet(records)

    return (
        _stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_employee_upserts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: MergeTarget,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge landed feed lines into a stored merge target, micro-batch by micro-batch.

    Each batch goes through the same merge as the batch job, so late changes
    still land in change order and the final table equals the batch merge.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_lines(spark, batch, target)

    return (
        _stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
