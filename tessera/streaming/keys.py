"""Continuous answers to key lookup requests.

Requests land as Parquet files in a folder; the job reads them as a file
stream, answers each against the fixed keyring (a stream-static join) and
appends the answers to a Parquet sink.  The sink and the checkpoint together
give exactly-once output: after a stop, a restart continues with the files
not yet committed and never writes a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.lookup import lookup_with_status

REQUEST_SCHEMA = "request_id bigint, code int, kind string, requested_at timestamp_ntz"


def start_key_lookup(
    spark: SparkSession,
    landing: str,
    keyring: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Answer requests landed so far (available-now trigger), appending to ``output``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    answers = lookup_with_status(reader.parquet(landing), keyring)
    return (
        answers.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
