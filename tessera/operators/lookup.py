"""Key lookup requests answered row by row with a status code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import bounded_broadcast

# The (code, kind) pairs the lookup service accepts.
VALID_PAIRS = [(1, "asymmetric"), (2, "symmetric")]
INVALID_MESSAGE = "Invalid input values."
# Accepted pairs are configuration, so the lookup side is small by construction.
MAX_LOOKUP_ROWS = 10_000


def lookup_with_status(
    requests: DataFrame, keyring: DataFrame, valid_pairs: Sequence[tuple[int, str]] = tuple(VALID_PAIRS)
) -> DataFrame:
    """One answer per request: 200 with the key's metadata for a valid pair, else 400.

    A pair is valid when ``(code, kind)`` equals an accepted pair exactly
    (case and blanks matter; NULL is never valid).  Each request gets its own
    status, so one bad request never changes another's answer.
    """
    spark = requests.sparkSession
    pairs = spark.createDataFrame(list(valid_pairs), "code int, kind string")
    lookup = pairs.join(
        keyring.select("code", "key_alias", "key_kind", "key_bits", "key_state"), "code", "left"
    ).withColumn("__valid", F.lit(True))
    answered = requests.join(bounded_broadcast(lookup, MAX_LOOKUP_ROWS), ["code", "kind"], "left")
    valid = F.col("__valid").isNotNull()
    return answered.select(
        "request_id",
        F.when(valid, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status_code"),
        F.when(valid, F.col("key_alias")).alias("key_alias"),
        F.when(valid, F.col("key_kind")).alias("key_kind"),
        F.when(valid, F.col("key_bits")).cast("int").alias("key_bits"),
        F.when(valid, F.col("key_state")).alias("key_state"),
        F.when(~valid, F.lit(INVALID_MESSAGE)).alias("message"),
    )
