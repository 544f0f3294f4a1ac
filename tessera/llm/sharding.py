"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are ordered over range partitions.  Each partition's total size, one row
per partition, gives the offset at which it starts; running sums inside the
partitions then give every row its place in the whole byte range, which is
cut at equal targets.  No task sees more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize


def contiguous_shards(df: DataFrame, shards: int, size: str, order_by: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in each shard).

    Shards follow ``order_by``; a row belongs to the shard that holds the
    middle of its bytes, so a shard misses its target by at most half a row
    at either end.  NULL sizes count as 0; when all sizes are 0, everything
    is in shard 0.  Rows that tie in ``order_by`` take any order among them.
    Input columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    # The last sort key spreads rows that repeat one key over several partitions.
    keyed = df.select(*columns).withColumns(
        {"__size": F.coalesce(F.col(size).cast("bigint"), F.lit(0)), "__tie": F.monotonically_increasing_id()}
    )
    # Saved once, so every later step sees the same partitions.
    rows = materialize(
        keyed.repartitionByRange(*order_by, "__tie").withColumn("__part", F.spark_partition_id()), "shard_sizes"
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        rows.groupBy("__part")
        .agg(F.sum("__size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "__part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__rows_before"),
            F.sum("bytes").over(everything).alias("__total"),
        )
    )
    inside = Window.partitionBy("__part").orderBy(*order_by, "__tie")
    start = F.col("__bytes_before") + F.sum("__size").over(inside) - F.col("__size")
    placed = (
        rows.join(F.broadcast(starts), "__part")  # one row per partition
        .withColumn("__row", F.col("__rows_before") + F.row_number().over(inside) - 1)
        .withColumn("__double_middle", 2 * start + F.col("__size"))
        .withColumn(
            "shard",
            F.when(F.col("__total") == 0, 0)
            .otherwise(F.least(F.lit(shards - 1), F.expr(f"(__double_middle * {int(shards)}) div (2 * __total)")))
            .cast("int"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        *columns, "shard", (F.col("__row") - F.col("__first")).cast("bigint").alias("slot")
    )
