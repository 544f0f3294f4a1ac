"""When two environments last agreed about a value, and which of them has moved since.

States are sets of values, but no set is ever gathered: two sets are equal when
every value is on both sides, which one aggregation tells however many values
or rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import materialize


def drift_origin(
    snapshots: DataFrame, taken_at: str, side: str, sides: tuple[str, str], keys: Sequence[str], value: str
) -> DataFrame:
    """``(*keys, last_agreed, moved)`` for each key whose values differ in the newest month that both sides have.

    A key's state on a side is the set of distinct values that the month's
    snapshots hold, NULL being a value.  ``last_agreed`` is the first day of the latest earlier
    month with equal states, or NULL.  ``moved`` names the side whose newest
    state differs from that one, or ``both``.  Rows without a time are left out.
    """
    left, right = (F.col(side) == s for s in sides)
    month = F.trunc(F.col(taken_at).cast("date"), "month")
    # Whether each value is there, per key, month and side: repeated snapshots and rows collapse in their task.
    held = materialize(
        snapshots.where((left | right) & F.col(taken_at).isNotNull())
        .groupBy(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(value).alias("value"), month.alias("month"))
        .agg(F.max(left).alias("left"), F.max(right).alias("right")),
        "snapshot_values",
    )
    names = [f"k{i}" for i in range(len(keys))]
    newest = held.groupBy("month").agg(F.max("left").alias("l"), F.max("right").alias("r")).where("l AND r").agg(F.max("month")).first()[0]
    same = held.groupBy(*names, "month").agg(F.min(F.col("left") & F.col("right")).alias("same"))
    now = F.col("month") == F.lit(newest)
    differing = (
        same.where(F.col("month") <= F.lit(newest))
        .groupBy(*names)
        .agg(F.max(F.when(F.col("same") & ~now, F.col("month"))).alias("agreed"), F.max(now & ~F.col("same")).alias("differs"))
        .where("differs")
        .select(*[F.col(n).alias(f"d_{n}") for n in names], "agreed")
    )

    def there(flag: str, when: Column) -> Column:
        return F.coalesce(F.max(F.when(when, F.col(flag))), F.lit(False))

    matches = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"d_{n}")) for n in names])
    then = F.col("month") == F.col("agreed")
    per_value = (
        held.join(differing, matches)
        .where(now | then)
        .groupBy(*names, "agreed", "value")
        .agg(there("left", then).alias("before"), there("left", now).alias("left"), there("right", now).alias("right"))
    )
    per_key = per_value.groupBy(*names, "agreed").agg(
        F.max(F.col("left") != F.col("before")).alias("left"), F.max(F.col("right") != F.col("before")).alias("right")
    )
    moved = F.when(F.col("left") & F.col("right"), "both").when(F.col("left"), sides[0]).otherwise(sides[1])
    return per_key.select(
        *[F.col(n).alias(k) for n, k in zip(names, keys)],
        F.col("agreed").alias("last_agreed"),
        F.when(F.col("agreed").isNotNull(), moved).alias("moved"),
    )
