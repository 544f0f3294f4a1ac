"""The versions that a keyed table went through under a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.merge import before_all_changes, change_order
from tessera.operators.relational import quote


def version_history(table: DataFrame, changes: DataFrame, key: str, changed_at: str = "changed_at") -> DataFrame:
    """Every state a row of ``table`` had, with ``valid_from`` and ``valid_to``.

    ``table`` holds the states before the first change (``valid_from`` NULL);
    ``changes`` are valid change records as for
    :func:`tessera.operators.merge.change_state`.  Of all changes of one
    instant only the last state counts.  A change that alters nothing starts no
    version, a deletion ends one, and a later upsert starts afresh.
    """
    columns = [c for c in table.columns if c != key]

    def event(name: str, has, value) -> Column:
        return F.when(has, F.struct(value.alias("v"))).alias(name)

    before = table.select(
        F.col(quote(key)),
        before_all_changes().alias("__order"),
        F.lit("I").alias("__op"),
        *[event(c, F.lit(True), F.col(quote(c))) for c in columns],
    )
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    later = changes.select(
        F.col(quote(key)),
        change_order().alias("__order"),
        F.col("op").alias("__op"),
        *[
            event(c, F.col(f"has_{c}"), F.col(quote(c)).cast(types[c]))
            if f"has_{c}" in changes.columns
            else event(c, F.lit(False), F.lit(None).cast(types[c]))
            for c in columns
        ],
    )
    in_order = Window.partitionBy(key).orderBy("__order")
    life = Window.partitionBy(key, "__life").orderBy("__order")
    states = (
        before.unionByName(later)
        .withColumn("__life", F.sum(F.when(F.col("__op") == "D", 1).otherwise(0)).over(in_order))
        .select(
            key,
            F.col("__order")[changed_at].alias("valid_from"),
            "__order",
            F.when(
                F.col("__op") != "D",
                F.struct(*[F.last(F.when(F.col("__op") != "D", F.col(quote(c))), ignorenulls=True).over(life)["v"].alias(c) for c in columns]),
            ).alias("__state"),
        )
    )
    following = F.lead(F.struct("valid_from")).over(in_order)
    settled = states.withColumn("__next", following).where(
        F.col("__next").isNull() | ~F.col("__next.valid_from").eqNullSafe(F.col("valid_from"))
    )
    versions = (
        settled.withColumn("__before", F.lag("__state").over(in_order))
        .where(~F.col("__state").eqNullSafe(F.col("__before")))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
    )
    return versions.where(F.col("__state").isNotNull()).select(key, *[F.col("__state")[c].alias(c) for c in columns], "valid_from", "valid_to")


def months_of_versions(versions: DataFrame, first, last) -> DataFrame:
    """Each version once for every month from ``first`` to ``last`` at whose end it holds, as ``month``."""
    month = lambda t: F.trunc(t, "month")
    begins = F.greatest(F.coalesce(month(F.col("valid_from")), F.lit(first)), F.lit(first))
    ends = F.least(F.coalesce(F.add_months(month(F.col("valid_to")), -1), F.lit(last)), F.lit(last))
    held = versions.withColumns({"__begins": begins, "__ends": ends}).where(F.col("__begins") <= F.col("__ends"))
    return held.select("*", F.explode(F.sequence("__begins", "__ends", F.expr("interval 1 month"))).alias("month")).drop("__begins", "__ends")
