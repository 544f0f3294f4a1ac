"""Projection, filtering, paging and row-multiplicity helpers.

All functions are plain ``DataFrame -> DataFrame`` transformations built from
Spark's own expressions, so Catalyst can push filters and prune columns into
the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize

# Copies of one row beyond this count are expanded in chunks spread over tasks,
# so a single hot group never lands whole in one task or one array.
COPY_CHUNK = 10_000


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*[F.col(quote(n)) for n in names])


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows satisfying a predicate given as a Column or SQL text."""
    return df.where(condition)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces stay literal."""
    return "`" + name.replace("`", "``") + "`"


def equals_condition(conditions: Mapping[str, Any]) -> Column:
    """AND of null-safe equalities: a ``None`` value matches NULL.

    An empty mapping is the always-true condition.
    """
    parts = [F.col(quote(k)).eqNullSafe(F.lit(v)) for k, v in conditions.items()]
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def where_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows matching every ``{column: value}`` pair, NULL matching NULL."""
    unknown = [k for k in conditions if k not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns in condition: {unknown}")
    return df.where(equals_condition(conditions))


def ordered_page(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int, position: str | None = None
) -> DataFrame:
    """One page of a table ordered by a unique key; offset 0 is a top-k.

    Spark plans this as a ``TakeOrderedAndProject`` holding ``offset + limit``
    rows per task, so the page never needs a global sort of the table.  With
    ``position`` the 1-based place of each row in the full order is added.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must be non-negative")
    keys = [F.col(quote(c)).asc() for c in order_by]
    page = df.orderBy(*keys).offset(offset).limit(limit)
    if position is None:
        return page
    # The page holds at most `limit` rows, so numbering it is a bounded step.
    w = Window.orderBy(*keys)
    return page.select(
        (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias(position), *df.columns
    )


def expand_copies(df: DataFrame, copies: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times and drop the count column.

    Rows of at most ``chunk`` copies are repeated where they are.  Rows with
    more are cut into chunks, which are dealt over all tasks and repeated there:
    a row repeated a billion times is written by many tasks, no array exceeds
    ``chunk`` elements, and only these few chunk rows are shuffled.
    """
    keep = [F.col(quote(c)) for c in df.columns if c != copies]
    n = F.col(quote(copies))
    ordinary = df.where((n > 0) & (n <= chunk)).select(*keep, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("__copy"))
    chunks = df.where(n > chunk).select(
        *keep, n.alias("__n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))).alias("__k")
    )
    parallelism = max(1, df.sparkSession.sparkContext.defaultParallelism)
    spread = chunks.repartition(parallelism, F.xxhash64(*keep, F.col("__k")))
    size = F.least(F.lit(chunk), F.col("__n") - F.col("__k") * chunk).cast("int")
    return ordinary.unionByName(spread.select(*keep, F.explode(F.sequence(F.lit(1), size)).alias("__copy"))).drop("__copy")


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a dense 1-based row number in a total order, without one-task windows.

    The frame is range-partitioned and sorted, each task numbers its own rows,
    and a table of per-partition counts (one row per partition) turns local
    numbers into global ones.  The local numbers are written to the shared
    checkpoint folder once, so both passes read the same values.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local = materialize(
        ranged.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()),
        "numbered_rows",
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's place within its partition in the lower 33 bits.
    within = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__pid",
        (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    # One row per partition: small by construction, so broadcasting is bounded.
    return local.join(F.broadcast(offsets), "__pid").select(
        *[F.col(quote(c)) for c in df.columns], (F.col("__off") + within + 1).cast("bigint").alias(name)
    )


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, even when later filters read them.

    When a filter reads a column defined by an expensive expression (a JSON
    parse, a field split, a chain of regular expressions), Catalyst pushes the
    filter below the projection and inlines the expression into the filter,
    so it runs again for every reference.  Unpacking the row through a
    one-element ``inline`` generator stops that: filters above a generator
    read its output and stay above it.  The step is a narrow, code-generated
    projection with no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(quote(c)) for c in df.columns]))))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted, and Spark's size-based
    join selection (shuffle join, adaptive re-planning) takes over.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
