"""Select, insert, update, delete and truncate on stored catalog tables.

A stored table is a Parquet table registered in the session catalog.  Updates
and deletes never rewrite a table in place: the new version is written in
full to a fresh folder and only then does the catalog entry switch to it
(``ALTER TABLE ... SET LOCATION``), so readers see the old version or the
complete new one, never a half-written table.  Each operation reports the rows
it affected, counted while the data is written (``DataFrame.observe``) rather
than by a second pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import equals_condition, quote, where_equals
from tessera.workspace import discard, new_folder


# Where the tables that this process stored have their current version.
_CURRENT_FOLDER: dict[str, str] = {}


def count_affected(df: DataFrame, condition=None) -> tuple[DataFrame, Callable[[], int]]:
    """``df`` instrumented to count its rows (or those meeting ``condition``) while an action runs.

    Returns the instrumented frame and a function giving the count once the
    action that consumes the frame has finished; no second pass is needed.
    """
    observed = Observation(f"affected_{uuid.uuid4().hex}")
    measure = F.count(F.lit(1)) if condition is None else F.count_if(F.coalesce(condition, F.lit(False)))
    return df.observe(observed, measure.alias("n")), lambda: int(observed.get["n"])


def create_stored_table(spark: SparkSession, df: DataFrame, name_hint: str) -> str:
    """Write ``df`` to a fresh shared folder and register it; returns the table name."""
    name = f"{name_hint}_{uuid.uuid4().hex[:12]}"
    folder = new_folder(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    spark.sql(f"CREATE TABLE {quote(name)} USING parquet LOCATION '{folder}'")
    _CURRENT_FOLDER[name] = folder
    return name


def replace_table(spark: SparkSession, table: str, new_version: DataFrame) -> None:
    """Write a complete new version of ``table``, point the catalog at it and remove the old version.

    The old files are only removed when this process wrote them.  Frames made
    from the table before have to be made again.
    """
    folder = new_folder(spark, f"{table}_version")
    new_version.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    if table in _CURRENT_FOLDER:
        discard(spark, _CURRENT_FOLDER[table])
    _CURRENT_FOLDER[table] = folder


def _check_condition(df: DataFrame, conditions: Mapping[str, Any], all_rows: bool) -> None:
    unknown = [k for k in conditions if k not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns in condition: {unknown}")
    if not conditions and not all_rows:
        raise ValueError("an empty condition touches every row; pass all_rows=True to mean that")


def select_where(spark: SparkSession, table: str, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows of a stored table matching every ``{column: value}`` pair (NULL matches NULL)."""
    return where_equals(spark.table(table), conditions)


def insert_rows(spark: SparkSession, table: str, records: Sequence[Mapping[str, Any]]) -> int:
    """Append records aligned by column name; columns a record leaves out are NULL.

    A record naming a column the table lacks rejects the whole insert before
    anything is written.  The append is one Spark write job, committed as a
    unit.  Returns the number of rows added.
    """
    target = spark.table(table)
    schema = target.schema
    names = set(schema.fieldNames())
    for record in records:
        unknown = [k for k in record if k not in names]
        if unknown:
            raise ValueError(f"record names columns the table lacks: {unknown}")
    rows = [tuple(record.get(f.name) for f in schema.fields) for record in records]
    new_rows = spark.createDataFrame(rows, schema)
    new_rows.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return len(rows)


def append_frame(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append a DataFrame aligned by column name; absent columns become NULL."""
    target_cols = spark.table(table).columns
    extra = [c for c in df.columns if c not in target_cols]
    if extra:
        raise ValueError(f"frame has columns the table lacks: {extra}")
    aligned = df.select(
        *[F.col(quote(c)) if c in df.columns else F.lit(None).alias(c) for c in target_cols]
    )
    typed = aligned.select(
        *[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields]
    )
    typed.write.insertInto(table)
    spark.catalog.refreshTable(table)


def update_where(
    spark: SparkSession,
    table: str,
    conditions: Mapping[str, Any],
    values: Mapping[str, Any],
    all_rows: bool = False,
) -> int:
    """Set columns to constants on matching rows; returns the rows matched.

    The condition is evaluated once on each row's old values, in the same
    projection that sets the new ones, so it may name the columns it sets.
    """
    current = spark.table(table)
    _check_condition(current, conditions, all_rows)
    unknown = [k for k in values if k not in current.columns]
    if unknown:
        raise ValueError(f"unknown columns to set: {unknown}")
    types = dict((f.name, f.dataType) for f in current.schema.fields)
    cond = equals_condition(conditions)
    updated, matched = count_affected(current.withColumn("__match", cond), F.col("__match"))
    updated = updated.select(
        *[
            F.when(F.col("__match"), F.lit(values[c]).cast(types[c])).otherwise(F.col(quote(c))).alias(c)
            if c in values
            else F.col(quote(c))
            for c in current.columns
        ]
    )
    replace_table(spark, table, updated)
    return matched()


def delete_where(
    spark: SparkSession, table: str, conditions: Mapping[str, Any], all_rows: bool = False
) -> int:
    """Remove rows matching the condition; rows where it is unknown stay.

    The comparison is null-safe, so it is never unknown: a NULL column matches
    only a ``None`` value.  Returns the rows removed.
    """
    current = spark.table(table)
    _check_condition(current, conditions, all_rows)
    cond = equals_condition(conditions)
    counted, removed = count_affected(current, cond)
    replace_table(spark, table, counted.where(~cond))
    return removed()


def delete_matching(spark: SparkSession, table: str, condition) -> int:
    """Remove rows where ``condition`` (a boolean Column) is true; returns the rows removed.

    Rows where the condition is NULL stay.
    """
    hit = F.coalesce(condition, F.lit(False))
    counted, removed = count_affected(spark.table(table), hit)
    replace_table(spark, table, counted.where(~hit))
    return removed()


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row, keeping column names and types."""
    current = spark.table(table)
    replace_table(spark, table, current.limit(0))


def reload_table(spark: SparkSession, table: str, source: DataFrame) -> int:
    """Empty a stored table and load it from a source query; returns rows loaded."""
    truncate_table(spark, table)
    counted, loaded = count_affected(source)
    append_frame(spark, table, counted)
    return loaded()
