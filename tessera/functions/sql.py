"""Running SQL text and multi-statement SQL scripts over named tables.

Parameters are always bound as values (``:name`` markers), never pasted into
the text, so a value holding quotes or SQL matches literally.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register(tables: Mapping[str, DataFrame]) -> None:
    """Expose frames to SQL under their names (session temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    query: str,
    params: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one query with named parameters bound as values; returns its rows."""
    register(tables or {})
    return spark.sql(query, args=dict(params or {}))


def run_script(
    spark: SparkSession,
    script: str,
    params: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a ``BEGIN ... END`` SQL script; returns the result of its last statement.

    Scripts stand in for stored procedures and SQL files: they may declare
    variables, create temporary views, loop and branch.  Parameters are bound
    as values inside the script.
    """
    text = script.strip()
    if not text.upper().startswith("BEGIN"):
        text = f"BEGIN\n{text}\nEND"
    register(tables or {})
    return spark.sql(text, args=dict(params or {}))


def run_script_file(
    spark: SparkSession,
    path: str,
    params: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the SQL file at ``path``, on any file system that Spark reads; returns its last statement's rows.

    Statements run in the order of the file, and the first that fails ends the run.
    """
    (text,) = spark.read.text(path, wholetext=True).first()
    return run_script(spark, text, params, tables)
