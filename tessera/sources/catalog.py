"""Tables registered in the session catalog, scanned by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.relational import quote


def register_parquet_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register Parquet data at ``path`` as ``database.table``; returns the qualified name.

    The table is external: an earlier registration under the same name is
    replaced, and neither replacing nor dropping it touches the data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by its (possibly qualified) name."""
    return spark.table(name)
