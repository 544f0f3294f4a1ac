"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Expose tables of a folder to SQL under their own names (temp views)."""
    for name in names:
        load_table(spark, folder, name).createOrReplaceTempView(name)
