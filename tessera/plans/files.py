"""File jobs: lossless text round trips, partitioned writes and file splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.split import SplitReport, split_delimited, split_json
from tessera.sources.files import read_delimited, read_json, write_delimited, write_json
from tessera.sources.tables import load_table
from tessera.workspace import new_folder

RECORDS_PER_FILE = 5_000


def write_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter table written as tab-separated files with headers and read back."""
    params = load_table(spark, data_dir, "env_parameters")
    folder = new_folder(spark, "env_parameters_tsv")
    write_delimited(params, folder)
    return read_delimited(spark, folder, schema=params.schema)


def write_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object listing written as JSON-lines files and read back with its schema."""
    listing = load_table(spark, data_dir, "catalog_listing")
    folder = new_folder(spark, "catalog_listing_json")
    write_json(listing, folder)
    return read_json(spark, folder, schema=listing.schema)


def write_partitioned(df: DataFrame, folder: str, columns: list[str]) -> None:
    """Write ``df`` with one sub-folder per distinct value combination of ``columns``.

    A rebalance on those columns clusters rows so each task writes few
    folders, while adaptive execution splits the partition of a hot value
    (one system holding a third of the rows) over several tasks and merges
    tiny ones.  Spark escapes characters that folder names cannot hold and
    reads recover the exact values, so names differing only in case stay
    apart.
    """
    df.hint("rebalance", *columns).write.mode("errorifexists").partitionBy(*columns).parquet(folder)


def write_parameters_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored per env and system sub-folder, counted from the written folders."""
    params = load_table(spark, data_dir, "env_parameters")
    folder = new_folder(spark, "env_parameters_by_system")
    write_partitioned(params, folder, ["env", "system_name"])
    stored = spark.read.schema(params.schema).option("basePath", folder).parquet(folder)
    return stored.groupBy("env", "system_name").agg(F.count(F.lit(1)).alias("rows"))


def split_report(spark: SparkSession, report: SplitReport, columns: list[str]) -> DataFrame:
    """One report row of a split run with the chosen counters, typed."""
    types = {"records_in": "bigint", "rejected": "bigint", "files": "int", "records_out": "bigint",
             "max_file_records": "int", "rows_in": "bigint", "rows_out": "bigint"}
    values = {
        "records_in": report.records_in,
        "rejected": report.rejected,
        "files": report.files,
        "records_out": report.records_out,
        "max_file_records": report.max_file_records,
        "rows_in": report.records_in,
        "rows_out": report.records_out,
    }
    return spark.createDataFrame([tuple(values[c] for c in columns)], ", ".join(f"{c} {types[c]}" for c in columns))


def split_json_file(spark: SparkSession, source: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Split a JSON-lines file into ceil(records / n) files; one report row."""
    report = split_json(
        spark, source, new_folder(spark, "json_split"), records_per_file, new_folder(spark, "json_malformed")
    )
    return split_report(spark, report, ["records_in", "rejected", "files", "records_out"])


def split_json_file_strict(spark: SparkSession, source: str, cap: int = RECORDS_PER_FILE) -> DataFrame:
    """Split a JSON-lines file into files of at most ``cap`` records, in one pass; one report row."""
    report = split_json(
        spark, source, new_folder(spark, "json_split"), cap, new_folder(spark, "json_malformed"), strict=True
    )
    return split_report(spark, report, ["records_in", "records_out", "files", "max_file_records"])


def split_tsv_files(spark: SparkSession, source: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Split landed tab-separated files into ceil(rows / n) files with headers; one report row."""
    report = split_delimited(spark, source, new_folder(spark, "tsv_split"), records_per_file)
    return split_report(spark, report, ["rows_in", "files", "rows_out"])


_PARAMS = "SELECT * FROM env_parameters"

# The round trips give the tables back unchanged.
WRITE_TSV_ROUNDTRIP_SQL = _PARAMS
WRITE_JSON_ROUNDTRIP_SQL = "SELECT * FROM catalog_listing"

# Rows per env and system.
WRITE_PARAMETERS_PARTITIONED_SQL = "SELECT env, system_name, count(*) AS rows FROM env_parameters GROUP BY ALL"
