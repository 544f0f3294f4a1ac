"""Erasing people from every table that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import merge
from tessera.operators.table_set import TableSet
from tessera.plans.change_merge import merge_lines, start_merge_target
from tessera.sources import extract, feed
from tessera.sources.tables import load_table
from tessera.workspace import discard, materialize, materialized_folder

# Reasons for which a feed line has no readable id.
NO_ID = ["blank_line", "malformed_json", "not_an_object", "missing_emp_id", "bad_emp_id"]
SOURCES = ("employees", "feed_lines", "extract_lines")


def extract_line_id(line: Column) -> Column:
    """The whole number in the first field of an extract line; NULL if it holds anything else."""
    first = F.trim(F.get(extract.split_fields(line), 0))
    return F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("bigint"))


def _with_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with the id that a row belongs to as ``__id``; it is NULL where a line has none."""
    feed_lines, extract_lines = tables["feed_lines"], tables["extract_lines"]
    read = feed.parse_feed(feed_lines)
    readable = F.when(~F.coalesce(F.col("reason"), F.lit("")).isin(NO_ID), F.col("emp_id"))
    return {
        "employees": tables["employees"].withColumn("__id", F.col("emp_id")),
        "feed_lines": read.select(*feed_lines.columns, readable.alias("__id")),
        "extract_lines": extract_lines.withColumn("__id", F.when(F.col("line_no") > 0, extract_line_id(F.col("line")))),
    }


def deleted_employees(spark: SparkSession, employees: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The ids that valid changes name and that are gone once all changes are applied."""
    target = start_merge_target(spark, employees, "emp_id", "employees_merged")
    merge_lines(spark, feed_lines, target)
    return merge.deleted_keys(spark.table(target.state), "emp_id")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``__id`` isn't in ``gone``; those without an id stay out of the join, where they would meet in one task."""
    known = F.col("__id").isNotNull()
    return rows.where(known).join(gone, "__id", "left_anti").unionByName(rows.where(~known))


def erase_employees(tables: TableSet) -> DataFrame:
    """Remove every row of deleted employees from a set's tables; returns what was removed for each.

    The set holds ``employees``, ``feed_lines`` and ``extract_lines``.  All
    three change at once or not at all, so a job that stops can be repeated.
    Along with them the set gets ``unreadable_lines``: the lines that aren't
    blank but whose id can't be read, for someone to look through.  Earlier versions
    of the set still hold the erased rows; delete their folders once no job reads them.
    """
    current = tables.read()
    spark = tables.spark
    erased = materialize(deleted_employees(spark, current["employees"], current["feed_lines"]), "erased_ids")
    # Lines are read for their ids once; the folders go when the new versions are complete.
    identified = {name: materialize(rows, f"{name}_ids") for name, rows in _with_ids(current).items()}
    gone = erased.select(F.col("emp_id").alias("__id"))
    kept = {name: _without(rows, gone).select(*current[name].columns) for name, rows in identified.items()}
    unread = [
        identified[name]
        .where(F.col("__id").isNull() & (F.trim("line") != "") & (F.lit(name == "feed_lines") | (F.col("line_no") > 0)))
        .select(F.lit(name).alias("table_name"), "file_name", "line_no", "line")
        for name in SOURCES[1:]
    ]
    counts = [identified[name].select("__id", *[F.lit(int(name == n)).alias(n) for n in SOURCES]) for name in SOURCES]
    removed = (
        erased.select(F.col("emp_id").alias("__id"), *[F.lit(0).alias(n) for n in SOURCES])
        .unionByName(counts[0].unionByName(counts[1]).unionByName(counts[2]).join(gone, "__id", "left_semi"))
        .groupBy(F.col("__id").alias("emp_id"))
        .agg(*[F.sum(n).alias(f"{n.removesuffix('_lines')}_rows") for n in SOURCES])
    )
    report = materialize(removed, "erased_rows")
    used = [materialized_folder(rows) for rows in identified.values()]
    tables.replace(kept | {"unreadable_lines": unread[0].unionByName(unread[1])})
    for folder in filter(None, used):
        discard(spark, folder)
    return report


def erase_deleted_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per deleted employee from the employee table and the landed files."""
    return erase_employees(TableSet.create(spark, {name: load_table(spark, data_dir, name) for name in SOURCES}))
