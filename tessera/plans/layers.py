"""Raw, stage, cleansed and semantic layers of employee data, each written from the one before.

* raw: the landed feed lines, extract lines and employee table, copied as they are;
* stage: typed feed records and extract rows, with their quarantines;
* cleansed: one row per person id: the employee table after the feed, plus
  extract-only ids (their latest converted line), with normalized email and
  identity number and out-of-range salaries and birth dates set to NULL;
* semantic: per occupation, headcount, salary figures and contact coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import merge
from tessera.operators.pii import normalized_email, normalized_ssn
from tessera.sources import extract, feed
from tessera.sources.tables import load_table
from tessera.workspace import new_folder


def _write(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def build_layers(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Write all four layers under ``root``; returns each layer's tables as read back."""
    raw = {
        name: _write(load_table(spark, data_dir, name), f"{root}/raw/{name}")
        for name in ["feed_lines", "extract_lines", "employees"]
    }
    parsed_feed = feed.parse_feed(feed.distinct_lines(raw["feed_lines"]))
    parsed_extract = extract.parse_extract(raw["extract_lines"].distinct())
    stage = {
        "feed_records": _write(parsed_feed.where(F.col("reason").isNull()).drop("line", "reason"), f"{root}/stage/feed_records"),
        "feed_quarantine": _write(feed.quarantined(parsed_feed), f"{root}/stage/feed_quarantine"),
        "extract_rows": _write(extract.converted(parsed_extract), f"{root}/stage/extract_rows"),
        "extract_quarantine": _write(extract.rejected(parsed_extract), f"{root}/stage/extract_quarantine"),
        "employees": _write(raw["employees"], f"{root}/stage/employees"),
    }
    current = merge.apply_changes(stage["employees"], stage["feed_records"], "emp_id").withColumn(
        "source", F.lit("employees")
    )
    fields = [c for c in current.columns if c not in ("emp_id", "source")]
    # The latest line per id: a max over structs, combined map-side for busy ids.
    legacy = (
        stage["extract_rows"]
        .where(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(F.max(F.struct("file_name", "line_no", *fields)).alias("__l"))
        .join(current.select("emp_id"), "emp_id", "left_anti")
        .select("emp_id", *[F.col(f"__l.{c}").alias(c) for c in fields])
        .withColumn("source", F.lit("extract"))
    )
    people = current.unionByName(legacy)
    salary_ok = F.col("salary").between(30_000, 120_000)
    dob_ok = F.col("dob").between(F.add_months(F.lit("2026-06-30").cast("date"), -360), F.lit("2026-06-30").cast("date"))
    cleansed = _write(
        people.select(
            "emp_id",
            F.trim("first_name").alias("first_name"),
            F.trim("last_name").alias("last_name"),
            F.trim("occupation").alias("occupation"),
            normalized_email(F.col("email")).alias("email"),
            normalized_ssn(F.col("ssn")).alias("ssn"),
            F.when(salary_ok, F.col("salary")).alias("salary"),
            F.when(dob_ok, F.col("dob")).alias("dob"),
            "source",
        ),
        f"{root}/cleansed/people",
    )
    semantic = _write(
        cleansed.groupBy("occupation").agg(
            F.count(F.lit(1)).alias("headcount"),
            F.count("salary").alias("with_salary"),
            F.min("salary").alias("salary_min"),
            F.avg("salary").alias("salary_avg"),
            F.max("salary").alias("salary_max"),
            F.count("email").alias("with_email"),
            F.count_if(F.col("source") == "extract").alias("legacy_only"),
        ),
        f"{root}/semantic/occupation_summary",
    )
    return {"raw": raw, "stage": stage, "cleansed": cleansed, "semantic": semantic}


def layered_raw_to_semantic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The semantic layer: per occupation headcount, salary range and contact coverage."""
    return build_layers(spark, data_dir, new_folder(spark, "layers"))["semantic"]
