"""Cutting large JSON-lines and tab-separated files into files of about N records.

Records are copied as their original text, so every field, explicit null,
nested value and JSON-inside-a-string survives byte for byte.  The default
mode counts records once and deals them round-robin over
``ceil(records / n)`` partitions, one file each; strict mode writes in a
single pass with Spark's per-file record cap and no count or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.maintenance import count_affected
from tessera.operators.relational import evaluate_once
from tessera.sources.extract import EXTRACT_FIELDS, split_fields
from tessera.sources.feed import parse_whole_json
from tessera.sources.files import numbered_lines
from tessera.workspace import materialize

BLANK = r"^\s*$"
JSON_LINES_SCHEMA = "file_name string, line_no bigint, line string, is_record boolean, malformed boolean"


@dataclass(frozen=True)
class SplitReport:
    records_in: int
    rejected: int
    files: int
    records_out: int
    max_file_records: int
    record_schema: str | None = None


def plan_chunks(records: int, records_per_file: int) -> int:
    """Files needed for ``records`` at ``records_per_file`` each: ``ceil(records / n)``, at least 1."""
    if records_per_file <= 0:
        raise ValueError("records_per_file must be positive")
    return max(1, -(-records // records_per_file))


def _files_written(spark: SparkSession, target: str, headers: int = 0) -> tuple[int, int, int]:
    """(files holding records, records, largest file) of a written folder; blank lines are records too."""
    written = spark.read.text(target).select(F.col("_metadata.file_path").alias("f"))
    per_file = written.groupBy("f").agg((F.count(F.lit(1)) - headers).alias("n"))
    row = per_file.agg(F.count(F.lit(1)), F.sum("n"), F.max("n")).first()
    return int(row[0]), int(row[1] or 0), int(row[2] or 0)


def json_records(spark: SparkSession, source: str) -> DataFrame:
    """Numbered lines of JSON-lines files with ``is_record`` / ``malformed`` flags.

    Blank lines are no records; a non-blank line that is not a JSON object is
    malformed.
    """
    lines = numbered_lines(spark, source)
    return evaluate_once(lines.select("file_name", "line_no", "line", *_record_flags(F.col("line"))))


def _record_flags(line: Column) -> list[Column]:
    """``is_record`` and ``malformed`` for a JSON-lines line; blank lines are neither."""
    v = parse_whole_json(line)
    blank = line.rlike(BLANK)
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    return [(~blank & is_object).alias("is_record"), (~blank & ~is_object).alias("malformed")]


def split_json(
    spark: SparkSession,
    source: str,
    target: str,
    records_per_file: int,
    quarantine: str,
    strict: bool = False,
) -> SplitReport:
    """Rewrite JSON-lines ``source`` as files of about ``records_per_file`` records.

    Malformed lines go to ``quarantine`` with file name and line number.  The
    default counts once, inferring the records' schema in the same pass, and
    writes ``ceil(records / n)`` files (at least 1); ``strict=True`` caps
    every file at ``n`` records in one pass with no count first.
    """
    if records_per_file <= 0:
        raise ValueError("records_per_file must be positive")
    if strict:
        # Records go straight from the text scan to capped files: no count, no shuffle.
        text = spark.read.text(source)
        flagged = evaluate_once(text.select("value", *_record_flags(F.col("value"))))
        counted, seen = count_affected(flagged, F.col("is_record"))
        refused, malformed = count_affected(counted, F.col("malformed"))
        refused.where("is_record").select("value").write.mode("errorifexists").option(
            "maxRecordsPerFile", records_per_file
        ).text(target)
        records_in, rejected = seen(), malformed()
        bad = json_records(spark, source) if rejected else spark.createDataFrame([], JSON_LINES_SCHEMA)
        bad.where("malformed").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(quarantine)
        files, out, biggest = _files_written(spark, target)
        return SplitReport(records_in, rejected, files, out, biggest)
    lines = materialize(json_records(spark, source), "json_lines")
    lines.where("malformed").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(quarantine)
    records = lines.where("is_record").select(F.col("line").alias("value"))
    # One pass counts records and malformed lines and infers the records' schema.
    counts = lines.agg(
        F.count_if("is_record").alias("r"),
        F.count_if("malformed").alias("m"),
        F.schema_of_variant_agg(F.when(F.col("is_record"), F.try_parse_json(F.col("line")))).alias("s"),
    ).first()
    records_in, rejected = int(counts["r"]), int(counts["m"])
    files = plan_chunks(records_in, records_per_file)
    records.repartition(files).write.mode("errorifexists").text(target)
    written, out, biggest = _files_written(spark, target)
    return SplitReport(records_in, rejected, files, out, biggest, counts["s"])


def split_delimited(
    spark: SparkSession,
    source: str,
    target: str,
    records_per_file: int,
    fields: list[str] = EXTRACT_FIELDS,
) -> SplitReport:
    """Rewrite landed tab-separated files as ``ceil(rows / n)`` files, each with one header.

    The first line of each landed file is its header (any case); data lines
    are mapped to ``fields`` by that header and written as text, field by
    field: empty fields, ``\\N``, quotes and trailing blanks unchanged, a
    carriage return before the line end dropped, missing trailing fields
    empty.  Quoting is switched off so no field is altered on the way out.
    """
    if records_per_file <= 0:
        raise ValueError("records_per_file must be positive")
    lines = numbered_lines(spark, source)
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda x: F.lower(F.trim(x))).alias("__header")
    )
    data = lines.where(F.col("line_no") > 1).join(header, "file_name", "left").withColumn(
        "__f", split_fields(F.col("line"))
    )
    mapped = data.select(
        *[
            F.coalesce(
                F.try_element_at(F.col("__f"), F.array_position(F.col("__header"), f).cast("int")), F.lit("")
            ).alias(f)
            for f in fields
        ]
    )
    mapped = materialize(mapped, "delimited_rows")
    rows_in = mapped.count()
    files = plan_chunks(rows_in, records_per_file)
    (
        mapped.repartition(files)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(target)
    )
    written, out, biggest = _files_written(spark, target, headers=1)
    return SplitReport(rows_in, 0, files, out, biggest)
