"""The landed tab-separated legacy extract.

Each landed file is a set of ``(file_name, line_no, line)`` rows; line 0 is
the file's header, naming the fields in any case.  Data lines are split on
tabs and mapped to fields by their file's header, then converted to the
employee types.  Lines that do not convert are kept with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tessera.operators.relational import evaluate_once

# The declared layout of an extract row, in the employee table's types.
EXTRACT_SCHEMA = StructType(
    [
        StructField("emp_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("occupation", StringType()),
        StructField("email", StringType()),
        StructField("ssn", StringType()),
        StructField("salary", IntegerType()),
        StructField("dob", DateType()),
    ]
)
EXTRACT_FIELDS = [f.name for f in EXTRACT_SCHEMA.fields]
NULL_MARKER = r"\N"
EXTRACT_RECORD_COLUMNS = ["file_name", "line_no", *EXTRACT_FIELDS]
INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def strip_line_end(c: Column) -> Column:
    """Drop a carriage return before the line end."""
    return F.regexp_replace(c, "\r$", "")


def split_fields(c: Column) -> Column:
    """Fields of a line, keeping empty trailing fields."""
    return F.split(strip_line_end(c), "\t", -1)


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, __header)``: each file's lower-cased header fields."""
    return (
        lines.where(F.col("line_no") == 0)
        .distinct()
        .select("file_name", F.transform(split_fields(F.col("line")), lambda x: F.lower(F.trim(x))).alias("__header"))
    )


def _nullable(c: Column) -> Column:
    return F.when((c == "") | (c == NULL_MARKER), F.lit(None)).otherwise(c)


def _trimmed(c: Column) -> Column:
    t = F.trim(c)
    return F.when((t == "") | (t == NULL_MARKER), F.lit(None)).otherwise(t)


def _convert(raw: Column, data_type) -> tuple[Column, Column | None]:
    """(value, text) for one field: text is what had to convert (NULL when nothing had to)."""
    if isinstance(data_type, StringType):
        return _nullable(raw), None
    text = _trimmed(raw)
    if isinstance(data_type, INTEGRAL):
        digits = F.when(text.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+$"), F.regexp_replace(text, ",", "")).otherwise(text)
        return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast(data_type.simpleString())), text
    if isinstance(data_type, DateType):
        iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
        us = F.when(
            text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
            F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2").try_cast("date"),
        )
        return F.coalesce(iso, us), text
    return text.try_cast(data_type.simpleString()), text


def parse_extract(lines: DataFrame, schema: StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Every data line (line_no above 0) typed by ``schema``, with a reason when rejected.

    Fields are split on tabs and mapped to ``schema``'s names through each
    file's header.  An empty field or ``\\N`` is NULL; text fields keep their
    text as it is; integral fields ignore outer blanks and thousands commas;
    dates are ``yyyy-MM-dd`` or ``MM/dd/yyyy``.  A line with fewer fields
    than its header, with a non-blank extra field, or with a field that does
    not convert is rejected whole.
    """
    data = lines.where(F.col("line_no") > 0)
    joined = data.join(headers(lines), "file_name", "left").withColumn("__f", split_fields(F.col("line")))
    converted = {}
    for field in schema.fields:
        raw = F.try_element_at(F.col("__f"), F.array_position(F.col("__header"), field.name).cast("int"))
        converted[field.name] = _convert(raw, field.dataType)
    n = F.size(F.col("__f"))
    header_size = F.size(F.col("__header"))
    reason = (
        F.when(F.col("__header").isNull(), F.lit("no_header"))
        .when(n < header_size, F.lit("short_line"))
        .when((n > header_size + 1) | ((n == header_size + 1) & (F.trim(F.element_at("__f", -1)) != "")), F.lit("extra_fields"))
    )
    for name, (value, text) in converted.items():
        if text is not None:
            reason = reason.when(text.isNotNull() & value.isNull(), F.lit(f"bad_{name}"))
    parsed = joined.select(
        "file_name",
        "line_no",
        "line",
        *[value.alias(name) for name, (value, _) in converted.items()],
        reason.alias("reason"),
    )
    return evaluate_once(parsed)


def converted(parsed: DataFrame) -> DataFrame:
    """Lines that convert: file name, line number and the typed fields."""
    fields = [c for c in parsed.columns if c not in ("file_name", "line_no", "line", "reason")]
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *fields)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file name, line number, raw line and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
