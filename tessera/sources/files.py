"""JSON-lines and delimited text files: lossless readers and writers, numbered lines.

Spark's defaults silently alter data in three ways that these functions
avoid: the JSON writer cuts timestamps to milliseconds, the CSV writer trims
outer blanks and escapes quotes with a backslash, and a plain CSV read cannot
tell NULL from an empty string or keep line breaks inside fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.workspace import materialize

# Six fraction digits, so microsecond timestamps survive a text round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# NULL in delimited text: the NUL character, which text values do not hold,
# so that no real value (an empty string, or the text \N) reads back as NULL.
NULL_MARKER = "\u0000"

# Options that make delimited text round-trip exactly: RFC 4180 quote doubling,
# no trimming, NULL as the NUL marker, '' as a quoted empty field.
LOSSLESS_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None, corrupt_column: str | None = None
) -> DataFrame:
    """Read JSON-lines files; without a schema it is inferred from the records.

    Inference sorts fields by name, takes the widest type of each field (text
    wins over numbers) and reads timestamps as text.  With ``corrupt_column``
    malformed lines are kept whole in that column, every other field NULL.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON-lines files, one per partition, keeping microsecond timestamps."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_FORMAT).option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).json(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = "\t",
    header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read delimited text with a header.

    Without a schema every column is text (no type inference).  ``multiline``
    keeps quoted line breaks inside fields; such a file is read by one task,
    so turn it off for files known to hold none.
    """
    reader = spark.read.options(**LOSSLESS_CSV).option("sep", sep).option("header", str(header).lower())
    reader = reader.option("multiLine", str(multiline).lower()).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True, mode: str = "errorifexists") -> None:
    """Write delimited text with a header line per file, losslessly."""
    df.write.mode(mode).options(**LOSSLESS_CSV).option("sep", sep).option("header", str(header).lower()).csv(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``file_name`` and 1-based ``line_no`` in each file.

    A file may be read by several tasks, one per split.  Within a task,
    ``monotonically_increasing_id`` numbers rows consecutively, so a line's
    place in its split is its id minus the split's first id.  A small table
    of per-split first ids and line counts (one row per split, built by a
    map-side combined aggregation) gives each split's offset in its file.
    No line is shuffled and no file is read by one task; the split table is
    joined back by adaptive execution, broadcast when its measured size
    allows.  The scan is saved once: a second one could cut the files
    differently when executors have come or gone meanwhile.
    """
    raw = materialize(
        spark.read.text(path).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__mid"),
        ),
        "text_lines",
    )
    splits = raw.groupBy("file_name", "__block").agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "__block", "__first", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset")
    )
    return raw.join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint").alias("line_no"), "line"
    )
