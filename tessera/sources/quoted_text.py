"""Delimited text whose quoted fields hold line breaks, read by many tasks at once.

Whether a line break ends a record depends on all quotes before it, back to
the start of the file.  But each part of a file can only start in one of two
states, inside quotes or outside.  Tasks therefore note for every line where its record
starts in either case.  A table with one row for each part then adds up the
quotes, which settles the states, and the lines of each record are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import maintenance
from tessera.sources.files import LOSSLESS_CSV
from tessera.workspace import materialize

_LINES = "file_name string, part bigint, line string, place bigint, odd boolean, begin_outside bigint, begin_inside bigint"


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part and find where their records begin in both starting states.

    ``place`` counts lines from 0 and ``odd`` tells whether the quotes up to
    the line's end are odd in number.  The begins are places too; -1 stands for a
    record that began in an earlier part.
    """
    current, place, odd, begins = None, 0, 0, [-1, -1]
    for batch in batches:
        keys = list(zip(batch.column("file_name").to_pylist(), batch.column("part").to_pylist()))
        quotes = pc.count_substring(batch.column("line"), '"').to_numpy(zero_copy_only=False)
        edges = [0, *[n for n in range(1, len(keys)) if keys[n] != keys[n - 1]], len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if keys[a] != current:
                current, place, odd, begins = keys[a], 0, 0, [-1, -1]
            after = (odd + np.cumsum(quotes[a:b])) % 2
            before = np.append(odd, after[:-1])
            places = np.arange(place, place + b - a)
            found = [np.maximum(np.maximum.accumulate(np.where(before == state, places, -1)), begins[state]) for state in (0, 1)]
            columns = [*[batch.column(n)[a:b] for n in ("file_name", "part", "line")], *map(pa.array, (places, after == 1, *found))]
            yield pa.RecordBatch.from_arrays(columns, ["file_name", "part", "line", "place", "odd", "begin_outside", "begin_inside"])
            place, odd, begins = place + b - a, int(after[-1]), [int(f[-1]) for f in found]


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of text files: ``file_name``, ``first_line`` (from 1) and ``record``, line breaks included.

    Lines end with a line feed; one inside double quotes doesn't end the record.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n")
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))
        .mapInArrow(_places, _LINES),
        "quoted_lines",
    )
    # One row for each part of a file.
    parts = lines.groupBy("file_name", "part").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("odd", "begin_outside", "begin_inside"), "place").alias("last")
    )
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    states = parts.withColumns(
        {
            "lines_before": F.coalesce(F.sum("n").over(before), F.lit(0)),
            "inside": F.coalesce(F.sum(F.col("last.odd").cast("int")).over(before), F.lit(0)) % 2 == 1,
        }
    )
    begin = F.when(F.col("inside"), F.col("last.begin_inside")).otherwise(F.col("last.begin_outside"))
    started = states.withColumn("begin", F.when(begin >= 0, F.col("lines_before") + begin)).select(
        "file_name", "part", "lines_before", "inside", F.max("begin").over(before).alias("begun_before")
    )
    here = F.when(F.col("inside"), F.col("begin_inside")).otherwise(F.col("begin_outside"))
    first = F.when(here >= 0, F.col("lines_before") + here).otherwise(F.col("begun_before")) + 1
    return (
        lines.join(started, ["file_name", "part"])
        .groupBy("file_name", first.cast("bigint").alias("first_line"))
        .agg(F.sort_array(F.collect_list(F.struct((F.col("lines_before") + F.col("place")).alias("n"), "line"))).alias("lines"))
        .select("file_name", "first_line", F.array_join("lines.line", "\n").alias("record"))
    )


def read_quoted(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Typed records with ``first_line``, the line on which each starts; the first record of a file is its header.

    Fields follow the order of ``schema``.  An empty field is NULL, a quoted
    empty one the empty text.  Empty lines between records are left out; a
    record that doesn't fit the schema fails the read.
    """
    options = LOSSLESS_CSV | {"sep": sep, "multiLine": "true", "mode": "FAILFAST"}
    records = quoted_records(spark, path).where((F.col("first_line") > 1) & (F.col("record") != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return records.select("first_line", F.from_csv("record", ddl, options).alias("fields")).select("first_line", "fields.*")


def ingest_quoted(spark: SparkSession, path: str, schema: StructType, name: str) -> str:
    """Store the records of delimited text files as a new table; returns its name."""
    return maintenance.create_stored_table(spark, read_quoted(spark, path, schema), name)
