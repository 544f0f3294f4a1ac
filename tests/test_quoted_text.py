"""Quoted text read in many parts equals the text as it was written, wherever the file is cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.sources.quoted_text import ingest_quoted, quoted_records, read_quoted

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("tail", StringType())])


def field(value) -> str:
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or any(c in text for c in '\t"\r\n') else text


@pytest.fixture(scope="module")
def written(tmp_path_factory):
    """A file of made-up records, and what reading it must give."""
    rng = random.Random(8)
    pieces = ['"', '""', "\n", "\n\n", "\r", "\r\n", "\t", " ", "a", "bc", "é", "漢", "\\", "\\N", ",", "'"]
    texts = [None, "", " ", "\n", '"', '\n"\n', "x" * 3000, "l\n" * 900]
    texts += ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(400)]
    content, rows, line = "id\ttext\ttail\n", [], 2
    for n, text in enumerate(texts):
        row = (n, text, rng.choice([None, "", "end", 'e"n\nd']))
        record = "\t".join(map(field, row)) + "\n"
        rows.append((line, *row))
        content += record
        line += record.count("\n")
    path = tmp_path_factory.mktemp("quoted") / "export.tsv"
    path.write_bytes(content.encode())
    return str(path), rows


@pytest.mark.parametrize("size", [700, 5000, 1 << 27])
def test_records_do_not_depend_on_where_the_file_is_cut(spark, written, size):
    path, rows = written
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        assert size > 5000 or spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in read_quoted(spark, path, SCHEMA).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == rows


def test_stored_records_and_empty_files(spark, written, tmp_path):
    path, rows = written
    assert spark.table(ingest_quoted(spark, path, SCHEMA, "export")).count() == len(rows)
    (tmp_path / "empty.tsv").write_text("")
    (tmp_path / "header.tsv").write_text("id\ttext\ttail\n")
    assert quoted_records(spark, str(tmp_path / "empty.tsv")).count() == 0
    assert read_quoted(spark, str(tmp_path / "header.tsv"), SCHEMA).count() == 0
