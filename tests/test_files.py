"""Text round trips, numbered lines, partitioned writes and file splitting."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck

from tessera.operators.split import json_records, split_delimited, split_json
from tessera.plans import files as FL
from tessera.sources.files import numbered_lines
from tessera.sources.tables import load_table
from tessera.workspace import new_folder


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_round_trips_and_partitions_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_rows(FL.write_tsv_roundtrip(spark, path), con, FL.WRITE_TSV_ROUNDTRIP_SQL)
    assert_same_rows(FL.write_json_roundtrip(spark, path), con, FL.WRITE_JSON_ROUNDTRIP_SQL)
    assert_same_rows(FL.write_parameters_partitioned(spark, path), con, FL.WRITE_PARAMETERS_PARTITIONED_SQL)


def test_tricky_text_round_trips(spark):
    # Made-up values for the test: empty, NULL, blanks, quotes, backslashes, the text \N, line breaks.
    values = ["", None, "  pad  ", 'say "hi"', "back\\slash", "\\N", "two\nlines", "tab\there", "é"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    folder = new_folder(spark, "tricky_tsv")
    from tessera.sources.files import read_delimited, write_delimited

    write_delimited(df, folder)
    back = {r.id: r.v for r in read_delimited(spark, folder, schema=df.schema).collect()}
    assert back == dict(enumerate(values))


def test_numbered_lines_across_splits(spark):
    folder = new_folder(spark, "numbered")
    text = "\n".join(f"line {i:05d} " + "x" * (i % 37) for i in range(1, 4001))
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    with open(os.path.join(folder.replace("file:", ""), "big.txt"), "w") as f:
        f.write(text + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        out = numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(out) == 4000
    assert all(int(r.line.split()[1]) == r.line_no for r in out)


def _feed_file(spark, folder_name, lines):
    folder = new_folder(spark, folder_name)
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(folder)
    return folder


def test_split_json_keeps_every_record_exactly(spark, sf001):
    lines = [r.line for r in load_table(spark, sf001, "feed_lines").collect()]
    source = _feed_file(spark, "feed_one_file", lines)
    target, bad = new_folder(spark, "split_out"), new_folder(spark, "split_bad")
    report = split_json(spark, source, target, 700, bad)
    written = [r.value for r in spark.read.text(target).collect()]
    records = [t for t in lines if t.strip() and _is_object(t)]
    assert sorted(written) == sorted(records)
    assert report.records_in == report.records_out == len(records)
    assert report.files == -(-len(records) // 700)
    sizes = [r["count"] for r in spark.read.text(target).groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == report.files and max(sizes) - min(sizes) <= 2
    assert spark.read.parquet(bad).count() == report.rejected == sum(1 for t in lines if t.strip() and not _is_object(t))


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except Exception:
        return False


def test_strict_split_caps_files(spark, sf001):
    lines = [r.line for r in load_table(spark, sf001, "feed_lines").collect()]
    source = _feed_file(spark, "feed_one_file", lines)
    report = split_json(spark, source, new_folder(spark, "strict_out"), 500, new_folder(spark, "strict_bad"), strict=True)
    assert report.max_file_records <= 500
    assert report.files >= -(-report.records_in // 500)
    assert report.records_out == report.records_in


def test_split_of_empty_input(spark):
    source = _feed_file(spark, "empty_feed", ["", "  "])
    report = split_json(spark, source, new_folder(spark, "empty_out"), 10, new_folder(spark, "empty_bad"))
    assert (report.records_in, report.files, report.records_out) == (0, 1, 0)
    with pytest.raises(ValueError):
        split_json(spark, source, new_folder(spark, "x"), 0, new_folder(spark, "y"))


def test_split_delimited_keeps_fields_and_headers(spark):
    folder = new_folder(spark, "landed_tsv")
    root = folder.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    # Made-up landed files for the test, one with an upper-case header.
    with open(os.path.join(root, "a.txt"), "w") as f:
        f.write("emp_id\tfirst_name\tlast_name\toccupation\temail\tssn\tsalary\tdob\n")
        f.write("1\tAn\"n\tO'Lee\t\t\\N\t1\t1,000\t2001-01-01 \r\n2\tBo\tLi\n")
    with open(os.path.join(root, "b.txt"), "w") as f:
        f.write("EMP_ID\tFIRST_NAME\tLAST_NAME\tOCCUPATION\tEMAIL\tSSN\tSALARY\tDOB\n3\tCy\tMo\tX\ty\tz\t5\t2001-01-01\n")
    target = new_folder(spark, "tsv_out")
    report = split_delimited(spark, folder, target, 2)
    assert (report.records_in, report.files, report.records_out) == (3, 2, 3)
    texts = []
    for name in os.listdir(target.replace("file:", "")):
        if name.endswith(".csv"):
            with open(os.path.join(target.replace("file:", ""), name)) as f:
                got = f.read().split("\n")
            assert got[0] == "emp_id\tfirst_name\tlast_name\toccupation\temail\tssn\tsalary\tdob"
            texts += [t for t in got[1:] if t]
    assert sorted(texts) == sorted([
        "1\tAn\"n\tO'Lee\t\t\\N\t1\t1,000\t2001-01-01 ",
        "2\tBo\tLi\t\t\t\t\t",
        "3\tCy\tMo\tX\ty\tz\t5\t2001-01-01",
    ])


def test_json_records_flags(spark):
    # Made-up lines for the test.
    source = _feed_file(spark, "flags", ['{"a": 1}', "", "[1]", "{bad", '{"b": {"c": null}}'])
    flags = {r.line_no: (r.is_record, r.malformed) for r in json_records(spark, source).collect()}
    assert flags == {1: (True, False), 2: (False, False), 3: (False, True), 4: (False, True), 5: (True, False)}


def test_numbered_lines_of_many_small_files(spark):
    folder = new_folder(spark, "numbered_small")
    root = folder.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    for f in range(30):
        with open(os.path.join(root, f"part-{f:02d}.txt"), "w") as fh:
            fh.write("\n".join(f"{f} {i}" for i in range(1, 11 + f)) + "\n")
    out = numbered_lines(spark, folder).collect()
    assert len(out) == sum(10 + f for f in range(30))
    assert all(int(r.line.split()[1]) == r.line_no for r in out)
    assert all(r.file_name.endswith(f"part-{int(r.line.split()[0]):02d}.txt") for r in out)
