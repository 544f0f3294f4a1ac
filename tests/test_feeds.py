"""Feed and extract ingestion, the change merge and record linkage, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random

import brute_force as bf
import pytest
from pyspark.sql import functions as F
from tessera.plans import feeds as FD
from tessera.sources import extract
from tessera.sources.tables import load_table

LINES = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
T = dt.datetime(2025, 3, 1, 12, 0, 0)

# Made-up feed lines for the test, one per validity rule.
MADE_UP = [
    '{"emp_id": 1, "op": "I", "changed_at": "2025-03-01T10:00:00.000001", "first_name": "Ann", "salary": 50000}',
    '{"emp_id": 1, "op": "U", "changed_at": "2025-03-01T11:00:00.000001", "email": null, "salary": "51000"}',
    '{"emp_id": 2, "op": "u", "changed_at": "2025-03-01T11:00:00.000001"}',
    '{"emp_id": "3", "op": "U", "changed_at": "2025-03-01T11:00:00.000001"}',
    '{"op": "U", "changed_at": "2025-03-01T11:00:00.000001"}',
    '{"emp_id": 4, "op": "U", "changed_at": "2025-03-01 11:00:00.000001"}',
    '{"emp_id": 5, "op": "U", "changed_at": "2025-02-30T11:00:00.000001"}',
    '{"emp_id": 6, "op": "U", "changed_at": "2025-03-01T11:00:00.000001", "salary": "5,000"}',
    '{"emp_id": 7, "op": "U", "changed_at": "2025-03-01T11:00:00.000001", "salary": 12.5}',
    '{"emp_id": 8, "op": "D", "changed_at": "2025-03-01T11:00:00.0000',
    "   ",
    "[1, 2]",
    '{"emp_id": 9, "op": "U", "changed_at": "2025-03-01T11:00:00.000001", "first_name": "Jos\\u00e9", "meta": {"a": [1]}}',
]


def lines_frame(spark, texts, file_name="f1", received_at=T):
    return spark.createDataFrame([(file_name, i + 1, t, received_at) for i, t in enumerate(texts)], LINES)


def _plain_python_records(spark, folder):
    rows = [tuple(r) for r in load_table(spark, folder, "feed_lines").collect()]
    return bf.valid_records(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_ingest_matches_plain_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.file_name, r.line_no): r.asDict() for r in FD.feed_ingest_validated(spark, path).collect()}
    want = {(r["file_name"], r["line_no"]): r for r in _plain_python_records(spark, path)}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for f in ["emp_id", "op", "changed_at", "received_at", *bf.FIELDS]:
            assert g[f] == w.get(f), (k, f, g[f], w.get(f))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_merge_matches_sequential_application(spark, request, folder):
    path = request.getfixturevalue(folder)
    base = {r.emp_id: r.asDict() for r in load_table(spark, path, "employees").collect()}
    want = bf.merge(base, _plain_python_records(spark, path))
    got = {r.emp_id: r.asDict() for r in FD.employee_change_merge(spark, path).collect()}
    assert set(got) == set(want)
    assert all(got[k] == want[k] for k in want)


# Made-up extract lines for the test: one header and lines exercising each conversion rule.
EXTRACT = [
    "emp_id\tfirst_name\tlast_name\toccupation\temail\tssn\tsalary\tdob",
    "1\tAnn\tLee\tClerk\ta@x.io\t123-45-6789\t46,527\t2001-02-03",
    "2\tBo \t\\N\t\t b@x.io\t\t 50000 \t02/03/2001\r",
    "3\tCy\tO'Neil\tClerk\tc@x.io\t1\t1,2,3\t2001-02-03",
    "4\tDi\tDu\tClerk\td@x.io\t1\t500\t2001-02-30",
    "5\tEd\tEl",
    "6\tFi\tFo\tClerk\tf@x.io\t1\t500\t2001-02-03\t ",
    "7\tGa\tGo\tClerk\tg@x.io\t1\t500\t2001-02-03\textra",
    " 8 \tHa\tHo\tClerk\th@x.io\t1\t500\t2001-02-03",
]


def test_extract_conversion_rules(spark):
    rows = [("e1", i, t) for i, t in enumerate(EXTRACT)]
    parsed = {r.line_no: r for r in extract.parse_extract(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).collect()}
    assert parsed[1].reason is None and parsed[1].salary == 46527 and parsed[1].dob == dt.date(2001, 2, 3)
    two = parsed[2]
    assert two.reason is None and two.first_name == "Bo " and two.last_name is None and two.occupation is None
    assert two.email == " b@x.io" and two.ssn is None and two.salary == 50000 and two.dob == dt.date(2001, 2, 3)
    assert parsed[3].reason == "bad_salary" and parsed[4].reason == "bad_dob" and parsed[5].reason == "short_line"
    assert parsed[6].reason is None and parsed[7].reason == "extra_fields"
    assert parsed[8].reason is None and parsed[8].emp_id == 8 and parsed[3].last_name == "O'Neil"


def test_upper_case_header_maps_fields(spark):
    rows = [("e2", 0, EXTRACT[0].upper()), ("e2", 1, EXTRACT[1])]
    out = extract.parse_extract(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).first()
    assert out.reason is None and out.first_name == "Ann"


def test_copy_sources_keeps_repeats(spark, sf001):
    out = FD.copy_sources_append(spark, sf001)
    lines = load_table(spark, sf001, "extract_lines")
    converted = extract.converted(extract.parse_extract(lines)).count()
    assert out.count() == load_table(spark, sf001, "employees").count() + converted


def test_source_reconcile_classes(spark, sf001):
    out = {r.emp_id: r for r in FD.employee_source_reconcile(spark, sf001).collect()}
    emp = {r.emp_id: r.asDict() for r in load_table(spark, sf001, "employees").collect()}
    legacy = {}
    for r in FD.converted_extract(spark, sf001).collect():
        if r.emp_id is not None:
            legacy.setdefault(r.emp_id, set()).add(tuple(r[c] for c in FD.COMPARED_FIELDS))
    for k in set(emp) | set(legacy):
        if k not in legacy:
            want = ("only_employees", None)
        elif k not in emp:
            want = ("only_extract", None)
        elif len(legacy[k]) > 1:
            want = ("ambiguous", None)
        else:
            (row,) = legacy[k]
            diff = [c for c, v in zip(FD.COMPARED_FIELDS, row) if emp[k][c] != v]
            want = ("differs", diff) if diff else None
        got = (out[k].status, out[k].differing_columns) if k in out else None
        assert got == want, (k, got, want)


def test_entity_resolution_matches_union_find(spark, sf001):
    got = {r.record_id: r.cluster_id for r in FD.employee_entity_resolution(spark, sf001).collect()}
    from tessera.operators.pii import normalized_email, normalized_ssn

    emp = load_table(spark, sf001, "employees").select(
        F.concat(F.lit("employees:"), F.col("emp_id").cast("string")).alias("r"), "emp_id",
        normalized_ssn(F.col("ssn")).alias("s"), normalized_email(F.col("email")).alias("e"))
    leg = FD.converted_extract(spark, sf001).select(
        F.concat(F.lit("extract:"), "file_name", F.lit(":"), F.col("line_no").cast("string")).alias("r"), "emp_id",
        normalized_ssn(F.col("ssn")).alias("s"), normalized_email(F.col("email")).alias("e"))
    recs = emp.unionByName(leg).collect()
    nodes, edges = [r.r for r in recs], []
    for r in recs:
        for tag, v in (("id", r.emp_id), ("ssn", r.s), ("email", r.e)):
            if v is not None:
                nodes.append(f"~{tag}:{v}")
                edges.append((r.r, f"~{tag}:{v}"))
    comp = bf.components(set(nodes), edges)
    smallest = {}
    for r in recs:
        smallest.setdefault(comp[r.r], []).append(r.r)
    want = {r.r: min(smallest[comp[r.r]]) for r in recs}
    assert got == want


def test_lag_quantiles_within_rank_error(spark, sf001):
    out = {r.op: r for r in FD.approx_feed_lag_quantiles(spark, sf001).collect()}
    recs = _plain_python_records(spark, sf001)
    for op in ("I", "U", "D"):
        delays = sorted((r["received_at"] - r["changed_at"]).total_seconds() for r in recs if r["op"] == op)
        assert out[op].records == len(delays)
        for q, est in ((0.5, out[op].p50), (0.9, out[op].p90), (0.99, out[op].p99)):
            target = q * len(delays)
            low = sum(1 for d in delays if d < est)
            high = sum(1 for d in delays if d <= est)
            assert low - 0.01 * len(delays) <= target <= high + 0.01 * len(delays)


def test_read_json_feed_schema_and_rows(spark, sf001):
    out = FD.read_json_feed(spark, sf001)
    assert out.columns == ["changed_at", "corrupt_record", "email", "emp_id", "first_name", "last_name", "meta", "note",
                           "occupation", "op", "salary", "ssn"]
    assert out.schema["meta"].dataType.simpleString() == "struct<batch:bigint,source:string,tags:array<string>>"
    assert out.schema["salary"].dataType.simpleString() == "string"
    lines = [r.line for r in load_table(spark, sf001, "feed_lines").collect()]
    assert out.count() == sum(1 for t in lines if t.strip())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_jobs_match_sql(spark, request, folder):
    from table_checks import assert_same_rows, duck

    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_rows(FD.feed_ingest_validated(spark, path), con, FD.FEED_INGEST_VALIDATED_SQL)
    out = FD.employee_change_merge(spark, path).select("emp_id", "first_name", "last_name", "occupation", "email", "ssn", "salary", "dob")
    assert_same_rows(out, con, FD.EMPLOYEE_CHANGE_MERGE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_jobs_match_sql(spark, request, folder):
    from table_checks import assert_same_rows, duck

    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_rows(FD.extract_ingest_validated(spark, path), con, FD.EXTRACT_INGEST_VALIDATED_SQL)
    assert_same_rows(FD.copy_sources_append(spark, path), con, FD.COPY_SOURCES_APPEND_SQL)
    assert_same_rows(FD.employee_source_reconcile(spark, path), con, FD.EMPLOYEE_SOURCE_RECONCILE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_entity_resolution_matches_sql(spark, request, folder):
    from table_checks import assert_same_rows, duck

    path = request.getfixturevalue(folder)
    assert_same_rows(FD.employee_entity_resolution(spark, path), duck(path), FD.EMPLOYEE_ENTITY_RESOLUTION_SQL)


def test_layers_are_consistent(spark, sf001):
    from tessera.plans.layers import build_layers
    from tessera.workspace import new_folder

    layers = build_layers(spark, sf001, new_folder(spark, "layers_test"))
    assert layers["raw"]["feed_lines"].count() == load_table(spark, sf001, "feed_lines").count()
    cleansed = layers["cleansed"]
    assert cleansed.count() == cleansed.select("emp_id").distinct().count()
    merged_ids = FD.employee_change_merge(spark, sf001).select("emp_id")
    assert cleansed.where("source = 'employees'").select("emp_id").exceptAll(merged_ids).count() == 0
    total = layers["semantic"].agg(F.sum("headcount")).first()[0]
    assert total == cleansed.count()
    assert cleansed.where("salary < 30000 OR salary > 120000").count() == 0


# Lines made up for this test.
GOOD = '{"emp_id": %d, "op": "I", "changed_at": "2025-03-01T00:00:00.000000", "first_name": "Made up"}'


def test_malformed_lines_can_be_selected_alone(spark, sf001):
    records = FD.read_json_feed(spark, sf001)
    assert records.select("corrupt_record").where("corrupt_record IS NOT NULL").count() > 0
