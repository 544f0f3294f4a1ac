"""SQL jobs, quality rules, external functions, employee jobs and personal-data checks."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck
from tessera.functions.external import register_function
from tessera.functions.sql import run_script, run_sql
from tessera.operators import pii
from tessera.operators.quality import QualityRulesFailed, check_rules
from tessera.plans import employees as E
from tessera.plans import sql_jobs as Q
from tessera.sources.tables import load_table
from tessera.workspace import new_folder


def test_parameters_are_bound_as_values(spark, sf001):
    params = {"env_parameters": load_table(spark, sf001, "env_parameters")}
    assert run_sql(spark, Q.SYSTEM_ROWS_QUERY, {"sys": "x' OR '1'='1"}, params).count() == 0
    assert run_sql(spark, Q.SYSTEM_ROWS_QUERY, {"sys": "LEDGER_CORE"}, params).count() > 0


def test_script_returns_last_result(spark):
    out = run_script(spark, "DECLARE n INT DEFAULT :n; SELECT n * 2 AS twice;", {"n": 21})
    assert out.collect()[0].twice == 42


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sql_jobs_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_rows(Q.run_sql_query(spark, path), con, Q.RUN_SQL_QUERY_SQL)
    assert_same_rows(Q.run_sql_script(spark, path), con, Q.RUN_SQL_SCRIPT_SQL)


def test_quality_rules_report_and_rejects(spark, sf001):
    report = {r.rule_id: r for r in Q.quality_rule_run(spark, sf001).collect()}
    rules = {r.rule_id: r for r in load_table(spark, sf001, "dq_rules").collect()}
    con = duck(sf001)
    assert set(report) == {k for k, r in rules.items() if r.active_flag == "Y"}
    for k, row in report.items():
        try:
            expected = con.execute(f"SELECT count(*) FROM ({rules[k].rule_sql})").fetchone()[0]
        except Exception:
            expected = None
        assert row.rejects == expected, rules[k].rule_name
        assert row.passed == (expected == 0)
        assert (row.error is None) == (expected is not None)
        assert row.error_category == (None if row.passed else rules[k].error_category)
    rejects = Q.quality_reject_rows(spark, sf001)
    per_rule = {r.rule_id: r["count"] for r in rejects.groupBy("rule_id").count().collect()}
    assert per_rule == {k: r.rejects for k, r in report.items() if r.rejects}
    sample = json.loads(rejects.where(F.col("target_table") == "employees").first().record)
    assert set(sample) == set(load_table(spark, sf001, "employees").columns)
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2}", sample["dob"]) or sample["dob"] is None


def test_quality_rules_can_fail_the_job_after_reporting(spark, sf001):
    from tessera.sources.tables import register_tables

    register_tables(spark, sf001, ["employees"])
    rules = spark.createDataFrame(
        [(1, "any", "employees", "SELECT * FROM employees", "CAT", "Y")],
        "rule_id bigint, rule_name string, target_table string, rule_sql string, error_category string, active_flag string",
    )
    report_path = new_folder(spark, "report")
    with pytest.raises(QualityRulesFailed):
        check_rules(spark, rules, new_folder(spark, "rejects"), report_path, fail=True)
    assert spark.read.parquet(report_path).count() == 1


def test_external_function_gives_null_on_failure(spark, sf001):
    out = Q.external_function_call(spark, sf001)
    rows = out.collect()
    assert len(rows) == load_table(spark, sf001, "key_requests").count()
    for r in rows:
        assert (r.status == 200) == (r.result is not None)
    register_function(spark, "halve", lambda x: {"half": x / 2} if x else 1 / 0)
    vals = spark.sql("SELECT try_variant_get(try_parse_json(halve_json(v)), '$.half', 'double') AS h FROM VALUES (4), (0), (NULL) AS t(v)").collect()
    assert [r.h for r in vals] == [2.0, None, None]


QUERIES = [
    ("ordered_page_employees", E.ordered_page_employees, E.ORDERED_PAGE_EMPLOYEES_SQL),
    ("fan_out_append", E.fan_out_append, E.FAN_OUT_APPEND_SQL),
    ("run_mapping_specs", E.run_mapping_specs, E.RUN_MAPPING_SPECS_SQL),
    ("read_catalog_table", E.read_catalog_table, E.READ_CATALOG_TABLE_SQL),
    ("pii_format_validation", E.pii_format_validation, E.PII_FORMAT_VALIDATION_SQL),
    ("pii_column_scan", E.pii_column_scan, E.PII_COLUMN_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_employee_jobs_match_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_stamped_load_has_one_v4_run_id(spark, sf001):
    out = E.stamped_load(spark, sf001)
    ids = {r.run_id for r in out.select("run_id").distinct().collect()}
    assert len(ids) == 1
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", ids.pop())
    assert out.drop("run_id").exceptAll(load_table(spark, sf001, "employees")).count() == 0
    assert E.stamped_load(spark, sf001).select("run_id").first()[0] not in ids


def test_sampled_scan_is_close_to_exact(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in E.pii_column_scan(spark, sf001).collect()}
    est = {(r.table_name, r.column_name): r for r in E.sampled_pii_scan(spark, sf001).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        if e.non_null:
            assert abs(est[k].ssn_share - e.ssn_like / e.non_null) <= 0.01
            assert abs(est[k].email_share - e.email_like / e.non_null) <= 0.01


def test_sample_size_bound():
    assert pii.sample_size(0.01, 0.99) == 26492


def test_synthetic_employees_shape_and_determinism(spark, sf001):
    out = E.synthetic_employees(spark, sf001)
    emp = load_table(spark, sf001, "employees")
    n = emp.count()
    rows = out.collect()
    assert len(rows) == n and len({r.emp_id for r in rows}) == n and min(r.emp_id for r in rows) == 1
    assert all(30_000 <= r.salary <= 120_000 for r in rows)
    import datetime as dt

    assert all(dt.date(1996, 7, 8) <= r.dob <= dt.date(2026, 6, 30) for r in rows)
    assert all(re.fullmatch(r"\d{3}-\d{2}-\d{4}", r.ssn) and "@" in r.email for r in rows)
    firsts = {r.first_name for r in emp.select("first_name").distinct().collect()}
    assert {r.first_name for r in rows} <= firsts
    again = E.synthetic_employees(spark, sf001)
    assert out.exceptAll(again).count() == 0


def test_reject_records_parse_back_to_table_rows(spark, sf001):
    rejects = Q.quality_reject_rows(spark, sf001)
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    for rule_id, table in [tuple(r) for r in rejects.select("rule_id", "target_table").distinct().collect()]:
        source = load_table(spark, sf001, table)
        recs = rejects.where(F.col("rule_id") == rule_id)
        parsed = recs.select(F.from_json("record", source.schema, options).alias("r")).select("r.*")
        assert parsed.exceptAll(source).count() == 0
        if table == "env_parameters":
            stamp = recs.select(F.get_json_object("record", "$.updated_timestamp").alias("t")).where("t IS NOT NULL").first().t
            assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}", stamp)


def test_table_names_bind_through_identifier(spark, sf001):
    tables = {"env_parameters": load_table(spark, sf001, "env_parameters")}
    out = run_sql(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t)", {"t": "env_parameters"}, tables)
    assert out.first().n == tables["env_parameters"].count()


def test_sample_is_sized_by_filled_values(spark):
    # One value in fifty; made up for this test.
    df = spark.range(0, 2_000_000, 1, 4).select(F.when(F.col("id") % 50 == 0, F.lit("a@b.example")).alias("rare"), F.lit("x").alias("full"))
    rare = pii.sampled_scan(df, "t").where("column_name = 'rare'").first()
    assert rare.sampled_rows / 50 >= pii.sample_size(0.01, 0.99)
    assert rare.email_share == 1
