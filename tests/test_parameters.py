"""Reconciliation of the parameter table: small built cases, laws, and SQL on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck, multiset

from tessera.operators import reconcile
from tessera.operators.relational import expand_copies
from tessera.plans import parameters as P

SCHEMA = "k string, v string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


LEFT = [("a", "1"), ("a", "1"), ("b", "1"), ("c", None), ("d", "1"), ("d", "1"), (None, "x")]
RIGHT = [("a", "1"), ("b", "2"), ("c", None), ("e", "1")]


def test_diff_edge_cases(spark):
    out = reconcile.table_diff(frame(spark, LEFT), frame(spark, RIGHT), ["k", "v"])
    assert multiset(out.collect()) == multiset(
        [
            ("QA", "b", "1"),
            ("UAT", "b", "2"),
            ("QA", "c", None),
            ("UAT", "c", None),
            ("QA", "d", "1"),
            ("QA", "d", "1"),
            ("UAT", "e", "1"),
            ("QA", None, "x"),
        ]
    )


def test_diff_null_safe_edge_cases(spark):
    out = reconcile.table_diff(frame(spark, LEFT), frame(spark, RIGHT), ["k", "v"], null_safe=True)
    assert multiset(out.collect()) == multiset(
        [("QA", "b", "1"), ("UAT", "b", "2"), ("QA", "d", "1"), ("QA", "d", "1"), ("UAT", "e", "1"), ("QA", None, "x")]
    )


def test_diff_laws(spark):
    left, right = frame(spark, LEFT), frame(spark, RIGHT)
    assert reconcile.table_diff(left, left, null_safe=True).count() == 0
    forward = reconcile.table_diff(left, right, labels=("L", "R")).collect()
    swapped = reconcile.table_diff(right, left, labels=("R", "L")).collect()
    assert multiset(forward) == multiset(swapped)
    null_safe = {tuple(r) for r in reconcile.table_diff(left, right, null_safe=True).collect()}
    plain = {tuple(r) for r in forward}
    assert {("QA" if r[0] == "L" else "UAT", *r[1:]) for r in plain} >= null_safe


def test_full_match_multiplies_repeats(spark):
    left = frame(spark, [("a", "1")] * 2 + [("n", None)])
    right = frame(spark, [("a", "1")] * 3 + [("n", None)])
    out = reconcile.full_outer_match(left, right, ["k", "v"], flags=("l", "r")).collect()
    assert sum(1 for r in out if r.l and r.r) == 6
    assert sorted((r.l, r.r) for r in out if r.k == "n") == [(False, True), (True, False)]


def test_expand_copies_of_hot_rows(spark):
    df = spark.createDataFrame([("hot", 25_003), ("cold", 3), ("none", 0)], "k string, n bigint")
    out = expand_copies(df, "n", chunk=1_000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 25_003, "cold": 3}


def test_keyed_changes_classes(spark):
    schema = "k string, v string, w string"
    left = spark.createDataFrame([("same", "1", "x"), ("chg", "1", "x"), ("amb", "1", "x"), ("amb", "2", "x"), ("lonly", "1", None)], schema)
    right = spark.createDataFrame([("same", "1", "x"), ("same", "1", "x"), ("chg", "1", "y"), ("amb", "1", "x"), ("ronly", None, None)], schema)
    out = {r.k: r for r in reconcile.keyed_changes(left, right, ["k"], ["v", "w"], "v", ("l", "r")).collect()}
    assert set(out) == {"chg", "amb", "lonly", "ronly"}
    assert out["chg"].change == "changed" and out["chg"].changed_columns == ["w"]
    assert out["amb"].change == "ambiguous" and out["amb"].l_value is None
    assert out["lonly"].change == "missing_in_r" and out["ronly"].change == "missing_in_l"


def test_checksums_detect_null_position_and_multiplicity(spark):
    schema = "g string, a string, b string"
    left = spark.createDataFrame([("x", "a", None), ("y", "1", "1"), ("y", "1", "1"), ("z", "q", "q")], schema)
    right = spark.createDataFrame([("x", None, "a"), ("y", "1", "1"), ("z", "q", "q")], schema)
    out = {r.g: r.same for r in reconcile.multiset_checksums(left, right, ["g", "a", "b"], "g").collect()}
    assert out == {"x": False, "y": False, "z": True}


QUERIES = [
    ("parameter_diff", P.parameter_diff, P.PARAMETER_DIFF_SQL),
    ("parameter_diff_null_safe", P.parameter_diff_null_safe, P.PARAMETER_DIFF_NULL_SAFE_SQL),
    ("parameter_full_match", P.parameter_full_match, P.PARAMETER_FULL_MATCH_SQL),
    ("parameters_only_in_qa", P.parameters_only_in_qa, P.PARAMETERS_ONLY_IN_QA_SQL),
    ("parameter_changes_keyed", P.parameter_changes_keyed, P.PARAMETER_CHANGES_KEYED_SQL),
    ("parameter_drift_by_system", P.parameter_drift_by_system, P.PARAMETER_DRIFT_BY_SYSTEM_SQL),
    ("parameter_checksums_by_system", P.parameter_checksums_by_system, P.PARAMETER_CHECKSUMS_BY_SYSTEM_SQL),
    ("duplicate_parameter_rows", P.duplicate_parameter_rows, P.DUPLICATE_PARAMETER_ROWS_SQL),
    ("latest_parameter_values", P.latest_parameter_values, P.LATEST_PARAMETER_VALUES_SQL),
    ("promote_parameters_to_qa", P.promote_parameters_to_qa, P.PROMOTE_PARAMETERS_TO_QA_SQL),
    ("parameter_orphan_systems", P.parameter_orphan_systems, P.PARAMETER_ORPHAN_SYSTEMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parameter_jobs_match_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_latest_values_pick_a_latest_row(spark, sf001):
    out = P.latest_parameter_values(spark, sf001)
    con = duck(sf001)
    want = con.execute(
        "SELECT env, system_name, process_name, object_name, parameter_name, max(updated_timestamp), count(*) "
        "FROM env_parameters GROUP BY ALL"
    ).fetchall()
    got = [(r.env, r.system_name, r.process_name, r.object_name, r.parameter_name, r.updated_timestamp, r.versions) for r in out.collect()]
    assert multiset(got) == multiset(want)
    # The carried values belong to a row of the key holding the latest timestamp.
    params = P.load_table(spark, sf001, "env_parameters")
    joined = out.alias("o").join(
        params.alias("p"),
        [F.col(f"o.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ["env", *P.PARAMETER_KEY, "updated_timestamp", "parameter_value", "active_flag", "status_flag", "updated_by"]],
        "left_semi",
    )
    assert joined.count() == out.count()


def test_approx_distinct_keys_within_error(spark, sf001):
    out = {r.system_name: r.distinct_keys for r in P.approx_distinct_parameter_keys(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute("SELECT system_name, count(DISTINCT (process_name, object_name, parameter_name)) FROM env_parameters GROUP BY 1")
        .fetchall()
    )
    assert set(out) == set(exact)
    close = sum(1 for k in exact if abs(out[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)


def test_promotion_laws(spark, sf001):
    params = P.load_table(spark, sf001, "env_parameters")
    from tessera.workspace import new_folder

    promoted, report = P.promote_environment(spark, params, "UAT", "QA", new_folder(spark, "promote_test"))
    uat = params.where(F.col("env") == "UAT").select(*P.PARAMETER_COLUMNS)
    keys = uat.select(*P.PARAMETER_KEY).distinct()
    restricted = promoted.join(keys, P.PARAMETER_KEY, "left_semi")
    assert reconcile.table_diff(restricted, uat, P.PARAMETER_COLUMNS, null_safe=True).count() == 0
    assert report["inserted"] + report["replaced"] == keys.count()
    again = reconcile.replace_keys_from(uat, promoted, P.PARAMETER_KEY)[0]
    assert reconcile.table_diff(again, promoted, P.PARAMETER_COLUMNS, null_safe=True).count() == 0
