"""Catalog inventories, DDL plans and view ordering."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck

from tessera.operators import catalog_sync
from tessera.plans import catalog as C

LISTING = (
    "env string, kind string, database_name string, schema_name string, object_name string, "
    "arguments string, definition string, listed_at timestamp_ntz"
)


def listing(spark, rows):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(*r[:7], t0 + dt.timedelta(seconds=r[7])) for r in rows], LISTING)


def test_normalize_strips_unicode_space_and_keeps_latest(spark):
    rows = [
        ("UAT", "view", "D", "S", "V", None, " \t SELECT  1\r\n", 1),
        ("UAT", "view", "D", "S", "V", None, "SELECT 2", 0),
        ("UAT", "procedure", "D", "S", "P", "(INT)", " body ", 0),
        ("UAT", "procedure", "D", "S", "P", None, "other", 0),
        ("UAT", "schema", "D", "S", None, None, None, 0),
        ("UAT", "database", "D", None, None, None, None, 0),
    ]
    out = {(r.kind, r.name): r.definition for r in catalog_sync.normalize_inventory(listing(spark, rows)).collect()}
    assert out == {
        ("view", "S.V"): "SELECT  1",
        ("procedure", "S.P(INT)"): "body",
        ("procedure", "S.P()"): "other",
        ("schema", "D.S"): None,
        ("database", "D"): None,
    }


def test_sync_plan_phases_and_order(spark):
    rows = [
        ("UAT", "database", "D2", None, None, None, None, 0),
        ("UAT", "schema", "D2", "S2", None, None, None, 0),
        ("UAT", "view", "D2", "S2", "b", None, "SELECT 1", 0),
        ("UAT", "view", "D2", "S2", "a", None, "SELECT 2", 0),
        ("QA", "view", "D2", "S2", "a", None, " SELECT 2\n", 0),
        ("UAT", "view", "D2", "S2", "c", None, "select 3", 0),
        ("QA", "view", "D2", "S2", "c", None, "SELECT 3", 0),
        ("QA", "view", "D2", "S2", "qa_only", None, "SELECT 4", 0),
        ("UAT", "procedure", "D2", "S2", "p", "(INT)", "AS $$ x $$", 0),
    ]
    df = listing(spark, rows)
    src = catalog_sync.normalize_inventory(df.where("env = 'UAT'"))
    tgt = catalog_sync.normalize_inventory(df.where("env = 'QA'"))
    plan = [tuple(r) for r in catalog_sync.sync_plan(src, tgt).orderBy("seq").collect()]
    assert plan == [
        (1, 1, "database", "D2", "CREATE DATABASE D2;"),
        (2, 2, "schema", "D2.S2", "CREATE SCHEMA D2.S2;"),
        (3, 3, "view", "S2.b", "CREATE OR REPLACE VIEW S2.b AS SELECT 1;"),
        (4, 3, "view", "S2.c", "CREATE OR REPLACE VIEW S2.c AS select 3;"),
        (5, 4, "procedure", "S2.p(INT)", "CREATE OR REPLACE PROCEDURE S2.p(INT) AS $$ x $$;"),
    ]


def test_view_levels_follow_dependencies_and_flag_cycles(spark):
    views = spark.createDataFrame(
        [
            ("S.base", "CREATE OR REPLACE VIEW S.base AS SELECT 1 FROM S.t;"),
            ("S.mid", "CREATE OR REPLACE VIEW S.mid AS SELECT * FROM s.base;"),
            ("S.top", "CREATE OR REPLACE VIEW S.top AS SELECT * FROM S.mid JOIN S.base USING (id);"),
            ("S.x", "CREATE OR REPLACE VIEW S.x AS SELECT * FROM S.y;"),
            ("S.y", "CREATE OR REPLACE VIEW S.y AS SELECT * FROM S.x;"),
        ],
        "name string, statement string",
    )
    levels = {r.name: r.level for r in catalog_sync.view_dependency_levels(views).collect()}
    assert levels == {"S.base": 0, "S.mid": 1, "S.top": 2, "S.x": None, "S.y": None}


def test_sequence_numbers_are_dense_across_partitions(spark):
    from pyspark.sql import functions as F

    from tessera.operators.relational import number_rows

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    out = number_rows(df, [F.col("v").asc()], "n").collect()
    assert sorted((r.v, r.n) for r in out) == [(i, i + 1) for i in range(5000)]


QUERIES = [
    ("normalize_catalog_listing", C.normalize_catalog_listing, C.NORMALIZE_CATALOG_LISTING_SQL),
    ("missing_databases_and_schemas", C.missing_databases_and_schemas, C.MISSING_DATABASES_AND_SCHEMAS_SQL),
    ("changed_object_definitions", C.changed_object_definitions, C.CHANGED_OBJECT_DEFINITIONS_SQL),
    ("object_sync_plan", C.object_sync_plan, C.OBJECT_SYNC_PLAN_SQL),
    ("catalog_drift_by_database", C.catalog_drift_by_database, C.CATALOG_DRIFT_BY_DATABASE_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_jobs_match_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_view_order_covers_plan_views(spark, sf001):
    ordered = C.view_dependency_order(spark, sf001).collect()
    plan_views = duck(sf001).execute(f"SELECT count(*) FROM ({C.OBJECT_SYNC_PLAN_SQL}) WHERE kind = 'view'").fetchone()[0]
    assert len(ordered) == plan_views
    assert sorted(r.create_order for r in ordered) == list(range(1, plan_views + 1))


def test_view_order_matches_sql_on_chains_and_cycles(spark):
    import os

    from table_checks import duck

    from tessera.workspace import new_folder

    # Made-up listings for the test: a chain a <- b <- c, a cycle x <-> y, and a view reading a table.
    views = {
        "a": "SELECT 1 FROM S.base_table",
        "b": "SELECT * FROM S.a",
        "c": "SELECT * FROM s.B JOIN S.a USING (id)",
        "x": "SELECT * FROM S.y",
        "y": "SELECT * FROM S.x",
        "z": "SELECT 2",
    }
    rows = [("UAT", "view", "D", "S", n, None, d, 0) for n, d in views.items()]
    df = listing(spark, rows)
    folder = new_folder(spark, "listing_test")
    os.makedirs(folder, exist_ok=True)
    df.write.parquet(os.path.join(folder, "catalog_listing.parquet"))
    got = {r.name: (r.level, r.create_order) for r in C.view_dependency_order(spark, folder).collect()}
    assert got == {
        "S.a": (0, 1), "S.z": (0, 2), "S.b": (1, 3), "S.c": (2, 4), "S.x": (None, None), "S.y": (None, None),
    }
    from table_checks import assert_same_rows

    assert_same_rows(C.view_dependency_order(spark, folder), duck(folder), C.VIEW_DEPENDENCY_ORDER_SQL)


def test_long_chains_databases_and_case_variants(spark):
    chain = [(f"S.v{n}", f"CREATE VIEW S.v{n} AS SELECT * FROM DB.S.v{n - 1};") for n in range(1, 101)]
    twins = [("S.Sales", "CREATE VIEW S.Sales AS SELECT 1 AS n;"), ("s.SALES", "CREATE VIEW s.SALES AS SELECT 2 AS n;")]
    behind = [("S.a", "SELECT * FROM S.b"), ("S.b", "SELECT * FROM S.c"), ("S.c", "SELECT * FROM S.b"), ("S.d", "SELECT * FROM S.a")]
    views = spark.createDataFrame([("S.v0", "SELECT 1"), *chain, *twins, *behind], "name string, statement string")
    levels = {r.name: r.level for r in catalog_sync.view_dependency_levels(views).collect()}
    assert [levels[f"S.v{n}"] for n in range(101)] == list(range(101))
    assert levels["S.Sales"] == levels["s.SALES"] == 0
    assert {levels[f"S.{x}"] for x in "abcd"} == {None}
