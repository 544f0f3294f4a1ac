"""Stored-table maintenance on the system control table."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, duck

from tessera.operators import maintenance
from tessera.plans import systems as S
from tessera.sources.tables import load_table


@pytest.fixture
def table(spark, sf001):
    return maintenance.create_stored_table(spark, load_table(spark, sf001, "systems"), "systems_test")


def test_insert_with_unknown_column_changes_nothing(spark, table):
    before = spark.table(table).count()
    with pytest.raises(ValueError):
        maintenance.insert_rows(spark, table, [{"system_id": 1, "no_such_column": "x"}])
    assert spark.table(table).count() == before


def test_empty_condition_is_refused_unless_all_rows(spark, table):
    with pytest.raises(ValueError):
        maintenance.delete_where(spark, table, {})
    with pytest.raises(ValueError):
        maintenance.update_where(spark, table, {}, {"updated_by": "x"})
    n = spark.table(table).count()
    assert maintenance.update_where(spark, table, {}, {"updated_by": "x"}, all_rows=True) == n


def test_update_may_set_its_own_condition_columns(spark, table):
    matched = maintenance.update_where(spark, table, S.UPDATE_CONDITION, S.UPDATE_VALUES)
    assert matched == spark.table(table).where("updated_by = 'ops_batch' AND up_down_system_flag = 'D'").count()
    assert spark.table(table).where("up_down_system_flag = 'D' AND active_flag = 'Y'").count() == 0


def test_delete_keeps_null_and_other_case(spark, table):
    removed = maintenance.delete_where(spark, table, {"active_flag": "N"})
    rest = spark.table(table)
    assert rest.where("active_flag = 'N'").count() == 0
    assert removed > 0
    assert rest.where("active_flag IS NULL OR active_flag <> 'N'").count() == rest.count()


def test_truncate_keeps_schema(spark, table):
    schema = spark.table(table).schema
    maintenance.truncate_table(spark, table)
    assert spark.table(table).count() == 0
    assert spark.table(table).schema == schema


QUERIES = [
    ("select_where_equals", S.select_where_equals, S.SELECT_WHERE_EQUALS_SQL),
    ("insert_system_rows", S.insert_system_rows, S.INSERT_SYSTEM_ROWS_SQL),
    ("update_system_rows", S.update_system_rows, S.UPDATE_SYSTEM_ROWS_SQL),
    ("delete_system_rows", S.delete_system_rows, S.DELETE_SYSTEM_ROWS_SQL),
    ("truncate_and_reload", S.truncate_and_reload, S.TRUNCATE_AND_RELOAD_SQL),
    ("count_affected_rows", S.count_affected_rows, S.COUNT_AFFECTED_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_system_jobs_match_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
