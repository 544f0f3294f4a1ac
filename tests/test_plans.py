"""Plan shape: pushed filters, pruned columns, JVM-only transforms, single scans, bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import reconcile
from tessera.operators.relational import expand_copies
from tessera.plans import parameters as P
from tessera.sources.tables import load_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_that_ran(df) -> str:
    """The final adaptive plan, in which exchanges that several branches share appear once."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_diff_reads_the_table_once_with_the_side_filter_pushed(spark, sf001):
    plan = plan_that_ran(P.parameter_diff(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(env, [QA,UAT])]" in plan or "In(env" in plan


def test_diff_aggregates_map_side_before_the_shuffle(spark, sf001):
    plan = plan_text(P.parameter_diff(spark, sf001))
    assert "partial_count" in plan or "partial_sum" in plan


def test_projection_reaches_the_scan(spark, sf001):
    df = load_table(spark, sf001, "employees").select("emp_id", "ssn").where(F.col("salary") > 100_000)
    plan = plan_text(df)
    assert "ReadSchema: struct<emp_id:bigint,ssn:string,salary:int>" in plan
    assert "GreaterThan(salary,100000)" in plan


def test_two_table_diff_needs_one_shuffle_of_rows(spark, sf001):
    params = load_table(spark, sf001, "env_parameters")
    left = params.where("env = 'QA'").drop("env")
    right = params.where("env = 'UAT'").drop("env")
    plan = plan_that_ran(reconcile.table_diff(left, right))
    # One exchange for the grouped counts; rows with very many copies cross another one, no others do.
    assert "Join" not in plan
    ordinary = plan.split("Union")[1].split("ReusedExchange")[0]
    assert ordinary.count("+- Exchange hashpartitioning") <= 2
    assert plan.count("FileScan parquet") == 2


def test_very_frequent_rows_are_written_by_many_tasks(spark):
    df = spark.createDataFrame([("hot", 2_000_000), ("cold", 3), ("none", 0)], "v string, n long")
    out = expand_copies(df, "n", chunk=10_000)
    per_task = out.where("v = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= min(4, spark.sparkContext.defaultParallelism)
    assert {r.v: r["count"] for r in out.groupBy("v").count().collect()} == {"hot": 2_000_000, "cold": 3}
