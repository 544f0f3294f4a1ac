"""Jobs over the object listings of two environments (``catalog_listing``).

UAT is the source and QA the target: the plans bring QA up to UAT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog_sync
from tessera.operators.relational import number_rows
from tessera.sources.tables import load_table
from tessera.workspace import new_folder


def _inventories(spark: SparkSession, data_dir: str, keep_database: bool = False) -> tuple[DataFrame, DataFrame]:
    normalized = catalog_sync.normalize_inventory(load_table(spark, data_dir, "catalog_listing"), keep_database)
    uat = normalized.where(F.col("env") == "UAT")
    qa = normalized.where(F.col("env") == "QA")
    return uat, qa


def normalize_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per env, kind and qualified name with stripped definitions."""
    return catalog_sync.normalize_inventory(load_table(spark, data_dir, "catalog_listing"))


def missing_databases_and_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases and schemas that UAT has and QA lacks."""
    uat, qa = _inventories(spark, data_dir)
    return catalog_sync.missing_names(uat, qa, ["database", "schema"])


def changed_object_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and procedures of UAT that QA lacks or defines differently."""
    uat, qa = _inventories(spark, data_dir)
    return catalog_sync.changed_definitions(uat, qa).select(
        "kind",
        "name",
        "change",
        F.col("source_definition").alias("uat_definition"),
        F.col("target_definition").alias("qa_definition"),
    )


def build_sync_plan(spark: SparkSession, source_listing: DataFrame, target_listing: DataFrame, plan_folder: str) -> DataFrame:
    """Write the DDL plan that brings the target listing up to the source listing.

    The plan is stored as a table and returned as read back; no statement is
    executed.
    """
    source = catalog_sync.normalize_inventory(source_listing)
    target = catalog_sync.normalize_inventory(target_listing)
    catalog_sync.sync_plan(source, target).write.mode("errorifexists").parquet(plan_folder)
    return spark.read.parquet(plan_folder)


def object_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered DDL statements that bring QA up to UAT, returned as data."""
    listing = load_table(spark, data_dir, "catalog_listing")
    return build_sync_plan(
        spark,
        listing.where(F.col("env") == "UAT"),
        listing.where(F.col("env") == "QA"),
        new_folder(spark, "object_sync_plan"),
    )


def sync_plan_execution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement of the sync plan, and whether a later listing of QA shows that it took effect."""
    later = load_table(spark, data_dir, "catalog_relisting").where(F.col("env") == "QA")
    return catalog_sync.plan_effects(object_sync_plan(spark, data_dir), catalog_sync.normalize_inventory(later))


def view_dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """View statements of the sync plan ordered so each follows the views it reads.

    ``level`` 0 views read no other planned view; a view of level k reads
    only views of lower levels; ``create_order`` numbers the statements by
    level, then name.  Views on a dependency cycle get NULL level and order.
    """
    plan = object_sync_plan(spark, data_dir)
    views = plan.where(F.col("kind") == "view").select("name", "statement")
    levelled = catalog_sync.view_dependency_levels(views)
    ordered = number_rows(
        levelled.where(F.col("level").isNotNull()), [F.col("level").asc(), F.col("name").asc()], "create_order"
    )
    cyclic = levelled.where(F.col("level").isNull()).withColumn("create_order", F.lit(None).cast("bigint"))
    return ordered.unionByName(cyclic).select(
        "create_order", F.col("level").cast("int").alias("level"), "name", "statement"
    )


def catalog_drift_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: views and procedures missing in QA, changed, or only in QA."""
    uat, qa = _inventories(spark, data_dir, keep_database=True)
    drift = catalog_sync.drift_by_database(uat, qa)
    return drift.select(
        "database_name",
        F.col("missing_in_target").alias("missing_in_qa"),
        "changed",
        F.col("only_in_target").alias("only_in_qa"),
    )


# Unicode white space at either end of a definition, for DuckDB's RE2 engine.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Normalized inventory: qualified names, stripped definitions, latest listing wins.
NORMALIZE_CATALOG_LISTING_SQL = f"""
WITH r AS (
  SELECT env, kind,
         CASE kind WHEN 'database' THEN database_name
                   WHEN 'schema' THEN database_name || '.' || schema_name
                   WHEN 'view' THEN schema_name || '.' || object_name
                   WHEN 'procedure' THEN schema_name || '.' || object_name || coalesce(arguments, '()') END AS name,
         CASE WHEN kind IN ('view', 'procedure')
              THEN regexp_replace(definition, '^{_WS}+|{_WS}+$', '', 'g') END AS definition,
         database_name, listed_at
  FROM catalog_listing)
SELECT env, kind, name, max({{'t': listed_at, 'd': definition, 'b': database_name}}).d AS definition
FROM r GROUP BY env, kind, name
"""

# Containers present in UAT and absent from QA.
MISSING_DATABASES_AND_SCHEMAS_SQL = f"""
WITH n AS ({NORMALIZE_CATALOG_LISTING_SQL})
SELECT kind, name FROM n WHERE env = 'UAT' AND kind IN ('database', 'schema')
EXCEPT
SELECT kind, name FROM n WHERE env = 'QA' AND kind IN ('database', 'schema')
"""

# Missing or changed views and procedures.
CHANGED_OBJECT_DEFINITIONS_SQL = f"""
WITH n AS ({NORMALIZE_CATALOG_LISTING_SQL}),
     u AS (SELECT * FROM n WHERE env = 'UAT' AND kind IN ('view', 'procedure') AND name IS NOT NULL),
     q AS (SELECT *, true AS p FROM n WHERE env = 'QA' AND kind IN ('view', 'procedure') AND name IS NOT NULL)
SELECT u.kind, u.name,
       CASE WHEN q.p IS NULL THEN 'missing' ELSE 'changed' END AS change,
       u.definition AS uat_definition, q.definition AS qa_definition
FROM u LEFT JOIN q ON u.kind = q.kind AND u.name = q.name
WHERE q.p IS NULL OR u.definition IS DISTINCT FROM q.definition
"""

# The numbered DDL plan.
OBJECT_SYNC_PLAN_SQL = f"""
WITH m AS ({MISSING_DATABASES_AND_SCHEMAS_SQL}),
     c AS ({CHANGED_OBJECT_DEFINITIONS_SQL}),
     s AS (
       SELECT CASE kind WHEN 'database' THEN 1 ELSE 2 END AS phase, kind, name,
              CASE kind WHEN 'database' THEN 'CREATE DATABASE ' || name || ';'
                        ELSE 'CREATE SCHEMA ' || name || ';' END AS statement FROM m
       UNION ALL
       SELECT CASE kind WHEN 'view' THEN 3 ELSE 4 END, kind, name,
              CASE kind WHEN 'view' THEN 'CREATE OR REPLACE VIEW ' || name || ' AS ' || uat_definition || ';'
                        ELSE 'CREATE OR REPLACE PROCEDURE ' || name || ' ' || uat_definition || ';' END FROM c)
SELECT row_number() OVER (ORDER BY phase, name)::BIGINT AS seq, phase::INT AS phase, kind, name, statement
FROM s WHERE statement IS NOT NULL
"""

# Object drift per database.
CATALOG_DRIFT_BY_DATABASE_SQL = f"""
WITH r AS (
  SELECT env, kind, schema_name || '.' || object_name ||
           CASE WHEN kind = 'procedure' THEN coalesce(arguments, '()') ELSE '' END AS name,
         regexp_replace(definition, '^{_WS}+|{_WS}+$', '', 'g') AS definition, database_name, listed_at
  FROM catalog_listing WHERE kind IN ('view', 'procedure')),
     n AS (SELECT env, kind, name, max({{'t': listed_at, 'd': definition, 'b': database_name}}) AS l
           FROM r GROUP BY ALL),
     u AS (SELECT kind, name, l.d AS d, l.b AS b FROM n WHERE env = 'UAT' AND name IS NOT NULL),
     q AS (SELECT kind, name, l.d AS d, l.b AS b FROM n WHERE env = 'QA' AND name IS NOT NULL),
     j AS (SELECT coalesce(u.b, q.b) AS database_name, u.name IS NOT NULL AS su, q.name IS NOT NULL AS sq,
                  u.d IS DISTINCT FROM q.d AS diff
           FROM u FULL OUTER JOIN q ON u.kind = q.kind AND u.name = q.name)
SELECT database_name, count(*) FILTER (WHERE su AND NOT sq) AS missing_in_qa,
       count(*) FILTER (WHERE su AND sq AND diff) AS changed, count(*) FILTER (WHERE sq AND NOT su) AS only_in_qa
FROM j GROUP BY database_name
"""

# View statements of the plan with their creation level (longest chain of
# planned views they read, NULL on or behind a cycle) and creation order.
VIEW_DEPENDENCY_ORDER_SQL = f"""
WITH RECURSIVE
plan AS ({OBJECT_SYNC_PLAN_SQL}),
views AS (SELECT name, statement FROM plan WHERE kind = 'view'),
refs AS (
  SELECT DISTINCT v.name, upper(r.ref) AS uname
  FROM views v, unnest(regexp_extract_all(v.statement, '([A-Za-z_][A-Za-z0-9_$]*\\.[A-Za-z_][A-Za-z0-9_$]*)', 1)) AS r(ref)),
edges AS (
  SELECT DISTINCT r.name, d.name AS dep FROM refs r JOIN views d ON upper(d.name) = r.uname WHERE d.name <> r.name),
lv(name, level) AS (
  SELECT name, 0 FROM views
  UNION ALL
  SELECT e.name, lv.level + 1 FROM lv JOIN edges e ON e.dep = lv.name WHERE lv.level < 64),
levels AS (
  SELECT v.name, v.statement, CASE WHEN max(lv.level) >= 64 THEN NULL ELSE max(lv.level) END AS level
  FROM views v JOIN lv USING (name) GROUP BY v.name, v.statement)
SELECT CASE WHEN level IS NOT NULL
            THEN row_number() OVER (PARTITION BY level IS NULL ORDER BY level, name) END::BIGINT AS create_order,
       level::INT AS level, name, statement
FROM levels
"""
