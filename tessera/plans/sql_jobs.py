"""SQL-driven jobs: quality rules, parameterised queries, scripts and external functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.external import register_function
from tessera.functions.sql import run_script, run_sql
from tessera.operators.lookup import INVALID_MESSAGE, VALID_PAIRS
from tessera.operators.quality import check_rules
from tessera.sources.tables import load_table, register_tables
from tessera.workspace import new_folder

RULE_TABLES = ["employees", "env_parameters", "systems", "key_requests", "catalog_listing", "keyring"]


def _run_quality(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    register_tables(spark, data_dir, RULE_TABLES)
    quarantine = new_folder(spark, "quality_rejects")
    report = check_rules(spark, load_table(spark, data_dir, "dq_rules"), quarantine, new_folder(spark, "quality_report"))
    return report, quarantine


def quality_rule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active rule: rows rejected, whether it passed, and its error if it could not run."""
    report, _ = _run_quality(spark, data_dir)
    return report


def quality_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row an active, runnable rule rejects, as JSON, tagged with the rule."""
    report, quarantine = _run_quality(spark, data_dir)
    schema = "rule_id bigint, target_table string, record string"
    if report.where(F.col("rejects") > 0).limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(quarantine)


# Row count per environment for one system, the system bound as a parameter.
SYSTEM_ROWS_QUERY = "SELECT env, count(*) AS row_count FROM env_parameters WHERE system_name = :sys GROUP BY env"


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per environment of system LEDGER_CORE, with the name bound as a value."""
    return run_sql(
        spark,
        SYSTEM_ROWS_QUERY,
        {"sys": "LEDGER_CORE"},
        {"env_parameters": load_table(spark, data_dir, "env_parameters")},
    )


# A stored-procedure stand-in: parameter rows of active systems per environment,
# keeping systems with at least :min_rows rows.
ACTIVE_SYSTEM_PARAMETERS_SCRIPT = """
BEGIN
  DECLARE flag STRING DEFAULT :flag;
  DECLARE min_rows BIGINT DEFAULT :min_rows;
  CREATE OR REPLACE TEMPORARY VIEW active_systems AS
    SELECT DISTINCT system_name FROM systems WHERE active_flag = flag;
  CREATE OR REPLACE TEMPORARY VIEW active_parameters AS
    SELECT p.env, p.system_name FROM env_parameters p JOIN active_systems s ON p.system_name = s.system_name;
  SELECT env, system_name, count(*) AS parameter_rows
  FROM active_parameters GROUP BY env, system_name HAVING count(*) >= min_rows;
END
"""


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last result of a parameterised multi-statement script over parameters and systems."""
    return run_script(
        spark,
        ACTIVE_SYSTEM_PARAMETERS_SCRIPT,
        {"flag": "Y", "min_rows": 10},
        {
            "env_parameters": load_table(spark, data_dir, "env_parameters"),
            "systems": load_table(spark, data_dir, "systems"),
        },
    )


def key_lookup_response(code, kind) -> dict:
    """A lookup service's answer for one request; raises for requests it rejects."""
    if (code, kind) not in VALID_PAIRS:
        raise ValueError(INVALID_MESSAGE)
    return {"status": 200, "code": int(code), "kind": kind}


def external_function_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key request passed through a user function from SQL; NULL where the call fails."""
    register_function(spark, "key_lookup", key_lookup_response)
    return run_sql(
        spark,
        """
        SELECT request_id, result,
               try_variant_get(result, '$.status', 'int') AS status,
               try_variant_get(result, '$.kind', 'string') AS kind
        FROM (SELECT request_id, try_parse_json(key_lookup_json(code, kind)) AS result FROM key_requests)
        """,
        tables={"key_requests": load_table(spark, data_dir, "key_requests")},
    )


RUN_SQL_QUERY_SQL = "SELECT env, count(*) AS row_count FROM env_parameters WHERE system_name = 'LEDGER_CORE' GROUP BY env"

RUN_SQL_SCRIPT_SQL = """
SELECT p.env, p.system_name, count(*) AS parameter_rows
FROM env_parameters p JOIN (SELECT DISTINCT system_name FROM systems WHERE active_flag = 'Y') s
  ON p.system_name = s.system_name
GROUP BY p.env, p.system_name HAVING count(*) >= 10
"""
