"""Maintenance jobs on the system control table (``systems``).

Each job works on its own stored copy of the table, registered in the
session catalog, and returns the table as it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import maintenance
from tessera.operators.relational import where_equals
from tessera.sources.tables import load_table

# Two new systems, given as name-to-value maps in different key orders and
# without updated_by.
NEW_SYSTEMS = [
    {
        "system_id": 990001,
        "system_name": "ROSTER_HUB",
        "system_short_name": "ROHU",
        "system_description": "Roster intake",
        "system_instance": "1",
        "up_down_system_flag": "U",
        "system_owner": "roster team",
        "system_contact": "roster.team@example.org",
        "active_flag": "Y",
        "created_by": "etl_admin",
    },
    {
        "created_by": "etl_admin",
        "active_flag": "N",
        "system_contact": "roster.team@example.org",
        "system_owner": "roster team",
        "up_down_system_flag": "D",
        "system_instance": "2",
        "system_description": "Roster intake standby",
        "system_short_name": "ROHU",
        "system_name": "ROSTER_HUB",
        "system_id": 990002,
    },
]

SELECT_CONDITION = {"up_down_system_flag": "D", "updated_by": None}
UPDATE_CONDITION = {"up_down_system_flag": "D", "active_flag": "Y"}
UPDATE_VALUES = {"active_flag": "N", "updated_by": "ops_batch"}
DELETE_CONDITION = {"active_flag": "N"}


def _stored_copy(spark: SparkSession, data_dir: str) -> str:
    return maintenance.create_stored_table(spark, load_table(spark, data_dir, "systems"), "systems")


def select_where_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systems that are down and never updated (NULL matching NULL)."""
    return where_equals(load_table(spark, data_dir, "systems"), SELECT_CONDITION)


def insert_system_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table after appending two new systems by column name."""
    table = _stored_copy(spark, data_dir)
    maintenance.insert_rows(spark, table, NEW_SYSTEMS)
    return spark.table(table)


def update_system_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table after deactivating active down systems."""
    table = _stored_copy(spark, data_dir)
    maintenance.update_where(spark, table, UPDATE_CONDITION, UPDATE_VALUES)
    return spark.table(table)


def delete_system_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table after removing inactive (exactly ``N``) systems."""
    table = _stored_copy(spark, data_dir)
    maintenance.delete_where(spark, table, DELETE_CONDITION)
    return spark.table(table)


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored copy emptied and reloaded with the active (exactly ``Y``) systems."""
    table = _stored_copy(spark, data_dir)
    source = load_table(spark, data_dir, "systems").where(F.col("active_flag") == "Y")
    maintenance.reload_table(spark, table, source)
    return spark.table(table)


def count_affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows fetched, inserted, updated and deleted by four steps on one stored copy."""
    table = _stored_copy(spark, data_dir)
    fetched = maintenance.select_where(spark, table, {"system_name": "LEDGER_CORE"}).count()
    inserted = maintenance.insert_rows(spark, table, NEW_SYSTEMS)
    updated = maintenance.update_where(spark, table, UPDATE_CONDITION, UPDATE_VALUES)
    deleted = maintenance.delete_where(spark, table, DELETE_CONDITION)
    report = [(1, "select", fetched), (2, "insert", inserted), (3, "update", updated), (4, "delete", deleted)]
    return spark.createDataFrame(report, "step int, operation string, rows_affected bigint")


_SYSTEM_COLUMNS = (
    "system_id, system_name, system_short_name, system_description, system_instance, up_down_system_flag, "
    "system_owner, system_contact, active_flag, created_by, updated_by"
)

# Down systems never updated.
SELECT_WHERE_EQUALS_SQL = "SELECT * FROM systems WHERE up_down_system_flag = 'D' AND updated_by IS NULL"

# The control table with the two new systems.
INSERT_SYSTEM_ROWS_SQL = f"""
SELECT {_SYSTEM_COLUMNS} FROM systems
UNION ALL
SELECT 990001, 'ROSTER_HUB', 'ROHU', 'Roster intake', '1', 'U', 'roster team', 'roster.team@example.org', 'Y',
       'etl_admin', NULL
UNION ALL
SELECT 990002, 'ROSTER_HUB', 'ROHU', 'Roster intake standby', '2', 'D', 'roster team', 'roster.team@example.org',
       'N', 'etl_admin', NULL
"""

# Active down systems deactivated.
UPDATE_SYSTEM_ROWS_SQL = """
SELECT system_id, system_name, system_short_name, system_description, system_instance, up_down_system_flag,
       system_owner, system_contact,
       CASE WHEN up_down_system_flag = 'D' AND active_flag = 'Y' THEN 'N' ELSE active_flag END AS active_flag,
       created_by,
       CASE WHEN up_down_system_flag = 'D' AND active_flag = 'Y' THEN 'ops_batch' ELSE updated_by END AS updated_by
FROM systems
"""

# Inactive systems removed.
DELETE_SYSTEM_ROWS_SQL = "SELECT * FROM systems WHERE active_flag IS DISTINCT FROM 'N'"

# Reloaded with active systems only.
TRUNCATE_AND_RELOAD_SQL = "SELECT * FROM systems WHERE active_flag = 'Y'"

# Affected rows per maintenance step.
COUNT_AFFECTED_ROWS_SQL = f"""
WITH s1 AS (SELECT * FROM systems),
     s2 AS ({INSERT_SYSTEM_ROWS_SQL}),
     s3 AS ({UPDATE_SYSTEM_ROWS_SQL.replace("FROM systems", "FROM s2")})
SELECT 1::INT AS step, 'select' AS operation, (SELECT count(*) FROM s1 WHERE system_name = 'LEDGER_CORE') AS rows_affected
UNION ALL SELECT 2, 'insert', 2
UNION ALL SELECT 3, 'update', (SELECT count(*) FROM s2 WHERE up_down_system_flag = 'D' AND active_flag = 'Y')
UNION ALL SELECT 4, 'delete', (SELECT count(*) FROM s3 WHERE active_flag = 'N')
"""
