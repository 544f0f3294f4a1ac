"""Jobs over the employee table: pages, appends, stamped loads, mapping specs, personal-data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import loads, maintenance, pii
from tessera.operators.relational import filter_rows, ordered_page, select_fields
from tessera.operators.synthetic import generate_employees
from tessera.plans.specs import run_specs, specs_from_rows
from tessera.sources.catalog import read_table, register_parquet_table
from tessera.sources.tables import load_table
from tessera.workspace import new_folder

EMPLOYEE_COLUMNS = ["emp_id", "first_name", "last_name", "occupation", "email", "ssn", "salary", "dob"]
# What protected copies leave in plain text, besides the id.
READABLE_COLUMNS = ["first_name", "last_name", "occupation", "email", "dob"]
EMPLOYEE_SCHEMA = (
    "emp_id bigint, first_name string, last_name string, occupation string, email string, ssn string, "
    "salary int, dob date"
)


def ordered_page_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees at positions 101 to 150 in emp_id order, with their position."""
    employees = load_table(spark, data_dir, "employees")
    return ordered_page(employees, ["emp_id"], offset=100, limit=50, position="position")


def fan_out(spark: SparkSession, source: DataFrame, target: str, condition, columns: list[str]) -> None:
    """Append a filtered branch and a projected branch of one source to one target.

    Both branches are aligned to the target by column name, columns a branch
    lacks being NULL, and written in one append.
    """
    filtered = filter_rows(source, condition)
    projected = select_fields(source, columns)
    maintenance.append_frame(spark, target, filtered.unionByName(projected, allowMissingColumns=True))


def fan_out_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty target after appending Payroll Analysts and every employee's name."""
    employees = load_table(spark, data_dir, "employees")
    target = maintenance.create_stored_table(spark, spark.createDataFrame([], EMPLOYEE_SCHEMA), "employees_fanout")
    fan_out(spark, employees, target, F.col("occupation") == "Payroll Analyst", ["emp_id", "first_name", "last_name"])
    return spark.table(target)


def stamped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees loaded into a new target, every row tagged with the run id."""
    employees = load_table(spark, data_dir, "employees")
    target = maintenance.create_stored_table(
        spark, spark.createDataFrame([], EMPLOYEE_SCHEMA + ", run_id string"), "employees_loaded"
    )
    run_record = loads.create_run_record(spark)
    loads.stamped_append(spark, employees, target, run_record, "employees")
    return spark.table(target)


def run_mapping_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job spec over its source table; return the ``emp_pay_out`` table."""
    specs = specs_from_rows(load_table(spark, data_dir, "job_specs"))
    written: dict[str, str] = {}

    def write(table: str, df: DataFrame) -> None:
        folder = new_folder(spark, table)
        df.write.mode("errorifexists").parquet(folder)
        written[table] = folder

    run_specs(spark, specs, lambda name: load_table(spark, data_dir, name), write)
    return spark.read.parquet(written["emp_pay_out"])


def read_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees scanned through the session catalog by database and table name."""
    name = register_parquet_table(spark, "hr", "employees", f"{data_dir.rstrip('/')}/employees.parquet")
    return read_table(spark, name)


def pii_format_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose personal fields break an expected shape or range."""
    return pii.validate_employees(load_table(spark, data_dir, "employees"))


SCANNED_TABLES = ["employees", "systems", "env_parameters", "catalog_listing"]


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of identity-number-like and email-like values in every text column."""
    scans = [pii.scan_columns(load_table(spark, data_dir, t), t) for t in SCANNED_TABLES]
    result = scans[0]
    for s in scans[1:]:
        result = result.unionByName(s)
    return result


def sampled_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated shares of identity-number-like and email-like values, from row samples."""
    scans = [pii.sampled_scan(load_table(spark, data_dir, t), t) for t in SCANNED_TABLES]
    result = scans[0]
    for s in scans[1:]:
        result = result.unionByName(s)
    return result


# The page of positions 101 to 150.
ORDERED_PAGE_EMPLOYEES_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY emp_id)::BIGINT AS position, * FROM employees)
WHERE position BETWEEN 101 AND 150
"""

# Both branches appended.
FAN_OUT_APPEND_SQL = """
SELECT * FROM employees WHERE occupation = 'Payroll Analyst'
UNION ALL
SELECT emp_id, first_name, last_name, NULL, NULL, NULL, NULL::INT, NULL::DATE FROM employees
"""

# Job spec emp_pay: suffix on first_name, doubled salary as float.
RUN_MAPPING_SPECS_SQL = """
SELECT emp_id, first_name || '_custom_transform' AS first_name,
       CAST(CAST(salary AS FLOAT) * 2.0 AS FLOAT) AS salary, dob FROM employees
"""

READ_CATALOG_TABLE_SQL = "SELECT * FROM employees"

# Field checks in order.
PII_FORMAT_VALIDATION_SQL = r"""
WITH c AS (
  SELECT emp_id,
         email IS NULL OR regexp_matches(email, '^\s*$') AS em,
         ssn IS NULL OR regexp_matches(ssn, '^\s*$') AS sm,
         regexp_replace(ssn, '[ -]', '', 'g') AS sd, email, salary, dob
  FROM employees)
SELECT emp_id, list_filter([
    CASE WHEN em THEN 'email_missing' END,
    CASE WHEN NOT em AND NOT regexp_matches(trim(email), '^[^\s@]+@[^\s@]*\.[^\s@]*$') THEN 'email_shape' END,
    CASE WHEN sm THEN 'ssn_missing' END,
    CASE WHEN NOT sm AND (NOT regexp_matches(sd, '^[0-9]{9}$') OR sd = '000000000') THEN 'ssn_shape' END,
    CASE WHEN salary IS NULL THEN 'salary_missing' END,
    CASE WHEN salary < 30000 OR salary > 120000 THEN 'salary_range' END,
    CASE WHEN dob IS NULL THEN 'dob_missing' END,
    CASE WHEN dob > DATE '2026-06-30' OR dob < DATE '1996-06-30' THEN 'dob_range' END
  ], lambda x: x IS NOT NULL) AS problems
FROM c
WHERE em OR sm OR salary IS NULL OR dob IS NULL OR salary < 30000 OR salary > 120000
   OR dob > DATE '2026-06-30' OR dob < DATE '1996-06-30'
   OR NOT regexp_matches(trim(email), '^[^\s@]+@[^\s@]*\.[^\s@]*$')
   OR NOT regexp_matches(sd, '^[0-9]{9}$') OR sd = '000000000'
"""

# Text columns of the scanned tables, in table order.
SCANNED_TEXT_COLUMNS = {
    "employees": ['first_name', 'last_name', 'occupation', 'email', 'ssn'],
    "systems": ['system_name', 'system_short_name', 'system_description', 'system_instance', 'up_down_system_flag', 'system_owner', 'system_contact', 'active_flag', 'created_by', 'updated_by'],
    "env_parameters": ['env', 'system_name', 'process_name', 'object_name', 'parameter_name', 'parameter_value', 'active_flag', 'created_by', 'updated_by', 'status_flag'],
    "catalog_listing": ['env', 'kind', 'database_name', 'schema_name', 'object_name', 'arguments', 'definition'],
}

_SSN = "'^([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9})$'"
_EMAIL = r"'^[^\s@]+@[^\s@]*\.[^\s@]*$'"

# Per text column: non-NULL, identity-number-like and email-like counts.
PII_COLUMN_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE regexp_matches(trim({c}), {_SSN})) AS ssn_like, "
    f"count(*) FILTER (WHERE regexp_matches(trim({c}), {_EMAIL})) AS email_like FROM {t}"
    for t, cs in SCANNED_TEXT_COLUMNS.items()
    for c in cs
)


def identifying_column_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many employees each combination of the columns left readable in protected copies singles out."""
    return pii.identifying_sets(load_table(spark, data_dir, "employees"), READABLE_COLUMNS)


def synthetic_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic employee table as large as the employee table, names drawn from it.

    Deterministic for a seed: the same rows on every run and cluster.
    """
    employees = load_table(spark, data_dir, "employees")
    return generate_employees(spark, employees.count(), seed=42, as_of="2026-06-30", pools=employees)
