"""Synthetic employee tables of any size, for load and protection tests.

Rows come from ``spark.range`` and every field is derived from a hash of
``(id, seed, field)``, so the output is the same whatever the partitioning,
the cluster or the clock: ``as_of`` fixes the date range.  Names and
occupations are drawn from value pools (the distinct values of a source
table's columns), each numbered densely and joined by hashed index, so
pools of any size work without collecting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import number_rows
from tessera.workspace import materialize

EMPLOYEE_COLUMNS = ["emp_id", "first_name", "last_name", "occupation", "email", "ssn", "salary", "dob"]
MIN_SALARY, MAX_SALARY = 30_000, 120_000
MAX_AGE_DAYS = 30 * 365


def _draw(seed: int, field: str, modulus: Column | int) -> Column:
    """A deterministic value in ``[0, modulus)`` per row id, seed and field."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulus) if isinstance(modulus, int) else modulus)


def _pool(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-empty values of ``column`` numbered 0..n-1, and n."""
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull() & (F.trim("value") != ""))
    numbered = number_rows(distinct.distinct(), [F.col("value").asc()], "__n")
    pool = materialize(numbered.select((F.col("__n") - 1).alias("__i"), "value"), f"pool_{column}")
    size = pool.count()
    if size == 0:
        raise ValueError(f"no values to draw {column} from")
    return pool, size


def generate_employees(
    spark: SparkSession, rows: int, seed: int, as_of: str, pools: DataFrame
) -> DataFrame:
    """``rows`` synthetic employees with unique ids 1..rows.

    first_name, last_name and occupation come from the distinct values of
    those columns of ``pools``; email is ``first.last<id>@example.com`` in
    lower case; ssn is ``ddd-dd-dddd``; salary lies in 30,000..120,000; dob
    within 30 years before ``as_of``.
    """
    if rows < 0:
        raise ValueError("rows must be non-negative")
    base = spark.range(rows)
    for field in ("first_name", "last_name", "occupation"):
        pool, size = _pool(pools, field)
        base = base.withColumn(f"__{field}", _draw(seed, field, size)).join(
            pool.withColumnRenamed("__i", f"__{field}").withColumnRenamed("value", field), f"__{field}"
        )
    ssn = F.format_string(
        "%03d-%02d-%04d",
        _draw(seed, "ssn_area", 899) + 1,
        _draw(seed, "ssn_group", 99) + 1,
        _draw(seed, "ssn_serial", 9999) + 1,
    )
    email = F.lower(F.format_string("%s.%s%d@example.com", F.col("first_name"), F.col("last_name"), F.col("id") + 1))
    return base.select(
        (F.col("id") + 1).alias("emp_id"),
        "first_name",
        "last_name",
        "occupation",
        F.regexp_replace(email, r"\s+", "").alias("email"),
        ssn.alias("ssn"),
        (F.lit(MIN_SALARY) + _draw(seed, "salary", MAX_SALARY - MIN_SALARY + 1)).cast("int").alias("salary"),
        F.date_sub(F.lit(as_of).cast("date"), _draw(seed, "dob", MAX_AGE_DAYS).cast("int")).alias("dob"),
    )
