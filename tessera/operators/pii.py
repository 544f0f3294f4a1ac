"""Personal-data checks: field validation and column scans for identity numbers and emails.

All checks are Spark regular expressions evaluated in the JVM.  A scan of a
table is a single aggregation over every text column at once (one pass, no
shuffle beyond the final merge of per-task counts).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators.relational import evaluate_once, quote

# local@domain: non-empty parts without white space or @, and a dot in the domain.
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]*\.[^\s@]*$"
# Identity number: 3-2-4 digits with dashes, or nine digits.
SSN_SHAPE = r"^([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9})$"
BLANK = r"^\s*$"


def email_like(c: Column) -> Column:
    """Trimmed text shaped like an email address (case does not matter)."""
    return F.trim(c).rlike(EMAIL_SHAPE)


def ssn_like(c: Column) -> Column:
    """Trimmed text shaped like an identity number."""
    return F.trim(c).rlike(SSN_SHAPE)


def normalized_ssn(c: Column) -> Column:
    """Spaces and dashes removed; NULL unless nine ASCII digits, not all zeros."""
    digits = F.regexp_replace(c, "[ -]", "")
    return F.when(digits.rlike("^[0-9]{9}$") & (digits != "000000000"), digits)


def normalized_email(c: Column) -> Column:
    """Trimmed and lower-cased; NULL unless it holds exactly one @."""
    e = F.lower(F.trim(c))
    return F.when(F.length(e) - F.length(F.regexp_replace(e, "@", "")) == 1, e)


def validation_problems(as_of: str = "2026-06-30", min_salary: int = 30_000, max_salary: int = 120_000) -> Column:
    """Names of the failed checks, in check order; empty when the row passes.

    A shape or range check applies only when its missing check passed.
    """
    email, ssn, salary, dob = F.col("email"), F.col("ssn"), F.col("salary"), F.col("dob")
    email_missing = email.isNull() | email.rlike(BLANK)
    ssn_missing = ssn.isNull() | ssn.rlike(BLANK)
    ssn_digits = F.regexp_replace(ssn, "[ -]", "")
    as_of_date = F.lit(as_of).cast("date")
    checks = [
        ("email_missing", email_missing),
        ("email_shape", ~email_missing & ~email_like(email)),
        ("ssn_missing", ssn_missing),
        ("ssn_shape", ~ssn_missing & (~ssn_digits.rlike("^[0-9]{9}$") | (ssn_digits == "000000000"))),
        ("salary_missing", salary.isNull()),
        ("salary_range", salary.isNotNull() & ((salary < min_salary) | (salary > max_salary))),
        ("dob_missing", dob.isNull()),
        ("dob_range", dob.isNotNull() & ((dob > as_of_date) | (dob < F.add_months(as_of_date, -360)))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_employees(df: DataFrame) -> DataFrame:
    """One row per employee failing any check: ``emp_id`` and ``problems``."""
    checked = evaluate_once(df.select("emp_id", validation_problems().alias("problems")))
    return checked.where(F.size("problems") > 0)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def scan_columns(
    df: DataFrame, table_name: str, columns: Sequence[str] | None = None, with_rows: bool = False
) -> DataFrame:
    """Per text column: non-NULL values, identity-number-like and email-like values.

    One aggregation computes all counts for all columns in a single pass;
    the one-row result is then unpivoted to one row per column.  With
    ``with_rows`` the table's row count is added as ``rows``.
    """
    columns = list(columns if columns is not None else text_columns(df))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        col = F.col(quote(c))
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(ssn_like(col)).alias(f"s{i}"),
            F.count_if(email_like(col)).alias(f"e{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"s{i}").alias("ssn_like"),
                F.col(f"e{i}").alias("email_like"),
            )
            for i, c in enumerate(columns)
        ]
    )
    out = [
        F.lit(table_name).alias("table_name"),
        "r.column_name",
        F.col("r.non_null").cast("bigint").alias("non_null"),
        F.col("r.ssn_like").cast("bigint").alias("ssn_like"),
        F.col("r.email_like").cast("bigint").alias("email_like"),
    ]
    if with_rows:
        out.append(F.col("__rows").cast("bigint").alias("rows"))
    return wide.select("__rows", F.explode(rows).alias("r")).select(*out)


def sample_size(max_error: float, confidence: float) -> int:
    """Rows needed so a share is within ``max_error`` with the given confidence (Hoeffding)."""
    return math.ceil(math.log(2 / (1 - confidence)) / (2 * max_error**2))


def sampled_scan(
    df: DataFrame,
    table_name: str,
    max_error: float = 0.01,
    confidence: float = 0.99,
    seed: int = 17,
) -> DataFrame:
    """Shares of identity-number-like and email-like values, estimated from a row sample.

    The fraction is chosen so that the emptiest column that has values at all
    is expected to give 25% more of them than the Hoeffding bound asks for;
    small tables are read whole.  Counting the values costs no pattern match.
    """
    need = sample_size(max_error, confidence)
    filled = [n for n in df.agg(F.lit(0), *[F.count(F.col(f"`{c}`")) for c in text_columns(df)]).first() if n]
    fraction = min(1.0, 1.25 * need / min(filled)) if filled else 1.0
    sample = df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    scanned = scan_columns(sample, table_name, text_columns(df), with_rows=True)
    return scanned.select(
        "table_name",
        "column_name",
        F.when(F.col("non_null") > 0, F.col("ssn_like") / F.col("non_null")).alias("ssn_share"),
        F.when(F.col("non_null") > 0, F.col("email_like") / F.col("non_null")).alias("email_share"),
        F.col("rows").alias("sampled_rows"),
    )


def identifying_sets(people: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_set, distinct_values, singled_out)`` for every non-empty combination of ``columns``.

    ``singled_out`` counts rows whose values no other row has; NULL equals
    NULL.  Equal rows collapse before they are grouped by all combinations at
    once, of which there are 2^columns, so name a handful of columns.
    """
    sets = [[c for i, c in enumerate(columns) if chosen >> i & 1] for chosen in range(1, 2 ** len(columns))]
    # Spark numbers a grouping by the columns that are not in it, the last column being the lowest bit.
    number = {sum(1 << len(columns) - 1 - i for i, c in enumerate(columns) if c not in s): ",".join(s) for s in sets}
    copies = people.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    grouped = copies.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.sum("__n").alias("__n"), F.grouping_id().alias("__set")
    )
    counts = grouped.groupBy("__set").agg(F.count(F.lit(1)).alias("d"), F.count_if(F.col("__n") == 1).alias("s"))
    names = people.sparkSession.createDataFrame(list(number.items()), "__set bigint, column_set string")
    return names.join(counts, "__set", "left").select(
        "column_set", F.coalesce("d", F.lit(0)).alias("distinct_values"), F.coalesce("s", F.lit(0)).alias("singled_out")
    )
