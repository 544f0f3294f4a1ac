"""A user's Python function callable from SQL, returning semi-structured results.

The function runs on executors in Arrow batches (a pandas UDF); each call's
result is serialised to JSON text and parsed into a VARIANT in the JVM, and a
call that raises gives NULL instead of failing the query.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def register_function(spark: SparkSession, name: str, func: Callable[..., object]) -> None:
    """Register ``func`` for SQL as ``<name>_json(...)`` returning JSON text, NULL on failure.

    SQL wraps it as ``try_parse_json(<name>_json(...))`` to get a VARIANT.
    """

    def call_row(*values):
        try:
            return json.dumps(func(*values), default=str)
        except Exception:
            return None

    @pandas_udf("string")
    def batch(*columns: pd.Series) -> pd.Series:
        rows = zip(*[c.astype(object).where(c.notna(), None) for c in columns])
        return pd.Series([call_row(*r) for r in rows], dtype=object)

    spark.udf.register(f"{name}_json", batch)
