"""Deleted employees vanish from all tables at once, or from none."""

from __future__ import annotations

import json

import pytest

from tessera.operators.table_set import TableSet
from tessera.sources.tables import load_table


def line_id(line: str) -> int | None:
    try:
        found = json.loads(line)
    except ValueError:
        return None
    value = found.get("emp_id") if isinstance(found, dict) else None
    return value if type(value) is int else None


def first_field(line: str) -> int | None:
    text = line.rstrip("\r").split("\t")[0].strip(" ")
    return int(text) if text.isascii() and text.lstrip("+-").isdigit() else None


def test_tables_switch_together_or_not_at_all(spark):
    a, b = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    tables = TableSet.create(spark, {"x": a, "y": a})

    def state():
        return {name: [r.n for r in df.collect()] for name, df in tables.read().items()}

    broken = b.selectExpr("raise_error('made-up stop between two tables') AS n")
    with pytest.raises(Exception, match="made-up stop"):
        tables.replace({"x": b, "y": broken})
    assert state() == {"x": [1], "y": [1]} and tables.version() == 1
    assert tables.replace({"x": b}) == 2
    assert state() == {"x": [2], "y": [1]}
    assert [r.n for r in tables.read(1)["x"].collect()] == [1]
    # Another job got there first.
    with pytest.raises(RuntimeError, match="another job"):
        tables._commit(2, {})
    assert state() == {"x": [2], "y": [1]}
