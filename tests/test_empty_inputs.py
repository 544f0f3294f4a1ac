"""Operators on empty inputs give empty (or zero) results, not errors."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import catalog_sync, reconcile
from tessera.operators.entity import linked_groups
from tessera.operators.relational import number_rows


def test_empty_reconciliation(spark):
    empty = spark.createDataFrame([], "a string, b int")
    some = spark.createDataFrame([("x", 1)], "a string, b int")
    assert reconcile.table_diff(empty, empty).count() == 0
    assert reconcile.table_diff(empty, some).count() == 1
    assert reconcile.full_outer_match(empty, empty).count() == 0
    assert reconcile.keyed_changes(empty, empty, ["a"], ["b"], "b").count() == 0


def test_empty_numbering_and_plan(spark):
    empty = spark.createDataFrame([], "v int")
    assert number_rows(empty, [F.col("v").asc()], "n").count() == 0
    listing = spark.createDataFrame(
        [], "env string, kind string, database_name string, schema_name string, object_name string, "
        "arguments string, definition string, listed_at timestamp_ntz"
    )
    inv = catalog_sync.normalize_inventory(listing)
    assert catalog_sync.sync_plan(inv, inv).count() == 0


def test_components_without_links(spark):
    records = spark.createDataFrame([("r1",), ("r2",)], "record_id string")
    links = spark.createDataFrame([], "record_id string, link string")
    out = {r.record_id: r.cluster_id for r in linked_groups(records, links, "record_id", "link").collect()}
    assert out == {"r1": "r1", "r2": "r2"}
