"""Tables made for others (pseudonyms, invented rows, identifying columns) and the origin of drift."""

from __future__ import annotations

import base64
import hashlib
import hmac
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck, multiset
from tessera.operators.drift import drift_origin
from tessera.operators.entity import linked_groups
from tessera.operators.invented_rows import invent_rows
from tessera.operators.pii import identifying_sets
from tessera.operators.protect import key_frame
from tessera.operators.pseudonyms import Pseudonyms
from tessera.plans import employees, feeds, parameters
from tessera.sources.tables import load_table


def test_pseudonyms_are_keyed_hashes(spark):
    values = [None, "", "123456789", "é", "x" * 10_000]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    for key in (b"k", bytes(range(200, 232)), b"\x00" * 64, b"longer than one block" * 9):  # made-up keys
        made = Pseudonyms(key_frame(spark, key, "a"), "a")
        got = [r[0] for r in frame.select(made.of(F.col("v"), "ssn")).collect()]
        assert got == [None if v is None else hmac.new(key, f"ssn:{v}".encode(), hashlib.sha256).hexdigest() for v in values]
    with pytest.raises(ValueError, match="one usable key"):
        Pseudonyms(key_frame(spark, b"k", "a"), "b")


def test_pseudonymized_records_link_as_the_originals(spark, odd):
    copy = feeds.pseudonymized_join_copy(spark, odd)
    assert copy.columns == ["record_id", "emp_id", "occupation", "ssn_pseudonym", "email_pseudonym"]
    assert copy.where(F.col("ssn_pseudonym") == F.col("email_pseudonym")).count() == 0
    links = copy.select("record_id", F.explode(F.array_compact(F.array(F.col("emp_id").cast("string"), "ssn_pseudonym", "email_pseudonym"))).alias("link"))
    got = linked_groups(copy, links, "record_id", "link")
    assert multiset(got.collect()) == multiset(feeds.employee_entity_resolution(spark, odd).collect())


def test_identifying_sets_against_counting(spark, odd):
    people = load_table(spark, odd, "employees")
    rows = people.select(*employees.READABLE_COLUMNS).collect()
    want = {}
    for size in range(1, 6):
        for chosen in combinations(range(5), size):
            counts = Counter(tuple(r[i] for i in chosen) for r in rows)
            want[",".join(employees.READABLE_COLUMNS[i] for i in chosen)] = (len(counts), sum(n == 1 for n in counts.values()))
    assert {r[0]: (r[1], r[2]) for r in employees.identifying_column_sets(spark, odd).collect()} == want
    assert {tuple(r) for r in identifying_sets(people.limit(0), ["email", "dob"]).collect()} == {("email", 0, 0), ("dob", 0, 0), ("email,dob", 0, 0)}


def test_drift_origin_cases(spark):
    def months(key, qa, uat):
        """One value a month for each side; a string of several letters is a set, '-' NULL and '' no row."""
        for side, states in (("Q", qa), ("U", uat)):
            for month, state in enumerate(states, 1):
                yield from ((key, side, f"2025-{month:02}-03 00:00:00", None if v == "-" else v) for v in state)

    rows = [
        *months("left", ["a", "a", "b"], ["a", "a", "a"]),
        *months("right", ["ab", "c", "ab"], ["ba", "d", "abc"]),
        *months("both", ["-", "a", "x"], ["-", "b", ""]),
        *months("never", ["a", "", "a"], ["b", "", "-"]),
        *months("same", ["a", "b", "ab"], ["b", "a", "baa"]),
        *months(None, ["a", "a", "a"], ["a", "a", ""]),
        ("late", "Q", "2025-09-01 00:00:00", "a"),
        ("late", "other", "2025-03-01 00:00:00", "a"),
        ("late", "U", None, "a"),
    ]
    frame = spark.createDataFrame(rows, "k string, side string, at string, v string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    out = drift_origin(frame, "at", "side", ("Q", "U"), ["k"], "v").collect()
    assert {r.k: (r.last_agreed and r.last_agreed.month, r.moved) for r in out} == {
        "left": (2, "Q"), "right": (1, "U"), "both": (1, "both"), "never": (None, None), None: (2, "U"),
    }
    assert drift_origin(frame.limit(0), "at", "side", ("Q", "U"), ["k"], "v").count() == 0


def test_drift_origin_against_sql(spark, odd):
    assert_same_rows(parameters.parameter_drift_origin(spark, odd), duck(odd), parameters.PARAMETER_DRIFT_ORIGIN_SQL)


def test_invented_parameters_keep_the_shares(spark, odd):
    source = load_table(spark, odd, "env_parameters")
    real, made = source.collect(), parameters.synthetic_parameters(spark, odd).collect()
    n = len(real)
    assert len(made) == n and made[0].__fields__ == real[0].__fields__
    for c in source.columns:
        shares = lambda rows: Counter((r[c] is None if c in ("parameter_value", "updated_timestamp") else r[c]) for r in rows)
        if c != "object_name":
            ours, theirs = shares(real), shares(made)
            assert theirs.keys() <= ours.keys()
            assert max(abs(ours[v] - theirs[v]) / n for v in ours) <= 3 / n**0.5, c
    for c in ("object_name", "parameter_value"):
        assert not ({r[c] for r in real} & {r[c] for r in made}) - {None}
    assert all(r.object_name for r in made)
    times = [r.updated_timestamp for r in real if r.updated_timestamp]
    assert all(min(times) <= r.updated_timestamp <= max(times) for r in made if r.updated_timestamp)


def test_invented_rows_follow_the_seed_only(spark):
    source = spark.createDataFrame(
        [("a", "invented7_1", None)] * 3 + [(None, "x" * 90, None), ("b", None, None)], "c string, t string, at timestamp"
    )
    make = lambda frame, seed: sorted(map(tuple, invent_rows(frame, 300, seed, texts=["t"], times=["at"]).collect()), key=repr)
    first = make(source, 1)
    assert first == make(source.repartition(7, "c"), 1) != make(source, 2)
    assert {c for c, _, _ in first} == {"a", "b", None} and {at for *_, at in first} == {None}
    assert {len(t) for _, t, _ in first if t} == {11, 90} and all(t.startswith("invented8_") for _, t, _ in first if t)
    assert invent_rows(source.limit(0), 5, 1).count() == 0
