"""Property tests: reconciliation against plain-Python multiset arithmetic on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from table_checks import multiset

from tessera.operators import reconcile

values = st.sampled_from(["a", "b", None])
rows = st.lists(st.tuples(values, st.sampled_from([1, 2, None])), max_size=8)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def plain_diff(left, right, null_safe):
    def matches(row, other):
        if not null_safe and any(v is None for v in row):
            return False
        return row in other

    out = [("L", *r) for r in left if not matches(r, set(right))]
    out += [("R", *r) for r in right if not matches(r, set(left))]
    return out


def plain_full_match(left, right):
    lc, rc = Counter(left), Counter(right)
    out = []
    for row in set(left) | set(right):
        nullish = any(v is None for v in row)
        if not nullish and lc[row] and rc[row]:
            out += [(True, True, *row)] * (lc[row] * rc[row])
        else:
            out += [(True, False, *row)] * lc[row] + [(False, True, *row)] * rc[row]
    return out


@SETTINGS
@given(left=rows, right=rows, null_safe=st.booleans())
def test_diff_equals_multiset_rule(spark, left, right, null_safe):
    schema = "k string, v int"
    got = reconcile.table_diff(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), labels=("L", "R"), null_safe=null_safe
    ).collect()
    assert multiset(got) == multiset(plain_diff(left, right, null_safe))


@SETTINGS
@given(left=rows, right=rows)
def test_full_match_equals_join_rule(spark, left, right):
    schema = "k string, v int"
    got = reconcile.full_outer_match(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), flags=("l", "r")
    ).collect()
    assert multiset(got) == multiset(plain_full_match(left, right))
