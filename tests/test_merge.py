"""Latest-wins merges: ties, repeats, NULL overwrites and batch-split invariance."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inspectra.operators.current import merge_latest

SCHEMA = "k bigint, v string, t timestamp"


def _t(h):
    return dt.datetime(2025, 1, 1, h)


ROWS = [
    (1, "a", _t(1)), (1, "b", _t(2)),            # later landing wins
    (2, "x", _t(3)), (2, "y", _t(3)),            # differing rows tie: conflict
    (3, "same", _t(1)), (3, "same", _t(1)),      # exact repeats count once
    (4, "old", _t(1)), (4, None, _t(5)),         # a NULL in the winner replaces the old value
    (5, "p", _t(2)), (5, "q", _t(2)), (5, "r", _t(4)),  # a later row resolves an earlier tie
]


def _state(current, conflicts):
    return (sorted((r.k, r.v) for r in current.collect()),
            sorted({r.k for r in conflicts.collect()}))


def test_merge_rules(spark):
    current, conflicts = merge_latest(spark.createDataFrame(ROWS, SCHEMA), "k", "t")
    assert _state(current, conflicts) == ([(1, "b"), (3, "same"), (4, None), (5, "r")], [2])


def _python_merge(rows):
    """The merge rules applied naively: per key, the distinct rows at the greatest time."""
    by_key = {}
    for k, v, t in rows:
        by_key.setdefault(k, set()).add((v, t))
    current, conflicts = [], set()
    for k, versions in by_key.items():
        latest = max(t for _, t in versions)
        top = {v for v, t in versions if t == latest}
        if len(top) == 1:
            current.append((k, next(iter(top))))
        else:
            conflicts.add(k)
    return sorted(current, key=repr), sorted(conflicts)


ROW = st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None, ""]), st.integers(0, 2).map(_t))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=14), cut=st.integers(0, 14))
def test_merge_matches_naive_rules_for_any_rows_and_split(spark, rows, cut):
    current, conflicts = merge_latest(spark.createDataFrame(rows, SCHEMA), "k", "t")
    got = (sorted(((r.k, r.v) for r in current.collect()), key=repr), sorted({r.k for r in conflicts.collect()}))
    assert got == _python_merge(rows)
    first, second = rows[:cut], rows[cut:]
    if first and second:
        c1, x1 = merge_latest(spark.createDataFrame(first, SCHEMA), "k", "t")
        again = c1.unionByName(x1).unionByName(spark.createDataFrame(second, SCHEMA))
        c2, x2 = merge_latest(again, "k", "t")
        assert (sorted(((r.k, r.v) for r in c2.collect()), key=repr),
                sorted({r.k for r in x2.collect()})) == got


def test_rows_that_differ_only_in_where_a_null_stands_are_conflicts(spark):
    t = _t(0)
    schema = "id long, room string, note string, defect struct<labels: array<string>>, at timestamp"
    rows = [(1, "Kitchen", None, None, t), (1, None, "Kitchen", None, t),
            (2, "a", "b", (None,), t), (2, "a", "b", None, t), (3, "a", None, ([],), t), (3, "a", None, ([None],), t),
            (4, None, None, None, t), (4, None, None, None, t)]
    current, conflicts = merge_latest(spark.createDataFrame(rows, schema), "id", "at")
    assert [r.id for r in current.collect()] == [4]
    assert {r.id for r in conflicts.collect()} == {1, 2, 3}


def test_columns_left_out_still_tell_rows_apart(spark):
    rows = spark.createDataFrame([(1, 5, "a", "x"), (1, 5, "a", "y"), (2, 5, "b", "x"), (2, 4, "c", "x")],
                                 "k int, s long, kept string, other string").withColumn("t", F.timestamp_seconds("s")).drop("s")
    current, conflicts = merge_latest(rows, "k", "t", ["k", "kept"])
    assert [tuple(r) for r in current.collect()] == [(2, "b")]
    assert {r.other for r in conflicts.collect()} == {"x", "y"}
