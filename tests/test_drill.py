"""Shared chunks, row classification, column differences and bisection
on small tables built here, checked against brute-force answers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from concordia.operators import diff
from concordia.plans.drilldown import SharedChunks, bisect_mismatches

SCHEMA = "id long, name string, amount decimal(12,2), note string"


def make_source(n=400):
    return [(i * 3, f"n{i}", f"{i}.25", None if i % 5 else f"note {i}") for i in range(1, n + 1)]


def as_frame(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(a, b, Decimal(c), d) for a, b, c, d in rows], SCHEMA)


def brute_kinds(src, tgt):
    s, t = Counter(r[0] for r in src), Counter(r[0] for r in tgt)
    srow = {r[0]: r for r in src}
    trow = {r[0]: r for r in tgt}
    out = {}
    for k in set(s) | set(t):
        if s[k] > 1 or t[k] > 1:
            out[k] = "duplicate"
        elif not t[k]:
            out[k] = "missing"
        elif not s[k]:
            out[k] = "extra"
        elif srow[k] != trow[k]:
            out[k] = "changed"
    return out


@pytest.fixture()
def planted():
    src = make_source()
    tgt = [r for r in src if r[0] not in (30, 600)]  # two rows lost
    tgt = [(a, b + "!" if a == 300 else b, c, d) for a, b, c, d in tgt]  # one changed
    tgt.append((1201, "new", "1.00", None))  # one extra, above every source key
    tgt.append(tgt[10])  # one stored twice
    tgt = [(a, b + "   ", c, d) for a, b, c, d in tgt]  # padding never counts
    return src, tgt


def test_one_lost_row_flags_one_shared_chunk(spark):
    src = make_source()
    tgt = [r for r in src if r[0] != 150]
    shared = SharedChunks(as_frame(spark, src), as_frame(spark, tgt), ["id"], chunks=20)
    assert len(shared.flagged()) == 1


def test_empty_source_flags_nothing(spark):
    shared = SharedChunks(as_frame(spark, []), as_frame(spark, make_source(10)), ["id"], chunks=5)
    assert shared.mismatches().count() == 0


def test_row_diff_equals_brute_force(spark, planted):
    src, tgt = planted
    expected = brute_kinds(src, [(a, b.rstrip(" "), c, d) for a, b, c, d in tgt])
    shared = SharedChunks(as_frame(spark, src), as_frame(spark, tgt), ["id"], chunks=20)
    got = {r["id"]: r["kind"] for r in shared.row_diff().collect()}
    assert got == expected
    whole = {r["id"]: r["kind"] for r in diff.row_diff(as_frame(spark, src), as_frame(spark, tgt), ["id"]).collect()}
    assert whole == expected


def test_diff_counts_and_column_diffs(spark, planted):
    src, tgt = planted
    s, t = as_frame(spark, src), as_frame(spark, tgt)
    counts = diff.diff_counts(s, t, ["id"]).first().asDict()
    assert counts == {"missing": 2, "extra": 1, "changed": 1, "duplicate": 1, "equal": 396}
    changed = spark.createDataFrame([(300,)], "id long")
    cols = diff.column_diffs(s, t, ["id"], changed).collect()
    assert [(r["position"], r["column_name"], r["source_value"], r["target_value"]) for r in cols] == [
        (2, "name", "n100", "n100!")
    ]


def test_bisect_ranges_cover_every_differing_key_once(spark, planted):
    src, tgt = planted
    s, t = as_frame(spark, src), as_frame(spark, tgt)
    ranges = bisect_mismatches(s, t, "id", chunks=4, fanout=3, max_rows=10).collect()
    spans = sorted((r["low_key"], r["high_key"]) for r in ranges)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    keys = brute_kinds(src, [(a, b.rstrip(" "), c, d) for a, b, c, d in tgt])
    for k in keys:
        assert sum(lo <= k <= hi for lo, hi in spans) == 1
    assert all(r["source_rows"] <= 10 or r["level"] > 0 for r in ranges)


def test_duplicates(spark):
    rows = [(1, "a"), (1, "a"), (1, "a "), (2, None), (2, None), (None, "z"), (None, "y")]
    df = spark.createDataFrame(rows, "k long, v string")
    dup_keys = {(r["k"], r["rows"]) for r in diff.duplicate_keys(df, ["k"]).collect()}
    assert dup_keys == {(1, 3), (2, 2), (None, 2)}
    dup_rows = sorted((r["k"], r["copies"]) for r in diff.duplicate_rows(df, ["k"]).collect())
    assert dup_rows == [(1, 2), (2, 2)]


def test_key_profile_and_collisions(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 7)], "a long, b int")
    p = diff.key_profile(df, ["a", "b"]).first().asDict()
    assert p == {
        "rows": 4, "distinct_keys": 3, "null_key_rows": 1, "duplicate_key_rows": 1,
        "min_key": "1|1", "max_key": "3|7",
    }
    assert diff.hash_collisions(df).count() == 0


def test_column_drift_counts_changed_columns(spark, planted):
    src, tgt = planted
    # Change the amount of two more rows so two columns drift.
    tgt = [(a, b, "9.99" if a in (60, 90) else c, d) for a, b, c, d in tgt]
    drift = {
        (r["position"], r["column_name"]): r["changed_rows"]
        for r in diff.column_drift(as_frame(spark, src), as_frame(spark, tgt), ["id"]).collect()
    }
    assert drift == {(2, "name"): 1, (3, "amount"): 2}


def test_rows_of_wanted_keys_drop_out_before_the_join(spark):
    from concordia.operators.diff import with_keys

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (0, "e")], "k int, v string")
    wanted = spark.createDataFrame([(1,), (1,), (None,), (9,)], "id long")
    found = with_keys(rows, ["k"], wanted)
    assert sorted(r.v for r in found.collect()) == ["a", "b", "d"]
    # A semi-join would be moved below the bitmap's join and shuffle every row.
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
