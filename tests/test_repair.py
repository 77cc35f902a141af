"""Worklists, change sets, multisets, causes and date sums on small tables with answers worked out here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from concordia.operators.causes import drift_causes
from concordia.operators.chunking import running_total, search_bounds
from concordia.operators.multisets import unequal_copies
from concordia.operators.totals import compare_totals, line_totals
from concordia.plans.partition_sums import check_dates, date_report
from concordia.plans.reconcile import reconcile_frames
from concordia.plans.repair import apply_changes, change_set
from concordia.plans.worklist import mismatch_worklist

ROWS = "id long, v string"


def test_running_total_equals_a_plain_sum(spark):
    rows = [(k, k % 4) for k in range(200)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k long, n long").repartition(5)
    got = {r["k"]: (r["__before"], r["__total"]) for r in running_total(df, [F.col("k").asc_nulls_last()], "n").collect()}
    total, before = sum(n for _, n in rows), 0
    for k, n in rows:
        assert got[k] == (before, total)
        before += n


def test_many_bounds_stay_one_short_expression(spark):
    bounds = list(range(0, 50_000, 5))
    df = spark.range(0, 60_000, 7)
    placed = df.withColumn("c", search_bounds(F.col("id"), bounds, default=-1)).collect()
    assert all(r["c"] == (-(-r["id"] // 5) + 1 if r["id"] <= bounds[-1] else -1) for r in placed)


def test_worklist_has_every_difference_in_one_small_slice(spark):
    source = [(k, f"v{k}") for k in range(0, 4000, 2)]
    target = [(k, v + "!" if k % 500 == 0 else v) for k, v in source if k not in (6, 1234)]
    target += [(7, "new"), (9999, "above all"), (None, "no key"), (20, "v20")]
    found = mismatch_worklist(
        spark.createDataFrame(source, ROWS), spark.createDataFrame(target, ROWS), ["id"], slice_rows=3
    ).collect()
    assert max(r["source_rows"] for r in found) == 3
    totals = Counter()
    for r in found:
        totals += Counter({k: r[k] for k in ("missing", "extra", "changed", "duplicate")})
    assert totals == {"missing": 2, "extra": 3, "changed": 8, "duplicate": 1}
    first = next(r for r in found if r["missing"] and r["low_key"] == "6")
    # Keys 6, 8 and 10 make up slice 2; key 7 is no source key and belongs to the next one's slice.
    assert (first["chunk_id"], first["high_key"], first["extra"]) == (2, "10", 1)
    last = max(found, key=lambda r: r["chunk_id"])
    assert (last["chunk_id"], last["high_key"], last["extra"]) == (667, "∅", 2)


def test_worklist_of_an_empty_source_is_one_slice(spark):
    empty, two = spark.createDataFrame([], ROWS), spark.createDataFrame([(1, "a"), (2, "b")], ROWS)
    (row,) = mismatch_worklist(empty, two, ["id"]).collect()
    assert tuple(row) == (1, "1", "2", 0, 2, 0, 2, 0, 0)
    assert mismatch_worklist(two, two, ["id"]).isEmpty()
    assert mismatch_worklist(empty, empty, ["id"]).isEmpty()


def test_changes_repair_a_copy_once_and_for_all(spark):
    source = spark.createDataFrame([(1, "a  "), (2, "b"), (3, None), (4, "d")], ROWS)
    target = spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (3, None), (5, "e"), (5, "e"), (None, "n")], "ID int, V string")
    changes = change_set(source, target, ["id"], padded=["v"])
    assert changes.schema.simpleString() == "struct<ID:bigint,action:string,V:string>"
    assert {r["ID"]: (r["action"], r["V"]) for r in changes.collect()} == {
        2: ("replace", "b"), 3: ("replace", None), 4: ("insert", "d"), 5: ("delete", None), None: ("delete", None),
    }
    repaired = apply_changes(target, changes, ["ID"])
    assert reconcile_frames(source, repaired, ["id"]).first()["status"] == "MATCH"
    assert change_set(source, repaired, ["id"]).isEmpty()


def test_rows_without_a_key_are_compared_as_multisets(spark):
    source = [("a", 1)] * 300 + [("b", 2)] * 2 + [("c", None)]
    target = [("a ", 1)] * 300 + [("b", 2)] * 3 + [("C", None)]
    schema = "t string, n int"
    found = unequal_copies(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)).collect()
    assert sorted(map(tuple, found)) == [("C|∅", 0, 1), ("b|2", 2, 3), ("c|∅", 1, 0)]


def test_each_differing_field_has_its_first_cause(spark):
    schema = "id long, t string, at timestamp_ntz, n decimal(10,4), d double, late boolean"
    noon = dt.datetime(2024, 1, 1, 12, 0, 0)
    one = Decimal("1.00")
    source = [
        (1, "", noon, one, 1.0, False), (2, "text", noon, one, 1.0, False), (3, "a long text", noon, one, 1.0, False),
        (4, "José", noon, one, 1.0, False), (5, "Ab", noon, one, 1.0, False), (6, "x", noon, one, 1.0, False),
        (7, "x", noon, one, float("nan"), False), (8, "x", noon, one, 1.0, True), (9, None, noon, None, 1.0, False),
    ]
    target = [
        (1, None, noon, one, 1.0, False), (2, " ", noon, None, 1.0, False), (3, "a long", noon, one, 1.0, False),
        (4, "Jose\u0301", noon, one, 1.0, False), (5, "aB", noon + dt.timedelta(days=1, hours=1), one, 1.0, False),
        (6, "x", noon + dt.timedelta(minutes=90), Decimal("1.01"), 1.011, False),
        (7, "x", noon, Decimal("0.9899"), 1.0, False), (8, "y", noon, one, 1.0, True), (9, "new", noon, one, 1.0, False),
    ]
    found = drift_causes(
        spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), ["id"], late=F.col("late")
    ).collect()
    assert {(r["column_name"], r["cause"]): r["fields"] for r in found} == {
        ("t", "blank"): 1, ("t", "lost"): 1, ("t", "truncated"): 1, ("t", "unicode"): 1, ("t", "case"): 1,
        ("t", "late"): 1, ("t", "other"): 1, ("at", "hours"): 1, ("at", "other"): 1, ("n", "lost"): 1,
        ("n", "cent"): 1, ("n", "other"): 2, ("d", "other"): 2,
    }


def test_totals_count_a_line_once_for_each_of_its_orders(spark):
    lines = spark.createDataFrame([(1, 2), (1, 3), (2, None), (9, 4), (None, 5)], "k long, v int")
    orders = spark.createDataFrame([(1, "EUR"), (1, "EUR"), (1, None), (2, "USD"), (3, "USD")], "k long, c string")
    totals = line_totals(lines, orders, "k", F.col("v"), {"c": F.col("c")})
    assert {r["c"]: (r["lines"], r["value"]) for r in totals.collect()} == {
        "EUR": (4, Decimal("10.00")), "USD": (1, Decimal("0.00")), None: (4, Decimal("14.00")),
    }
    assert compare_totals(totals, totals, ["c"]).where("difference <> 0 or source_lines <> target_lines").isEmpty()


def test_a_date_is_checked_again_without_touching_others(spark, scratch):
    schema = "id long, day timestamp_ntz, v string"

    def rows(changed=()):
        return [
            (i, None if i % 9 == 0 else dt.datetime(2024, 1, 1 + i % 3, 23, 59), "x" if i in changed else f"v{i}")
            for i in range(60)
        ]

    source, store = spark.createDataFrame(rows(), schema), f"{scratch}/sums"
    broken = spark.createDataFrame(rows(changed=[1, 2]), schema)
    check_dates(source, broken, ["id"], "day", store, chunks=4)

    def accepted():
        return {r["partition_date"]: r["accepted"] for r in date_report(spark, store).collect()}

    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    assert accepted() == {None: True, one: True, two: False, three: False}
    # The second check sees sound rows on one date only; all others keep what the first one found.
    check_dates(source, source, ["id"], "day", store, [two], chunks=4)
    assert accepted() == {None: True, one: True, two: True, three: False}
    # A date that both sides have lost leaves the report.
    check_dates(source.where("day is null"), source.where("day is null"), ["id"], "day", store, [three, None], chunks=4)
    assert accepted() == {None: True, one: True, two: True}
    assert date_report(spark, store).agg(F.sum("source_rows")).first()[0] == sum(1 for i, d, _ in rows() if d is None or d.date() != three)


def test_keyless_comparison_reads_each_side_once(spark, scratch):
    from concordia.operators.multisets import unequal_copies

    for side, values in (("source", ["a", "a", "b"]), ("target", ["a", "b", "b", "c"])):
        spark.createDataFrame([(v,) for v in values], "v string").write.parquet(f"{scratch}/{side}")
    found = unequal_copies(*[spark.read.parquet(f"{scratch}/{side}") for side in ("source", "target")])
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1), ("b", 1, 2), ("c", 0, 1)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
