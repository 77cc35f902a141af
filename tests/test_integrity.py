"""Foreign-key orphans on small tables, against a brute-force count."""

from __future__ import annotations

from pyspark.sql import functions as F

from concordia.operators.integrity import orphan_count, orphan_keys


def test_single_column_with_nulls_and_a_hot_parent(spark):
    parents = spark.createDataFrame([(i,) for i in range(10)], "id long")
    # A hot parent (1) holds most children; 50 and 51 have no parent.
    kids = [(1,)] * 300 + [(50,)] * 3 + [(51,)] + [(None,)] * 4 + [(2,)]
    child = spark.createDataFrame(kids, "pid long")
    plain = orphan_count(child, ["pid"], parents, ["id"]).first()
    assert (plain["orphan_rows"], plain["null_key_rows"]) == (4, 4)
    strict = orphan_count(child, ["pid"], parents, ["id"], nulls_are_orphans=True).first()
    assert strict["orphan_rows"] == 8
    keys = {r["key_text"]: r["child_rows"] for r in orphan_keys(child, ["pid"], parents, ["id"]).collect()}
    assert keys == {"50": 3, "51": 1}


def test_composite_key_is_checked_as_a_whole(spark):
    parents = spark.createDataFrame([(1, 1), (2, 2)], "a long, b long")
    child = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (None, 2)], "x long, y long")
    whole = orphan_count(child, ["x", "y"], parents, ["a", "b"]).first()["orphan_rows"]
    assert whole == 2
    # Column by column, every value exists on its own: no orphans found.
    assert orphan_count(child, ["x"], parents, ["a"]).first()["orphan_rows"] == 0
    assert orphan_count(child, ["y"], parents, ["b"]).first()["orphan_rows"] == 0


def test_empty_child_gives_zero(spark):
    parents = spark.createDataFrame([(1,)], "id long")
    child = spark.createDataFrame([], "pid long")
    assert orphan_count(child, ["pid"], parents, ["id"]).first()["orphan_rows"] == 0
    assert orphan_count(child.where(F.lit(False)), ["pid"], parents, ["id"]).count() == 1
