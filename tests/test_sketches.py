"""Differences named from summaries equal those counted row by row."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from concordia.operators.sketches import read_out, row_versions, sketch_diff, subtract, summary

ROWS = "id long, name string, v string"


def by_count(source, target, key):
    count = Counter()
    for df, sign in ((source, -1), (target, 1)):
        for r in row_versions(df, key).collect():
            count[tuple(r)] += sign
    return {k: n for k, n in count.items() if n}


def by_summary(source, target, key):
    found = sketch_diff(source, target, key, key).collect()
    assert len({r[:2] for r in found}) == len(found)
    return {(r["key_text"], r["row_hash"]): r["surplus"] for r in found}


def test_few_differences_with_odd_keys(spark):
    same = [(i, f"n{i}", "x") for i in range(3000)]
    source = same + [(None, None, None), (1, "", "a"), (2, "é|∅ long key " * 9, "b"), (3, "twice", "c")]
    target = same + [(1, "", "A"), (3, "twice", "c"), (3, "twice", "c"), (3, "twice", "c"), (5, "new", None)]
    a, b = (spark.createDataFrame(rows, ROWS) for rows in (source, target))
    found = by_summary(a, b, ["id", "name"])
    assert found == by_count(a, b, ["id", "name"])
    assert sorted(found.values()) == [-1, -1, -1, 1, 1, 2]


def test_a_small_summary_is_replaced_by_a_larger_one(spark):
    a = spark.range(0, 30_000).select("id", F.lit("n").alias("name"), F.lit("x").alias("v"))
    b = a.withColumn("v", F.when(F.col("id") % 3 == 0, "y").otherwise(F.col("v"))).where("id < 29000")
    cells = subtract(summary(row_versions(a, ["id"]), 4, 5), summary(row_versions(b, ["id"]), 4, 5))
    assert not read_out(cells).where("surplus IS NULL").isEmpty()
    assert by_summary(a, b, ["id"]) == by_count(a, b, ["id"])


def test_equal_and_empty_tables_give_no_rows(spark):
    rows, empty = spark.createDataFrame([(1, "a", "b")] * 500, ROWS), spark.createDataFrame([], ROWS)
    assert by_summary(rows, rows, ["id"]) == {}
    assert by_summary(empty, empty, ["id"]) == {}
    assert list(by_summary(rows, empty, ["id"]).values()) == [-500]


def test_rows_are_rendered_once_however_many_summaries_it_takes(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(v):
        reads.add(1)
        return v

    rows = spark.range(9000).select("id", F.lit("n").alias("name"), F.lit("x").alias("v"))
    other = rows.withColumn("v", F.lit("y"))
    assert len(by_summary(rows.withColumn("v", counted("v")), other, ["id"])) == 18_000
    assert reads.value == 9000
