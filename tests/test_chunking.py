"""Distributed chunking equals SQL NTILE and never needs one task."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from concordia.operators.checksums import ChunkSpec, chunked_rows
from concordia.operators.chunking import assign_chunks, search_bounds


def ntile_sizes(total: int, n: int) -> list[int]:
    q, r = divmod(total, n)
    return [q + 1] * r + [q] * (n - r) if total >= n else [1] * total


def chunk_sizes(spark, total: int, n: int) -> list[int]:
    df = spark.range(total).withColumn("h", F.lit(0))
    out = assign_chunks(df, [F.col("id")], n).groupBy("chunk_id").count().orderBy("chunk_id").collect()
    return [r["count"] for r in out]


def test_sizes_follow_ntile(spark):
    assert chunk_sizes(spark, 10, 4) == [3, 3, 2, 2]
    assert chunk_sizes(spark, 3, 100) == [1, 1, 1]
    assert chunk_sizes(spark, 0, 5) == []
    assert chunk_sizes(spark, 1000, 7) == ntile_sizes(1000, 7)


def test_chunk_count_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        assign_chunks(spark.range(3), [F.col("id")], 0)


def test_larger_key_never_gets_smaller_chunk(spark):
    rows = [(random.Random(i).randint(0, 50),) for i in range(500)]
    df = spark.createDataFrame(rows, "k long")
    out = chunked_rows(df, ChunkSpec(("k",), 13)).select("k", "chunk_id").collect()
    by_key = sorted((r["k"], r["chunk_id"]) for r in out)
    assert all(a[1] <= b[1] for a, b in zip(by_key, by_key[1:]))


@settings(max_examples=12, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=0, max_size=60),
    n=st.integers(1, 12),
)
def test_equals_builtin_ntile(spark, keys, n):
    rows = [(k, f"v{i % 3}") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, v string")
    ours = chunked_rows(df, ChunkSpec(("k",), n)).select("k", "row_hash", "chunk_id")
    hashed = chunked_rows(df, ChunkSpec(("k",), 1)).select("k", "row_hash")
    w = Window.orderBy(F.col("k").asc_nulls_last(), F.col("row_hash"))
    builtin = hashed.select("k", "row_hash", F.ntile(n).over(w).alias("chunk_id"))
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, builtin.collect()))


def test_composite_and_text_orders(spark):
    rows = [(o, l) for o in (1, 2, 10) for l in (1, 2, 10, None)]
    df = spark.createDataFrame(rows, "o long, l int")
    out = chunked_rows(df, ChunkSpec(("o", "l"), len(rows))).orderBy("chunk_id").collect()
    assert [(r["o"], r["l"]) for r in out][:4] == [(1, 1), (1, 2), (1, 10), (1, None)]
    text = chunked_rows(df, ChunkSpec(("o", "l"), len(rows), "key_text")).orderBy("chunk_id").collect()
    assert [(r["o"], r["l"]) for r in text][:4] == [(1, 1), (1, 10), (1, 2), (1, None)]
    assert [r["o"] for r in text][4] == 10


def test_no_single_partition_exchange(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 7)
    out = chunked_rows(df, ChunkSpec(("v",), 10))
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # The only single-task steps run over the per-partition count table
    # (one row per partition), never over table rows.
    for i, line in enumerate(lines):
        if "SinglePartition" in line or "Window" in line:
            below = " ".join(lines[i + 1 : i + 3])
            assert "__part" in below and ("HashAggregate" in below or "Sort" in below or "Exchange" in below)


def test_search_bounds_matches_brute_force(spark):
    bounds = [3, 3, 8, 15, 40]
    values = list(range(-2, 45)) + [None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [r[0] for r in df.select(search_bounds(F.col("x"), bounds, default=9)).collect()]

    def expected(v):
        if v is None:
            return 9
        for i, b in enumerate(bounds):
            if b >= v:
                return i + 1
        return 9

    assert got == [expected(v) for v in values]


def test_search_bounds_on_texts_matches_brute_force(spark):
    bounds = ["b", "b", "d's", "k\\\\z", "x"]
    values = ["a", "b", "c", "d's", "e", "k", "k\\\\z", "l", "x", "y", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [
        r[0]
        for r in df.select(search_bounds(F.col("s"), bounds, default=7)).collect()
    ]

    def expected(v):
        if v is None:
            return 7
        for i, b in enumerate(bounds):
            if b >= v:
                return i + 1
        return 7

    assert got == [expected(v) for v in values]


def test_hot_key_is_split_across_partitions(spark):
    from concordia.operators.chunking import global_rank

    # A third of the rows share one key (and one identical payload).
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("h"),
    ).repartition(8)
    # Adaptive execution would merge this tiny sort output into one partition.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, [F.col("k"), F.col("h")])
        hot_parts = ranked.where("k = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert hot_parts > 1
    ranks = sorted(r["__rank"] for r in ranked.select("__rank").collect())
    assert ranks == list(range(n))
    sizes = [r["count"] for r in assign_chunks(df, [F.col("k"), F.col("h")], 7).groupBy("chunk_id").count().orderBy("chunk_id").collect()]
    assert sizes == ntile_sizes(n, 7)
