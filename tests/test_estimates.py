"""Estimates stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from concordia.operators import approx, diff


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).alias("k"), F.col("id"))
    est = approx.distinct_key_estimate(df, ["k"]).first()
    assert est["rows"] == 200_000
    assert abs(est["distinct_keys_estimate"] - 50_000) <= 0.05 * 50_000
    small = approx.distinct_key_estimate(spark.range(999).withColumnRenamed("id", "k"), ["k"]).first()
    assert small["distinct_keys_estimate"] == 999


def test_quantile_cuts_split_evenly(spark):
    df = spark.range(100_000).select(((F.col("id") * 7919) % 100_003).alias("k"))
    cuts = approx.key_quantiles(df, "k", 100).orderBy("q").collect()
    assert [r["q"] for r in cuts] == list(range(1, 100))
    values = sorted(r[0] for r in df.collect())
    m = len(values)
    import bisect

    for r in cuts:
        below = bisect.bisect_right(values, r["cut"])
        assert abs(below - r["q"] * m / 100) <= 0.01 * m
    assert all(a["cut"] <= b["cut"] for a, b in zip(cuts, cuts[1:]))


def test_sampled_rate_within_bound(spark):
    src = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") % 13).cast("string").alias("v"))
    tgt = src.where("k % 10 <> 3").withColumn("v", F.when(F.col("k") % 10 == 4, "x").otherwise(F.col("v")))
    got = approx.sampled_mismatch_rate(src, tgt, ["k"]).first()
    exact = diff.row_diff(src, tgt, ["k"]).count() / 20_000
    m = got["sampled_rows"]
    assert abs(got["rate_estimate"] - exact) <= 4 * math.sqrt(exact * (1 - exact) / m) + 1 / m


def test_whole_sample_counts_every_kind_of_bad_row(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "x"), (3, "c"), (3, "c")], "k long, v string")
    got = approx.sampled_mismatch_rate(src, tgt, ["k"], fraction=1.0).first()
    assert tuple(got) == (4, 3, 0.75)


def test_order_estimate_agrees_with_all_orders(spark, sf001):
    from concordia.jobs import drill, estimates

    got = estimates.sampled_mismatch_rate(spark, sf001).first()
    orders = spark.read.parquet(f"{sf001}/src_orders.parquet").count()
    bad = drill.diff_summary(spark, sf001).where("table_name = 'ORDERS'").first()
    extra_copies = diff.duplicate_keys(spark.read.parquet(f"{sf001}/tgt_orders.parquet"), ["order_id"]).count()
    assert bad["duplicate"] == extra_copies  # every repeated key is on the source too
    exact = (bad["missing"] + bad["changed"] + bad["duplicate"]) / orders
    m = got["sampled_rows"]
    assert m > 0 and abs(got["rate_estimate"] - exact) <= 4 * math.sqrt(exact * (1 - exact) / m) + 1 / m
