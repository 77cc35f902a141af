"""Estimation jobs for tables too large to profile exactly every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.jobs import data_files, read
from concordia.operators import approx


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per data table, beside the exact row count."""
    tables = [(name, read(spark, data_dir, name), key) for _, name, key in data_files()]
    return reduce(
        DataFrame.unionByName,
        [
            approx.distinct_key_estimate(df, list(key)).select(F.lit(name).alias("table_name"), "*")
            for name, df, key in tables
        ],
    )


def approx_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """99 ORDER_ID cut points splitting the source order lines into 100 ranges."""
    return approx.key_quantiles(read(spark, data_dir, "src_order_lines"), "ORDER_ID", 100)


def sampled_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of source orders missing or changed on the target, from a 5% sample."""
    return approx.sampled_mismatch_rate(
        read(spark, data_dir, "src_orders"), read(spark, data_dir, "tgt_orders"), ["ORDER_ID"], ["order_id"]
    )
