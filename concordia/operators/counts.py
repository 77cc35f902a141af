"""Exact row counts, their comparison and the optional checksum size gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, every row counted (repeats and NULLs included).

    On Parquet this reads no columns: the count comes from row-group
    metadata and a one-row final aggregate.
    """
    return df.agg(F.count(F.lit(1)).alias("rows"))


def compare_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_rows, target_rows, status MATCH or DIFF."""
    labelled = row_count(source).select(F.lit("source").alias("side"), "rows").unionByName(
        row_count(target).select(F.lit("target").alias("side"), "rows")
    )
    both = labelled.agg(
        F.max(F.when(F.col("side") == "source", F.col("rows"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("rows"))).alias("target_rows"),
    )
    return both.select(
        "source_rows",
        "target_rows",
        F.when(F.col("source_rows") == F.col("target_rows"), "MATCH").otherwise("DIFF").alias("status"),
    )


def size_gate(source: DataFrame, max_rows: int | None) -> DataFrame:
    """One row: source_rows and checksummed (true when at most ``max_rows``; no limit when None)."""
    counted = row_count(source).select(F.col("rows").alias("source_rows"))
    allowed = F.lit(True) if max_rows is None else F.col("source_rows") <= F.lit(max_rows)
    return counted.select("source_rows", allowed.alias("checksummed"))
