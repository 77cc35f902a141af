"""Compare two copies of a table without a key, as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.functions.canonical import canonical_row
from concordia.operators.checksums import RowOptions


def unequal_copies(source: DataFrame, target: DataFrame, rows: RowOptions = RowOptions()) -> DataFrame:
    """Canonical rows that the two sides hold a different number of times.

    Returns canonical_row, source_copies and target_copies.  Each row is
    rendered once and counted by its text.  Copies are added up before they
    move, so a row stored many times costs no more than others.
    """

    def texts(df: DataFrame, source_copies: int) -> DataFrame:
        row = canonical_row(df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape)
        return df.select(row.alias("canonical_row"), F.lit(source_copies).alias("source"))

    counts = texts(source, 1).unionByName(texts(target, 0)).groupBy("canonical_row").agg(
        F.sum("source").cast("long").alias("source_copies"),
        F.sum(1 - F.col("source")).cast("long").alias("target_copies"),
    )
    return counts.where("source_copies <> target_copies")
