"""Exact control totals of detail rows by attributes of the rows they belong to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def line_totals(
    lines: DataFrame, orders: DataFrame, key: str, value: Column, groups: Mapping[str, Column]
) -> DataFrame:
    """``lines`` and ``value`` per group of ``orders``; a line counts once for each order row of its key.

    Lines are added up per key and order rows are counted per key and group
    before the two meet, so repeated rows on both sides multiply as numbers,
    never as rows.  Lines without an order count where all groups are NULL.
    Sums are exact decimals; one that does not fit 36 digits before the
    point is an error.
    """
    held = lines.select(F.col(key).alias("__key"), F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE).alias("__value"))
    per_key = held.groupBy("__key").agg(F.count(F.lit(1)).alias("__lines"), F.sum("__value").alias("__value"))
    owners = (
        orders.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"), *[c.alias(name) for name, c in groups.items()])
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    copies = F.coalesce("__copies", F.lit(1))
    joined = per_key.join(owners, "__key", "left").select(
        *groups, (F.col("__lines") * copies).alias("__lines"), (F.col("__value") * copies).cast(TOTAL_TYPE).alias("__value")
    )
    return joined.groupBy(*groups).agg(
        F.sum("__lines").cast("long").alias("lines"), F.sum("__value").cast(TOTAL_TYPE).alias("value")
    )


def compare_totals(source: DataFrame, target: DataFrame, groups: list[str]) -> DataFrame:
    """Both sides' ``line_totals`` in one row per group; NULL groups match each other."""
    zero = F.lit(0).cast(TOTAL_TYPE)

    def labelled(df: DataFrame, side: str) -> DataFrame:
        return df.select(*groups, F.lit(side).alias("side"), "lines", "value")

    def of(side: str, column: str, none: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col(column))), none)

    both = labelled(source, "source").unionByName(labelled(target, "target"))
    out = both.groupBy(*groups).agg(
        of("source", "lines", F.lit(0)).alias("source_lines"),
        of("target", "lines", F.lit(0)).alias("target_lines"),
        of("source", "value", zero).alias("source_value"),
        of("target", "value", zero).alias("target_value"),
    )
    return out.withColumn("difference", (F.col("target_value") - F.col("source_value")).cast(TOTAL_TYPE))
