"""Pair rows that seem missing with rows that seem extra but hold the same content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.operators.chunking import global_rank


def pair_by_content(lost: DataFrame, stray: DataFrame) -> DataFrame:
    """One-to-one pairs of rows with equal ``content``: columns ``lost_id`` and ``stray_id``.

    Both inputs have ``id`` and ``content``.  Among rows of one content the
    lowest ids pair first, and what one side holds more often stays out.  Rows
    are numbered by one distributed sort and pair on content and number, so a
    content that very many rows share is spread over many tasks.
    """
    both = lost.select(F.lit(0).alias("side"), "content", "id").unionByName(stray.select(F.lit(1).alias("side"), "content", "id"))
    ranked = global_rank(both, [F.col("content"), F.col("id")], "side")
    starts = ranked.groupBy("side", "content").agg(F.min("__rank").alias("start"))
    numbered = ranked.join(starts, ["side", "content"]).select("side", "content", "id", (F.col("__rank") - F.col("start")).alias("place"))
    left, right = (numbered.where(F.col("side") == i).select("content", "place", F.col("id").alias(n)) for i, n in enumerate(("lost_id", "stray_id")))
    return left.join(right, ["content", "place"]).select("lost_id", "stray_id")
