"""Pack documents into shards that are even in bytes, words and rows at once.

Copies of a text form a group that stays together.  Large groups are placed
one by one; the many small ones are first gathered into bundles by hash, so
that there are a few thousand items to place whatever the size of the corpus.
Items go in falling order of size, each to the shard where the dot product of
its needs with the shard's free room is highest: an item with many short rows
goes where rows are free, one with few long rows where bytes are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import saved, word_count

NEEDS = ["bytes", "words", "rows"]


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item, given a row of needs for each.

    Needs count as shares of one bin's even part, so all dimensions weigh the
    same.  Afterwards items move from the fullest bin to the emptiest as long
    as that brings the first dimension closer.
    """
    total = items.sum(0)
    items = items / np.where(total > 0, total / bins, 1)
    room, place = np.ones((bins, items.shape[1])), np.zeros(len(items), int)
    for i in np.argsort(-items.max(1), kind="stable"):
        place[i] = np.argmax(room @ items[i])
        room[place[i]] -= items[i]
    for _ in range(20 * bins):
        full, free = np.argmin(room[:, 0]), np.argmax(room[:, 0])
        gap = room[free, 0] - room[full, 0]
        own = np.flatnonzero((place == full) & (items[:, 0] > 0) & (items[:, 0] < gap))
        if not len(own):
            break
        i = own[np.argmin(np.abs(items[own, 0] - gap / 2))]
        place[i] = free
        room[full] += items[i]
        room[free] -= items[i]
    return place


def assign_shards(docs: DataFrame, shards: int = 16, bundles: int = 4096, slot_rows: int = 100_000) -> DataFrame:
    """Shard and slot of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes
    plus one), ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in
    each shard).  A group is placed alone if it fills more than a bundle's
    even part in any dimension, and split by row only if it would not fit into
    an empty shard.  NULL counts as empty text; repeated rows get a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"), word_count(text).alias("words"), F.lit(1).alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.lit(1)).alias("group"), F.xxhash64("doc_id").alias("mix"),
    )
    rows = saved(rows, "shard-rows")
    sums = [F.sum(c).cast("double").alias(c) for c in NEEDS]
    total = rows.agg(*sums).first()
    part = {c: (total[c] or 1.0) / shards for c in NEEDS}

    def share(of: float) -> Column:
        return F.greatest(*[F.col(c) / (part[c] * of) for c in NEEDS])

    # At most 3 * bundles groups can be large, so their list has a bound.
    large = rows.groupBy("group").agg(*sums).withColumn("pieces", F.ceil(share(1.0)).cast("long"))
    large = saved(large.filter(share(shards / bundles) > 1).select("group", "pieces"), "shard-groups")
    rows = rows.join(F.broadcast(large), "group", "left")
    single = F.col("pieces").isNotNull()
    rows = rows.withColumn("item", F.when(single, F.col("group")).otherwise(F.pmod("group", F.lit(bundles))))
    rows = rows.withColumn("piece", F.when(single, F.pmod("mix", F.col("pieces"))).otherwise(F.lit(-1)))

    items = rows.groupBy("item", "piece").agg(*sums).orderBy("item", "piece").toPandas()
    items["shard"] = pack(items[NEEDS].to_numpy(float).reshape(-1, len(NEEDS)), shards)
    schema = "item long, piece long, shard int"
    places = docs.sparkSession.createDataFrame(list(items[["item", "piece", "shard"]].itertuples(index=False, name=None)), schema)
    placed = rows.join(F.broadcast(places), ["item", "piece"])

    # Slots: number the rows of each small lot, and add what the lots before it hold.
    lots = max(1, int(total["rows"] or 0) // slot_rows)
    placed = placed.withColumn("lot", F.pmod(F.xxhash64("mix"), F.lit(lots)))
    lot_sizes = placed.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = lot_sizes.select("shard", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_lot = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("mix", "doc_id", "group"))
    return placed.withColumn("in_lot", in_lot).join(starts, ["shard", "lot"]).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", (F.col("start") + F.col("in_lot") - 1).alias("slot")
    )
