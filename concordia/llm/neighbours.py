"""Find nearest vectors through the order in which they see a set of pivots.

Vectors that lie close together see the same pivots nearest, in much the same
order.  The index posts each vector in the lists of its nearest pivots,
together with its order of pivots.  A query looks into the lists of its own
nearest pivots, ranks what it finds there by length and footrule distance
(how far the pivots' places in both orders are apart), and compares the best
with the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import saved


@dataclass(frozen=True)
class Settings:
    """How thorough the search is.

    ``order``: pivots in a vector's order.  ``posted``: lists for a vector of
    usual length; longer ones, which can be nearest at a wider angle, stand in
    more lists in proportion, up to ``order``.  ``probed`` and
    ``probed_share``: lists for a query, at least so many and at least that
    share of all, as neighbours scatter over more lists the more there are.
    ``ranked``: share of a list, most promising by length and footrule
    distance, that is compared exactly.  The values find nine of ten
    neighbours even among vectors without any clusters.
    """

    order: int = 64
    posted: int = 6
    probed: int = 40
    probed_share: float = 1 / 12
    ranked: float = 0.5
    block: int = 1500
    most_pivots: int = 32_768

    def lists_for_query(self, pivots: int) -> int:
        return min(pivots, max(self.probed, math.ceil(self.probed_share * pivots)))


def usable(vector: Column) -> Column:
    """True for vectors without NULL, infinite or missing components that aren't all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The nearest pivots of each vector by angle, nearest first."""
    near = vectors @ pivots.T
    length = min(length, len(pivots))
    top = np.argpartition(-near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1).astype(np.int32)


def footrule(query: np.ndarray, others: np.ndarray, pivots: int) -> np.ndarray:
    """Sum of the distances between pivots' places in two orders; a pivot that an order lacks stands at its end."""
    length = len(query)
    place = np.full(pivots, length)
    place[query] = np.arange(length)
    there = place[others]
    return np.abs(there - np.arange(length)).sum(1) - (length - there).sum(1) + (length - np.arange(length)).sum()


def _found(block: pd.DataFrame, queries: pd.DataFrame, pivots: int, k: int, ranked: float) -> pd.DataFrame:
    """The nearest vectors of a block for each query."""
    ids, vectors = block.vec_id.to_numpy(), np.stack(block.vector).astype(np.float64)
    seen, most = np.stack(block.order), max(2 * k, int(ranked * len(block)))
    lengths, farthest = np.linalg.norm(vectors, axis=1), seen.shape[1] * (seen.shape[1] + 1)
    found = []
    for query, vector, order in zip(queries.query_id, queries.asked_vector, queries.asked_order):
        near = np.arange(len(ids))
        if len(ids) > most:
            likely = lengths * (farthest - footrule(order, seen, pivots))
            near = np.argpartition(-likely, most - 1)[:most]
        near = near[ids[near] != query]
        vector = vector.astype(np.float64)
        scores = vectors[near] @ vector
        if len(near) > k:  # the last digits depend on a vector's place in the block, so leave some room
            least = np.partition(scores, -k)[-k] - 1e-12 * lengths[near].max() * np.linalg.norm(vector)
            near = near[scores >= least]
        scores = np.cumsum(vectors[near] * vector, axis=1)[:, -1]  # added up in order: equal vectors score the same
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query), ids[near][best], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest(vectors: DataFrame, wanted: Column, k: int = 20, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest vectors by inner product for each row that ``wanted`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, ties by smaller id.  Vectors that are
    NULL, zero or not finite, and those of another length than most, take no
    part.  Pivots are vectors chosen by a hash of their id; their number grows
    with the square root of the table, up to a bound.  Lists that many vectors
    share are cut into blocks.  A query whose lists hold fewer than ``k``
    others looks into all lists.
    """
    spark, s = vectors.sparkSession, settings
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(wanted, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == sizes["size"])
    count = min(s.most_pivots, max(1, int(1.5 * sizes["n"] ** 0.5)))
    chosen = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector").collect()])
    chosen = chosen / np.linalg.norm(chosen, axis=1, keepdims=True)
    shared = spark.sparkContext.broadcast(chosen)

    def order(length: int) -> Callable[[Column], Column]:
        @F.arrow_udf("array<int>")
        def nearest_pivots(column: pa.Array) -> pa.Array:
            values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            found = [orders(values[i : i + 1000], shared.value, length) for i in range(0, len(values), 1000)]
            return pa.array(list(np.concatenate(found)) if found else [], pa.list_(pa.int32()))

        return nearest_pivots

    rows = saved(rows.withColumn("order", order(s.order)(F.col("vector"))), "vector-orders")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usual = rows.agg(F.percentile_approx(length, 0.5)).first()[0]
    places = F.ceil(F.round(s.posted * length / usual, 3)).cast("int")  # rounded, as unit vectors differ in the last digits
    posted = rows.withColumn("pivot", F.explode(F.slice("order", F.lit(1), F.greatest(F.lit(s.posted), F.least(F.lit(s.order), places)))))
    lists = posted.groupBy("pivot").agg(F.ceil(F.count("*") / s.block).cast("int").alias("blocks"))
    posted = posted.join(F.broadcast(lists), "pivot").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))

    def search(queries: DataFrame) -> DataFrame:
        """Answers for queries given with the ``pivot`` of each list to look into."""
        asked = queries.join(F.broadcast(lists), "pivot").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        columns = ["pivot", "block", "vec_id", "vector", "order"]

        def look(_: tuple, block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            if block.empty or queries.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return _found(block, queries, len(shared.value), k, s.ranked)

        asked = asked.select(columns).toDF("asked_pivot", "asked_block", "query_id", "asked_vector", "asked_order")
        pairs = posted.select(columns).groupBy("pivot", "block").cogroup(asked.groupBy("asked_pivot", "asked_block"))
        return pairs.applyInPandas(look, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    queries = rows.filter("asks")
    found = saved(search(queries.withColumn("pivot", F.explode(order(s.lists_for_query(len(chosen)))(F.col("vector"))))), "vector-found")
    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(k, sizes["n"] - 1)).select("query_id")
    short = queries.join(enough, queries.vec_id == enough.query_id, "left_anti")
    rest = search(short.crossJoin(F.broadcast(lists.select("pivot"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.join(enough, "query_id").union(rest).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
