"""Locate differences: shared chunk bounds, then rows, then ranges.

Per-side chunking lets one lost row shift every later chunk.  Shared bounds
fix that: the source is chunked once, the largest key of each source chunk
becomes a bound, and both sides' rows go to the first bound at or above
their key.  One lost target row then flags exactly one chunk, and only the
rows of flagged chunks are classified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.operators.checksums import (
    ORDER_KEY,
    RowOptions,
    assign_shared_chunks,
    chunk_sums,
    compare_chunk_sums,
    hashed_rows,
    order_columns,
    resolve_columns,
    source_bounds,
)
from concordia.operators.chunking import assign_chunks, chunk_of_rank, global_rank
from concordia.operators.diff import classify, digest_states

_MISMATCH_SCHEMA = (
    "chunk_id int, source_sum bigint, target_sum bigint, source_rows bigint, target_rows bigint"
)


class SharedChunks:
    """Shared-bound chunk assignment of a pair (bounds come from the source).

    Each side is rendered and hashed once into a narrow checkpointed
    projection (key, row hash, MD5 digest of the row); the bounds, the chunk
    sums and the row classification all read that projection, never the
    wide table again.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        key: Sequence[str],
        target_key: Sequence[str] | None = None,
        chunks: int = 100,
        rows: RowOptions = RowOptions(),
    ):
        self.source, self.target, self.rows = source, target, rows
        self.key = resolve_columns(source, key)
        self.target_key = resolve_columns(target, target_key or key)
        names = [f"__k{i}" for i in range(len(self.key))]
        self.names = names
        self.src = _narrow(source, self.key, names, rows)
        self.tgt = _narrow(target, self.target_key, names, rows)
        order = order_columns(self.src, names, ORDER_KEY)
        # Bounds need no digests, so the sort leaves them behind.
        chunked = assign_chunks(self.src.select(*names, "row_hash"), order, chunks, materialized=True)
        self.bounds, self.last_chunk = source_bounds(chunked, names)

    def assign(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return assign_shared_chunks(df, key, self.bounds, self.last_chunk)

    def mismatches(self) -> DataFrame:
        """Differing shared chunks: chunk_id, both sums and both counts."""
        spark = self.source.sparkSession
        if self.last_chunk == 0:
            return spark.createDataFrame([], _MISMATCH_SCHEMA)
        src = self.assign(self.src, self.names)
        tgt = self.assign(self.tgt, self.names)
        return compare_chunk_sums(chunk_sums(src), chunk_sums(tgt))

    def flagged(self) -> list[int]:
        """Ids of differing chunks (at most the chunk count)."""
        return [r["chunk_id"] for r in self.mismatches().select("chunk_id").collect()]

    def row_diff(self, flagged: Sequence[int] | None = None) -> DataFrame:
        """Differing keys of the flagged chunks with their kind."""
        flagged = self.flagged() if flagged is None else flagged
        # At most one id per chunk.
        wanted = F.broadcast(self.source.sparkSession.createDataFrame([(c,) for c in flagged], "chunk_id int"))

        def states(df: DataFrame) -> DataFrame:
            inside = self.assign(df, self.names).join(wanted, "chunk_id", "left_semi")
            return digest_states(inside.select(*self.names, "digest0", "digest1"), len(self.names))

        out = classify(states(self.src), states(self.tgt), len(self.key))
        return out.select(*[F.col(f"__k{i}").alias(k) for i, k in enumerate(self.key)], "kind")


def _narrow(df: DataFrame, key: Sequence[str], names: Sequence[str], rows: RowOptions) -> DataFrame:
    """Key columns renamed ``__k0..``, row hash and digest, checkpointed once."""
    hashed = hashed_rows(df, key, rows, keep_digest=True)
    return hashed.select(
        *[F.col(f"`{k}`").alias(n) for k, n in zip(key, names)], "row_hash", "digest0", "digest1"
    ).checkpoint(eager=True)


def bisect_mismatches(
    source: DataFrame,
    target: DataFrame,
    key: str,
    target_key: str | None = None,
    *,
    chunks: int = 100,
    fanout: int = 10,
    max_rows: int = 100,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Narrow differing shared chunks by repeated splitting.

    Level 0 is the shared chunking.  A differing range with more than
    ``max_rows`` source rows is split into ``fanout`` shared sub-chunks of
    its own rows (bounds from its source rows), and only differing parts are
    split again.  Every level is a handful of distributed joins and
    aggregates keyed by range id: source ranks come from one global sort,
    sub-bounds are per-range aggregates joined back on the range id, so no
    list of ranges ever passes through the driver.  Result: level, low_key,
    high_key (smallest and largest key of the range's rows on either side),
    source_rows, target_rows.
    """
    spark = source.sparkSession
    key = resolve_columns(source, [key])[0]
    target_key = resolve_columns(target, [target_key or key])[0]
    shared = SharedChunks(source, target, [key], [target_key], chunks, rows)
    schema = "level int, low_key bigint, high_key bigint, source_rows bigint, target_rows bigint"
    if shared.last_chunk == 0:
        return spark.createDataFrame([], schema)

    # Source rows with their global rank in (key, row_hash) order, from the
    # narrow projections the shared chunking already made.
    src_h = shared.src.select(F.col("__k0").alias("k"), "row_hash")
    ranked = global_rank(src_h, [F.col("k").asc_nulls_last(), F.col("row_hash").asc()], materialized=True)
    src = shared.assign(ranked, ["k"]).select(
        "k", "row_hash", F.col("__rank").alias("rank"), F.array(F.col("chunk_id")).alias("path")
    )
    tgt_h = shared.tgt.select(F.col("__k0").alias("k"), "row_hash")
    tgt = shared.assign(tgt_h, ["k"]).select("k", "row_hash", F.array(F.col("chunk_id")).alias("path"))

    finals = []
    level = 0
    while True:
        s_agg = src.groupBy("path").agg(
            F.sum("row_hash").alias("s_sum"), F.count(F.lit(1)).alias("s_rows"),
            F.min("k").alias("s_min"), F.max("k").alias("s_max"), F.min("rank").alias("s_first"),
        )
        t_agg = tgt.groupBy("path").agg(
            F.sum("row_hash").alias("t_sum"), F.count(F.lit(1)).alias("t_rows"),
            F.min("k").alias("t_min"), F.max("k").alias("t_max"),
        )
        ranges = s_agg.join(t_agg, "path", "full")
        same = F.col("s_sum").eqNullSafe(F.col("t_sum")) & F.col("s_rows").eqNullSafe(F.col("t_rows"))
        differing = ranges.where(~same)
        splittable = (
            (F.coalesce(F.col("s_rows"), F.lit(0)) > max_rows) & (F.col("s_min") != F.col("s_max"))
        )
        differing = differing.withColumn("split", F.coalesce(splittable, F.lit(False))).checkpoint(eager=True)
        finals.append(
            differing.where(~F.col("split")).select(
                F.lit(level).alias("level"),
                F.least("s_min", "t_min").alias("low_key"),
                F.greatest("s_max", "t_max").alias("high_key"),
                F.coalesce("s_rows", F.lit(0)).alias("source_rows"),
                F.coalesce("t_rows", F.lit(0)).alias("target_rows"),
            )
        )
        to_split = differing.where("split").select("path", "s_rows", "s_first", "s_min", "s_max")
        if to_split.isEmpty():
            break
        # Sub-chunks of each range: NTILE of the source rows' local rank.
        src_in = src.join(to_split, "path")
        sub = chunk_of_rank(F.col("rank") - F.col("s_first"), F.col("s_rows"), fanout)
        bounds = (
            src_in.withColumn("sub", sub)
            .groupBy("path", "sub", "s_min", "s_max")
            .agg(F.max("k").alias("bound"))
            # One repeated key may end every part; its smaller keys then split off at the first one.
            .withColumn("bound", F.when((F.col("sub") == 1) & (F.col("bound") == F.col("s_max")), F.col("s_min")).otherwise(F.col("bound")))
            .groupBy("path")
            .agg(F.array_sort(F.collect_list(F.struct("sub", "bound"))).alias("bounds"))
        )

        def descend(rows_df: DataFrame) -> DataFrame:
            joined = rows_df.join(bounds, "path")
            above = F.filter("bounds", lambda b: b["bound"] < F.col("k"))
            pos = F.size(above) + F.lit(1)
            last = F.size("bounds")
            child = F.when(F.col("k").isNull() | (pos > last), last).otherwise(pos)
            return joined.withColumn("path", F.concat("path", F.array(child.cast("int")))).drop("bounds")

        src = descend(src.join(to_split.select("path"), "path", "left_semi")).select("k", "row_hash", "rank", "path")
        tgt = descend(tgt.join(to_split.select("path"), "path", "left_semi")).select("k", "row_hash", "path")
        src = src.checkpoint(eager=True)
        tgt = tgt.checkpoint(eager=True)
        level += 1
    out = finals[0]
    for f in finals[1:]:
        out = out.unionByName(f)
    return out
