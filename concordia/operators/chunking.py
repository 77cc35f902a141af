"""Split rows into N near-equal chunks in a global order, without one task.

``ntile(n).over(Window.orderBy(...))`` moves every row into a single task.
Here the same result is built from a distributed sort instead:

1. The narrow projection (order columns plus whatever the caller keeps) is
   sorted globally.  Spark range-partitions it on the order columns and a
   unique row id, so even a key or a group of identical rows holding a third
   of the table is spread over many tasks.
2. Inside each sorted partition, ``monotonically_increasing_id`` numbers the
   rows consecutively; the result is checkpointed to the shared checkpoint
   folder, so the sampled range boundaries are fixed once and a lost
   executor cannot produce a second, different order.
3. Per-partition row counts and first positions (one row per partition)
   give each partition's offset and the total N; the global zero-based rank
   is offset plus position within the partition.  This small table is
   broadcast; its size is bounded by the number of partitions, not by the
   data.  Several groups (say the two sides of a pair) can be ranked in the
   same sort, each on its own.
4. With q, r = divmod(N, n), the first r chunks take q + 1 rows and the rest
   q, exactly as SQL ``NTILE``.

Ties are broken by the caller's order columns (row hash, then canonical
text where needed); rows still tied are identical in every output column,
so the multiset of results does not depend on how they are broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.session import checkpoint_root

_ROW_ID = "__row_id"
_PART = "__part"
_POS = "__pos"
_COUNT = "__count"
_OFFSET = "__offset"
_TOTAL = "__total"
_RANK = "__rank"


def chunk_of_rank(rank: Column, total: Column, n: int | Column) -> Column:
    """1-based NTILE chunk of a 0-based rank among ``total`` rows in ``n`` chunks."""
    q = (total / F.lit(n)).cast("long")
    r = F.pmod(total, F.lit(n))
    big = r * (q + F.lit(1))
    first = (rank / (q + F.lit(1))).cast("long") + F.lit(1)
    rest = r + ((rank - big) / q).cast("long") + F.lit(1)
    return F.when(rank < big, first).otherwise(rest).cast("int")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None = None,
    *,
    materialized: bool = False,
) -> DataFrame:
    """``df`` plus ``__rank`` (0-based position in ``order``) and ``__total``.

    With ``group`` the rows of each group value are ranked on their own
    (``__total`` is the group's row count), all groups in one sort and one
    checkpoint.  Pass only the columns needed.

    A range-partitioned sort reads its input twice (a sampling pass over
    every row, then the shuffle), so unless ``materialized`` says the input
    is already a checkpoint, the narrow input is checkpointed first: the
    wide source is scanned and rendered once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not materialized:
        df = df.checkpoint(eager=True)
    groups = [F.col(f"`{group}`")] if group else []
    sorted_rows = (
        df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        .sort(*groups, *order, F.col(_ROW_ID))
        .drop(_ROW_ID)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys = [*groups, F.col(_PART)]
    counts = sorted_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias("__first")
    )
    # One row per (group, partition): bounded by the partition count times
    # the number of groups, safe to order in one task and to broadcast.
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups,
        _PART,
        "__first",
        F.coalesce(F.sum(_COUNT).over(running), F.lit(0)).alias(_OFFSET),
        F.sum(_COUNT).over(by_group).alias(_TOTAL),
    )
    join_on = [group, _PART] if group else [_PART]
    return (
        sorted_rows.join(F.broadcast(offsets), join_on)
        .withColumn(_RANK, F.col(_OFFSET) + F.col(_POS) - F.col("__first"))
        .drop(_PART, _POS, _OFFSET, "__first")
    )


def running_total(df: DataFrame, order: Sequence[Column], amount: str) -> DataFrame:
    """``df`` plus ``__before`` (sum of ``amount`` over the rows ahead in ``order``) and ``__total``.

    Like ``global_rank``, for rows that count more or less than once: each
    range of the sort adds up its own rows, and the ranges' sums (one row
    per partition, broadcast) say where each of them starts.
    """
    checkpoint_root(df.sparkSession)
    ranges = (
        df.checkpoint(eager=True)
        .sort(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sums = ranges.groupBy(_PART).agg(F.sum(amount).alias("__sum"))
    ahead = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sums.select(
        _PART,
        F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias(_OFFSET),
        F.sum("__sum").over(Window.partitionBy()).alias(_TOTAL),
    )
    inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(F.broadcast(starts), _PART)
        .withColumn("__before", F.col(_OFFSET) + F.col("__inside"))
        .drop(_PART, _POS, _OFFSET, "__inside")
    )


def assign_chunks(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    *,
    name: str = "chunk_id",
    group: str | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Add ``chunk_id`` (1..min(n, N)) to every row of ``df`` in ``order``.

    ``order`` must be a total order up to rows that are identical in every
    column of ``df``.  With ``group``, each group value is chunked on its
    own.  An empty input gives an empty output; ``n < 1`` is an error.
    """
    if n < 1:
        raise ValueError(f"chunk count must be at least 1, got {n}")
    ranked = global_rank(df, order, group, materialized=materialized)
    return ranked.withColumn(name, chunk_of_rank(F.col(_RANK), F.col(_TOTAL), n)).drop(
        _RANK, _TOTAL
    )


def null_last_key(columns: Sequence[Column]) -> list[Column]:
    """Ascending sort expressions with NULL parts after all values."""
    return [c.asc_nulls_last() for c in columns]


def search_sorted(value: Column, bounds: Column, size: int, default: int) -> Column:
    """1-based index of the first of ``size`` ascending ``bounds`` (an array) at or above ``value``.

    A value above every bound, or NULL, gets ``default``.  A row costs
    log2(size) comparisons, and the expression is as short for ten thousand
    bounds as for ten.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])

    def advance(below: Column, step: Column) -> Column:
        """``below`` bounds are known to be smaller; try ``step`` more."""
        smaller = (below + step <= size) & (F.get(bounds, below + step - 1) < value)
        return F.when(smaller, below + step).otherwise(below)

    found = F.aggregate(steps, F.lit(0), advance, lambda n: F.when(n < size, n + 1).otherwise(F.lit(default)))
    return F.when(value.isNull(), F.lit(default)).otherwise(found).cast("int")


def search_bounds(value: Column, bounds: Sequence, *, default: int) -> Column:
    """``search_sorted`` in a list of plain values; NULL or above all of them: ``default``."""
    return search_sorted(value, F.array(*[F.lit(b) for b in bounds]), len(bounds), default) if bounds else F.lit(default)
