"""Cut a pair into small slices of its key order and list those that differ.

The number of slices grows with the table, so neither their bounds nor a list
of them may pass through the driver or into an expression.  A slice follows
from a count instead: with the source cut into n near-equal chunks, the chunk
whose largest key is the first at or above key k is the one that holds the
source row after all those with smaller keys.  So each side is reduced to one
row per key, the keys are classified, and one distributed running total over
their order gives every key its chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.functions.canonical import render_field
from concordia.operators.checksums import RowOptions, resolve_columns
from concordia.operators.chunking import chunk_of_rank, null_last_key, running_total
from concordia.operators.diff import KINDS, classify, key_states


def mismatch_worklist(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    *,
    slice_rows: int = 500,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """One row per slice of at most ``slice_rows`` source rows that holds a differing key.

    Returns chunk_id, low_key and high_key (canonical text of the slice's
    smallest and largest key on either side), source_rows, target_rows and
    the number of keys of each kind of difference.  Keys compare as tuples
    with NULL parts last; keys above all source keys belong to the last
    slice, and an empty source has the one slice 1.  A key that the source
    holds several times lies whole in the slice where it begins, which may
    then hold more rows.
    """
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    width = len(key)
    names = [f"__k{i}" for i in range(width)]
    kinds = classify(
        key_states(source, key, rows), key_states(target, target_key, rows), width, with_equal=True, with_rows=True
    )
    placed = running_total(kinds, null_last_key([F.col(n) for n in names]), "source_rows")
    total = F.col("__total")
    position = F.least(F.col("__before"), total - 1)
    slices = F.ceil(total / slice_rows).cast("long")
    chunk = F.when(total > 0, chunk_of_rank(position, total, slices)).otherwise(F.lit(1))
    types = {n: kinds.schema[n].dataType for n in names}
    tuples = F.struct(*[c for n in names for c in (F.col(n).isNull().alias(f"null{n}"), F.col(n))])

    def text(of: str) -> Column:
        return F.concat_ws("|", *[render_field(F.col(of)[n], types[n]) for n in names])

    found = placed.withColumn("chunk_id", chunk).groupBy("chunk_id").agg(
        F.min(tuples).alias("low"),
        F.max(tuples).alias("high"),
        *[F.sum(c).cast("long").alias(c) for c in ("source_rows", "target_rows")],
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in KINDS],
    )
    return found.where(" + ".join(KINDS) + " > 0").select(
        "chunk_id", text("low").alias("low_key"), text("high").alias("high_key"), "source_rows", "target_rows", *KINDS
    )
