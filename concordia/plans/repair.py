"""Changes that bring a drifted target in line with its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.operators.checksums import RowOptions, resolve_columns
from concordia.operators.diff import classify, key_states

INSERT, REPLACE, DELETE = "insert", "replace", "delete"


def _same_key(left: Sequence[str], right: Sequence[str]) -> Column:
    same = F.lit(True)
    for a, b in zip(left, right):
        same = same & F.col(a).eqNullSafe(F.col(b))
    return same


def change_set(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    *,
    padded: Sequence[str] = (),
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """One row per differing key: the target's key columns, ``action``, and the row to store.

    ``insert``: the target lacks the key; ``delete``: the source does, and
    all other columns are NULL; ``replace``: all target rows of the key give
    way to the source's row.  Columns pair by position and take the target's
    names, in the wider of the two types so that no value is cut.  The
    ``padded`` source columns (fixed-width text) lose their trailing spaces.
    A key that the source holds several times brings all its source rows.
    """
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    padded = resolve_columns(source, padded)
    width = len(key)
    names = [f"__k{i}" for i in range(width)]
    differing = classify(key_states(source, key, rows), key_states(target, target_key, rows), width, with_rows=True)
    action = F.when(F.col("source_rows") == 0, DELETE).when(F.col("target_rows") == 0, INSERT).otherwise(REPLACE)

    def stored(from_: str, to: str) -> Column:
        value = F.rtrim(F.col(f"`{from_}`")) if from_ in padded else F.col(f"`{from_}`")
        return F.coalesce(value, F.lit(None).cast(target.schema[to].dataType)).alias(to)

    new = source.select(*[stored(a, b) for a, b in zip(source.columns, target.columns)])
    others = [c for c in target.columns if c not in target_key]
    joined = differing.select(*names, action.alias("action")).join(
        new, _same_key(names, [f"`{k}`" for k in target_key]), "left"
    )
    return joined.select(
        *[F.col(n).alias(k) for n, k in zip(names, target_key)], "action", *[F.col(f"`{c}`") for c in others]
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target's rows with a ``change_set`` carried out; ``target`` itself stays as it is."""
    key = resolve_columns(target, key)
    names = [f"__k{i}" for i in range(len(key))]
    gone = changes.select(*[F.col(f"`{k}`").alias(n) for k, n in zip(key, names)]).distinct()
    kept = target.join(gone, _same_key([f"`{k}`" for k in key], names), "left_anti")
    new = changes.where(F.col("action") != DELETE).select(*[F.col(f"`{c}`") for c in target.columns])
    return kept.unionByName(new)
