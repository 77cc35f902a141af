"""Foreign-key orphans: child rows whose key tuple has no parent.

The child side is first reduced to one row per distinct key tuple with its
row count (partial aggregation on the map side), so a parent that a large
share of the children point at, such as one hot customer, costs one row in
the shuffle.  The reduced tuples are anti-joined on the whole tuple with the
distinct parent tuples; counts are summed back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.operators.checksums import resolve_columns
from concordia.operators.diff import key_text_of


def _any_null(cols: Sequence[str]) -> Column:
    return F.exists(F.array(*[F.col(f"`{c}`").isNull() for c in cols]), lambda x: x)


def orphan_groups(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Distinct child key tuples with a NULL part or no parent: key columns,
    ``child_rows`` and ``null_key`` (true when a part is NULL)."""
    child_columns = resolve_columns(child, child_columns)
    parent_columns = resolve_columns(parent, parent_columns)
    if len(child_columns) != len(parent_columns):
        raise ValueError("child and parent column lists differ in length")
    width = len(child_columns)
    groups = child.groupBy(*[F.col(f"`{c}`").alias(f"__c{i}") for i, c in enumerate(child_columns)]).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    names = [f"__c{i}" for i in range(width)]
    groups = groups.withColumn("null_key", _any_null(names))
    parents = parent.select(
        *[F.col(f"`{p}`").alias(f"__p{i}") for i, p in enumerate(parent_columns)]
    ).where(~_any_null([f"__p{i}" for i in range(width)])).distinct()
    cond = [F.col(f"__c{i}") == F.col(f"__p{i}") for i in range(width)]
    out = groups.join(parents, cond, "left_anti")  # a key with a NULL part matches no parent and stays
    return out.select(
        *[F.col(f"__c{i}").alias(c) for i, c in enumerate(child_columns)], "child_rows", "null_key"
    )


def orphan_count(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
    *,
    nulls_are_orphans: bool = False,
) -> DataFrame:
    """One row: ``orphan_rows`` and ``null_key_rows``.

    By default a child row with a NULL key part is not an orphan, as SQL
    constraints treat it; ``nulls_are_orphans`` counts it too.
    """
    groups = orphan_groups(child, child_columns, parent, parent_columns)
    null_rows = F.coalesce(F.sum(F.when(F.col("null_key"), F.col("child_rows"))), F.lit(0))
    lost_rows = F.coalesce(F.sum(F.when(~F.col("null_key"), F.col("child_rows"))), F.lit(0))
    orphans = lost_rows + null_rows if nulls_are_orphans else lost_rows
    return groups.agg(
        orphans.cast("long").alias("orphan_rows"),
        null_rows.cast("long").alias("null_key_rows"),
    )


def orphan_keys(
    child: DataFrame,
    child_columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Distinct missing parent tuples (NULL parts excluded): ``key_text``, ``child_rows``."""
    child_columns = resolve_columns(child, child_columns)
    groups = orphan_groups(child, child_columns, parent, parent_columns).where(~F.col("null_key"))
    typed = groups.select(*[F.col(f"`{c}`") for c in child_columns], "child_rows")
    return typed.select(key_text_of(typed, child_columns).alias("key_text"), "child_rows")
