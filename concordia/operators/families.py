"""Differences carried along references, so that related rows are judged as one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.operators.checksums import RowOptions
from concordia.operators.diff import KINDS, row_diff


@dataclass(frozen=True)
class Copy:
    """A table on both sides and the source's name of its key columns; the target's names match without case."""

    source: DataFrame
    target: DataFrame
    key: tuple[str, ...]

    def differences(self, rows: RowOptions = RowOptions()) -> DataFrame:
        return row_diff(self.source, self.target, self.key, rows=rows)


def broken_families(heads: Copy, lines: Copy, owners: Copy) -> DataFrame:
    """Heads (say orders) that differ, or whose lines or owner do.

    ``lines`` hold the head's one key column and more; the source's heads
    name their owner by the owner's key column.  One row per head key:
    head_kind, the number of line keys of each kind, and owner_kind.  Each
    table is compared once as a whole, and only differences are brought
    together; an owner's difference is looked up for the heads that name it.
    """
    (key,), (owner_key,) = heads.key, owners.key
    empty = {"head_kind": F.lit(None).cast("string"), "owner_kind": F.lit(None).cast("string")}
    empty |= {f"{k}_lines": F.lit(0).cast("long") for k in KINDS}

    def part(df: DataFrame, **values) -> DataFrame:
        return df.select(key, *[values.get(name, none).alias(name) for name, none in empty.items()])

    of_lines = lines.differences().groupBy(key).agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}_lines") for k in KINDS]
    )
    parts = [
        part(heads.differences(), head_kind=F.col("kind")),
        part(of_lines, **{f"{k}_lines": F.col(f"{k}_lines") for k in KINDS}),
        part(heads.source.select(key, owner_key).join(owners.differences(), owner_key), owner_kind=F.col("kind")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(*[F.max(name).alias(name) for name in empty])
