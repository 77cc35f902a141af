"""Row hashes per side, chunk checksums and their comparison.

A side is any DataFrame plus its key columns.  Only the key columns and the
32-bit row hash leave the scan, so the shuffles that follow move a few bytes
per row whatever the width of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.functions.canonical import canonical_row, digest_parts, hash32, render_value
from concordia.operators.chunking import assign_chunks, null_last_key, search_sorted

ORDER_KEY = "key"
ORDER_KEY_TEXT = "key_text"
ORDER_ROW_HASH = "row_hash"

CHUNK_SUMS_SCHEMA = "chunk_id int, chunk_sum bigint, rows_in_chunk bigint"
MISMATCH_COLUMNS = [
    "chunk_id",
    "source_sum",
    "target_sum",
    "source_rows",
    "target_rows",
]


@dataclass(frozen=True)
class RowOptions:
    """How rows are rendered before hashing.

    ``columns`` narrows or reorders the fields (names or 1-based positions);
    ``empty_as_null`` renders text that is empty after trimming as NULL.
    """

    columns: tuple | None = None
    empty_as_null: bool = False
    escape: bool = True


@dataclass(frozen=True)
class ChunkSpec:
    """How a side is cut into chunks: key columns, chunk count and order.

    ``order`` is ``key`` (the key's own order), ``key_text`` (each key part
    by its canonical text) or ``row_hash`` (no usable key: row hash, then
    canonical text).  NULL key parts sort last; ties go by row hash.
    """

    key: tuple[str, ...] = ()
    chunks: int = 100
    order: str = ORDER_KEY
    rows: RowOptions = field(default_factory=RowOptions)


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Stored names of ``names``, matched without case."""
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for n in names:
        if n.lower() not in by_lower:
            raise KeyError(f"column {n!r} not found among {df.columns}")
        out.append(by_lower[n.lower()])
    return out


def hashed_rows(
    df: DataFrame,
    key: Sequence[str] = (),
    rows: RowOptions = RowOptions(),
    *,
    keep_row: bool = False,
    keep_digest: bool = False,
) -> DataFrame:
    """Key columns plus ``row_hash`` (and the canonical ``row`` / its MD5 in two numbers, ``digest0`` and ``digest1``)."""
    key = resolve_columns(df, key)
    row = canonical_row(
        df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape
    )
    out = df.select(*[F.col(f"`{k}`") for k in key], row.alias("__row"))
    if keep_digest:
        first, second = digest_parts(F.col("__row"))
        out = out.withColumns({"digest0": first, "digest1": second})
    out = out.withColumn("row_hash", hash32(F.col("__row")))
    keep = [*key, "row_hash"]
    if keep_row:
        out = out.withColumnRenamed("__row", "row")
        keep.append("row")
    if keep_digest:
        keep += ["digest0", "digest1"]
    return out.select(*[F.col(f"`{c}`") for c in keep])


def order_columns(df: DataFrame, key: Sequence[str], order: str) -> list[Column]:
    """Sort expressions for a hashed side under the given order mode."""
    if order == ORDER_KEY:
        parts = [F.col(f"`{k}`") for k in key]
    elif order == ORDER_KEY_TEXT:
        types = {f.name: f.dataType for f in df.schema.fields}
        parts = [render_value(F.col(f"`{k}`"), types[k]) for k in key]
    elif order == ORDER_ROW_HASH:
        return [F.col("row_hash").asc(), F.col("row").asc()]
    else:
        raise ValueError(f"unknown chunk order {order!r}")
    return [*null_last_key(parts), F.col("row_hash").asc()]


def chunked_rows(df: DataFrame, spec: ChunkSpec) -> DataFrame:
    """Key columns, ``row_hash`` and ``chunk_id`` for every row of one side."""
    key = resolve_columns(df, spec.key)
    if spec.order != ORDER_ROW_HASH and not key:
        raise ValueError("a key is needed unless the order is row_hash")
    hashed = hashed_rows(df, key, spec.rows, keep_row=spec.order == ORDER_ROW_HASH)
    chunked = assign_chunks(hashed, order_columns(hashed, key, spec.order), spec.chunks)
    if spec.order == ORDER_ROW_HASH:
        chunked = chunked.drop("row")
    return chunked


def chunk_sums(chunked: DataFrame) -> DataFrame:
    """Sum of row hashes (64-bit) and row count per chunk."""
    return chunked.groupBy("chunk_id").agg(
        F.sum("row_hash").cast("long").alias("chunk_sum"),
        F.count(F.lit(1)).alias("rows_in_chunk"),
    )


def compare_chunk_sums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Chunks whose sum or row count differs, or that exist on one side only.

    Both inputs have one row per chunk (``chunk_id, chunk_sum,
    rows_in_chunk``), so the full join is over at most 2n small rows.
    """
    s = source.select(
        "chunk_id", F.col("chunk_sum").alias("source_sum"), F.col("rows_in_chunk").alias("source_rows")
    )
    t = target.select(
        "chunk_id", F.col("chunk_sum").alias("target_sum"), F.col("rows_in_chunk").alias("target_rows")
    )
    joined = s.join(t, "chunk_id", "full")
    same = F.col("source_sum").eqNullSafe(F.col("target_sum")) & F.col("source_rows").eqNullSafe(
        F.col("target_rows")
    )
    return joined.where(~same).select(*MISMATCH_COLUMNS)


def chunk_key_ranges(chunked: DataFrame, key: str) -> DataFrame:
    """Smallest and largest non-NULL key and the row count of every chunk."""
    return chunked.groupBy("chunk_id").agg(
        F.min(F.col(f"`{key}`")).alias("min_key"),
        F.max(F.col(f"`{key}`")).alias("max_key"),
        F.count(F.lit(1)).alias("rows_in_chunk"),
    )


def table_checksum(df: DataFrame, rows: RowOptions = RowOptions()) -> DataFrame:
    """One row: ``rows`` and ``checksum`` (sum of row hashes, 0 when empty)."""
    hashed = hashed_rows(df, (), rows)
    return hashed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("row_hash"), F.lit(0)).cast("long").alias("checksum"),
    )


# --- shared chunk bounds -------------------------------------------------


def _order_struct(key: Sequence[str]) -> Column:
    """Composite key as a struct that orders NULL parts after all values."""
    parts = []
    for i, k in enumerate(key):
        parts.append(F.col(f"`{k}`").isNull().alias(f"n{i}"))
        parts.append(F.col(f"`{k}`").alias(f"v{i}"))
    return F.struct(*parts)


def _bound_value(key: Sequence[str]) -> Column:
    return F.col(f"`{key[0]}`") if len(key) == 1 else _order_struct(key)


def source_bounds(source_chunked: DataFrame, key: Sequence[str]) -> tuple[list, int]:
    """Largest key of each source chunk, in chunk order, and the chunk count.

    One row per chunk reaches the driver: the chunk count bounds its size.
    A chunk without a complete key takes the bound before it, or at the start
    the one after it; where no chunk has one, there are no bounds.
    """
    key = resolve_columns(source_chunked, key)
    value = _bound_value(key)
    if len(key) == 1:
        agg = F.max(value)
    else:
        # the largest tuple whose parts are all present
        agg = F.max(F.when(~F.exists(F.array(*[F.col(f"`{k}`").isNull() for k in key]), lambda x: x), value))
    rows = (
        source_chunked.groupBy("chunk_id").agg(agg.alias("bound")).orderBy("chunk_id").collect()
    )
    last = rows[-1]["chunk_id"] if rows else 0
    bounds = [tuple(r["bound"]) if len(key) > 1 and r["bound"] else r["bound"] for r in rows]
    known = next((b for b in bounds if b is not None), None)
    if known is None:
        return [], last
    for i, b in enumerate(bounds):
        known = bounds[i] = known if b is None else b
    return bounds, last


def assign_shared_chunks(
    hashed: DataFrame, key: Sequence[str], bounds: Sequence, last_chunk: int
) -> DataFrame:
    """``chunk_id`` from source bounds: first bound >= key; above all or NULL: last."""
    key = resolve_columns(hashed, key)
    value = _bound_value(key)
    if len(key) > 1:
        any_null = F.exists(F.array(*[F.col(f"`{k}`").isNull() for k in key]), lambda x: x)
        value = F.when(~any_null, value)
    if not bounds:
        return hashed.withColumn("chunk_id", F.lit(last_chunk))
    value_type = hashed.select(value.alias("v")).schema[0].dataType
    # A one-value subquery holds the bounds, so plans stay short however many there are.
    schema = T.StructType([T.StructField("bounds", T.ArrayType(value_type))])
    held = hashed.sparkSession.createDataFrame([(list(bounds),)], schema).scalar()
    chunk = search_sorted(F.col("__value"), F.col("__bounds"), len(bounds), last_chunk)
    return (
        hashed.withColumns({"__bounds": held, "__value": value}).withColumn("chunk_id", chunk).drop("__bounds", "__value")
    )


# --- several sides in one sort -------------------------------------------


def _positional(df: DataFrame, spec: ChunkSpec, label: str) -> DataFrame:
    """Hashed rows of one side with key columns renamed ``__k0..`` and a side label."""
    key = resolve_columns(df, spec.key)
    hashed = hashed_rows(df, key, spec.rows, keep_row=spec.order == ORDER_ROW_HASH)
    cols = [F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(key)]
    extra = ["row"] if spec.order == ORDER_ROW_HASH else []
    return hashed.select(F.lit(label).alias("__side"), *cols, "row_hash", *extra)


def side_chunk_sums(sides: Sequence[tuple[str, DataFrame, ChunkSpec]]) -> DataFrame:
    """``side, chunk_id, chunk_sum, rows_in_chunk`` for several sides.

    Each side is chunked on its own, in its own key order.  When the sides
    share the chunk count, the order mode and the key types, they are
    ranked in one distributed sort and one checkpoint (grouped by side),
    which halves the passes for a pair; otherwise each side is sorted alone.
    """
    parts = [_positional(df, spec, label) for label, df, spec in sides]
    specs = [spec for _, _, spec in sides]
    same_shape = (
        len({(s.chunks, s.order) for s in specs}) == 1
        and len({tuple(f.dataType.simpleString() for f in p.schema.fields) for p in parts}) == 1
    )
    groups = [parts] if same_shape else [[p] for p in parts]
    out = None
    for group in groups:
        union = group[0]
        for p in group[1:]:
            union = union.unionByName(p)
        width = len([c for c in union.columns if c.startswith("__k")])
        spec = specs[0] if same_shape else specs[parts.index(group[0])]
        order = order_columns(union, [f"__k{i}" for i in range(width)], spec.order)
        chunked = assign_chunks(union, order, spec.chunks, group="__side")
        sums = chunked.groupBy(F.col("__side").alias("side"), "chunk_id").agg(
            F.sum("row_hash").cast("long").alias("chunk_sum"),
            F.count(F.lit(1)).alias("rows_in_chunk"),
        )
        out = sums if out is None else out.unionByName(sums)
    return out
