"""Row-level drill-down: classify keys, compare columns, find repeats.

Each side is first reduced to one row per key value (row count and the MD5
of the canonical row), with map-side partial aggregation, so a key or a
batch of copies holding a large share of the table collapses before the
shuffle and the join that follows is one row per key and side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.functions.canonical import (
    canonical_row,
    digest_parts,
    hash32,
    render_field,
    render_value,
    rendered_fields,
)
from concordia.operators.checksums import RowOptions, resolve_columns

KINDS = ("missing", "extra", "changed", "duplicate")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


_DEFAULTS = {
    "string": "''", "boolean": "false", "date": "DATE '1970-01-01'",
    "timestamp": "TIMESTAMP '1970-01-01 00:00:00'", "timestamp_ntz": "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
    "binary": "X''",
}


def null_safe_keys(df: DataFrame, names: Sequence[str]) -> list[Column] | None:
    """``__v{i}`` (the key part, NULL replaced by a fixed value of its type)
    and ``__n{i}`` (whether it was NULL) for each key column.

    Grouping and joining on these pairs treats NULL parts as equal with a
    plain equality join, so the join reuses the grouping's partitioning.
    None when a key type has no simple default (nested types).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for i, n in enumerate(names):
        t = types[n]
        simple = t.simpleString()
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
            default = F.lit(0).cast(t)
        elif simple in _DEFAULTS:
            default = F.expr(_DEFAULTS[simple]).cast(t)
        else:
            return None
        out.append(F.coalesce(F.col(f"`{n}`"), default).alias(f"__v{i}"))
        out.append(F.col(f"`{n}`").isNull().alias(f"__n{i}"))
    return out


def group_states(keyed: DataFrame, width: int, aggs: Sequence[Column]) -> DataFrame:
    """Per key value aggregates with ``__k{i}`` restored, grouped null-safely when possible."""
    names = [f"__k{i}" for i in range(width)]
    safe = null_safe_keys(keyed, names)
    if safe is None:
        return keyed.groupBy(*names).agg(*aggs)
    grouped = keyed.select(*safe, *[c for c in keyed.columns if c not in names]).groupBy(
        *[f"__v{i}" for i in range(width)], *[f"__n{i}" for i in range(width)]
    ).agg(*aggs)
    restored = [
        F.when(F.col(f"__n{i}"), F.lit(None)).otherwise(F.col(f"__v{i}")).alias(f"__k{i}") for i in range(width)
    ]
    return grouped.select(*restored, *grouped.columns)


def key_states(df: DataFrame, key: Sequence[str], rows: RowOptions = RowOptions()) -> DataFrame:
    """One row per key value: ``__rows``, and ``__digest0`` and ``__digest1`` (the MD5 of its canonical row).

    Key columns are renamed ``__k0, __k1, ...`` so that two sides with
    differently named keys line up by position.
    """
    key = resolve_columns(df, key)
    first, second = digest_parts(
        canonical_row(df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape)
    )
    keyed = df.select(
        *[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(key)], first.alias("digest0"), second.alias("digest1")
    )
    return digest_states(keyed, len(key))


def digest_states(keyed: DataFrame, width: int) -> DataFrame:
    """``key_states`` of rows that already hold ``__k{i}`` and their digests.

    Digests matter only for keys with one row, whose smallest parts are its own.
    """
    aggs = [F.min(f"digest{i}").alias(f"__digest{i}") for i in (0, 1)]
    return group_states(keyed, width, [F.count(F.lit(1)).alias("__rows"), *aggs])


KEY_BITS = 1 << 27


def _key_slot(df: DataFrame, key: Sequence[str]) -> Column:
    """One of ``KEY_BITS`` places for a row's key; keys equal on two sides share it, whatever their types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.pmod(F.xxhash64(*[render_value(F.col(f"`{k}`"), types[k]) for k in key]), F.lit(KEY_BITS))


def with_keys(df: DataFrame, key: Sequence[str], wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is in ``wanted``, whose columns are key parts in the same order; NULL parts match.

    A bitmap of the wanted keys, 16 MB at most, goes to all tasks, so that
    nearly all other rows drop out before the join moves any.
    """
    slot = _key_slot(wanted, wanted.columns)
    bits = wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")
    )
    place = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (
        df.withColumn("__slot", _key_slot(df, key))
        .withColumn("__bucket", F.bitmap_bucket_number("__slot"))
        .join(F.broadcast(bits), "__bucket")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1)
        .select(*_cols(df.columns))
    )
    # Not a semi-join, which Spark would carry out before the bitmap's.
    renamed = wanted.distinct().toDF(*[f"__w{i}" for i in range(len(key))])
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"__w{i}")) for i, k in enumerate(key)]
    return likely.join(renamed, same).select(*_cols(df.columns))


def classify(
    source: DataFrame, target: DataFrame, width: int, *, with_equal: bool = False, with_rows: bool = False
) -> DataFrame:
    """Full join of two ``key_states`` results and a ``kind`` per key value.

    duplicate: more than one row on either side; missing: only on the
    source; extra: only on the target; changed: different canonical rows;
    equal (only with ``with_equal``): on both sides once with equal rows.
    NULL key parts match each other.  ``with_rows`` adds ``source_rows`` and
    ``target_rows``, 0 for a side without the key.
    """
    encoded = all(f"__v{i}" in source.columns and f"__v{i}" in target.columns for i in range(width))
    pairs = [(f"__v{i}", f"__n{i}") for i in range(width)] if encoded else []
    s = source.select(
        *[F.col(f"__k{i}").alias(f"__s{i}") for i in range(width)],
        *[F.col(c).alias(f"__s{c}") for p in pairs for c in p],
        F.col("__rows").alias("__srows"),
        F.struct("__digest0", "__digest1").alias("__sdigest"),
    )
    t = target.select(
        *[F.col(f"__k{i}").alias(f"__t{i}") for i in range(width)],
        *[F.col(c).alias(f"__t{c}") for p in pairs for c in p],
        F.col("__rows").alias("__trows"),
        F.struct("__digest0", "__digest1").alias("__tdigest"),
    )
    if encoded:
        # Plain equality on (value, is-NULL): NULL parts match, and the join
        # reuses the partitioning of both sides' per-key aggregates.
        cond = [F.col(f"__s{c}") == F.col(f"__t{c}") for p in pairs for c in p]
    else:
        cond = [F.col(f"__s{i}").eqNullSafe(F.col(f"__t{i}")) for i in range(width)]
    joined = s.join(t, cond, "full")
    kind = (
        F.when((F.col("__srows") > 1) | (F.col("__trows") > 1), F.lit("duplicate"))
        .when(F.col("__trows").isNull(), F.lit("missing"))
        .when(F.col("__srows").isNull(), F.lit("extra"))
        .when(F.col("__sdigest") != F.col("__tdigest"), F.lit("changed"))
    )
    if with_equal:
        kind = kind.otherwise(F.lit("equal"))
    present_in_source = F.col("__srows").isNotNull()
    keys = [
        F.when(present_in_source, F.col(f"__s{i}")).otherwise(F.col(f"__t{i}")).alias(f"__k{i}")
        for i in range(width)
    ]
    counts = [F.coalesce(f"__{s}rows", F.lit(0)).alias(f"{n}_rows") for s, n in (("s", "source"), ("t", "target"))]
    out = joined.select(*keys, kind.alias("kind"), *(counts if with_rows else []))
    return out if with_equal else out.where(F.col("kind").isNotNull())


def row_diff(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Differing key values with their kind, named as the source key."""
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    out = classify(key_states(source, key, rows), key_states(target, target_key, rows), len(key))
    return out.select(*[F.col(f"__k{i}").alias(k) for i, k in enumerate(key)], "kind")


def diff_counts(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """One row: numbers of missing, extra, changed, duplicate and equal key values."""
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    kinds = classify(
        key_states(source, key, rows), key_states(target, target_key, rows), len(key), with_equal=True
    )
    return kinds.agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in (*KINDS, "equal")]
    )


def column_diffs(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    changed_keys: DataFrame,
    target_key: Sequence[str] | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Per changed key and position, the two canonical field texts that differ.

    ``changed_keys`` holds the source key columns of keys known to be on each
    side once; only their rows are rendered and joined.
    """
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    names = target.columns
    wanted = changed_keys.select(*_cols(key)).checkpoint(eager=True)

    def side(df: DataFrame, k: Sequence[str], prefix: str) -> DataFrame:
        return with_keys(df, k, wanted).select(
            *[F.col(f"`{a}`").alias(f"{prefix}{i}") for i, a in enumerate(k)],
            F.array(*rendered_fields(df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape)).alias(
                prefix
            ),
        )

    s = side(source, key, "__src")
    t = side(target, target_key, "__tgt")
    joined = s.join(t, [F.col(f"__src{i}").eqNullSafe(F.col(f"__tgt{i}")) for i in range(len(key))])
    width = len(rows.columns) if rows.columns else min(len(source.columns), len(target.columns))
    positions = list(rows.columns) if rows.columns else list(range(1, width + 1))
    entries = F.array(
        *[
            F.struct(
                F.lit(p if isinstance(p, int) else i + 1).alias("position"),
                F.lit(names[(p if isinstance(p, int) else i + 1) - 1]).alias("column_name"),
                F.col("__src")[i].alias("source_value"),
                F.col("__tgt")[i].alias("target_value"),
            )
            for i, p in enumerate(positions)
        ]
    )
    exploded = joined.select(
        *[F.col(f"__src{i}").alias(k) for i, k in enumerate(key)], F.explode(entries).alias("e")
    )
    return exploded.where(F.col("e.source_value") != F.col("e.target_value")).select(
        *key, "e.position", "e.column_name", "e.source_value", "e.target_value"
    )


def column_drift(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Per column position, how many changed keys differ in that column.

    Keys are classified over the whole tables; only keys on both sides once
    with different rows are compared column by column.
    """
    key = resolve_columns(source, key)
    changed = row_diff(source, target, key, target_key, rows).where(F.col("kind") == "changed")
    diffs = column_diffs(source, target, key, changed.select(*_cols(key)), target_key, rows)
    return diffs.groupBy("position", "column_name").agg(F.count(F.lit(1)).alias("changed_rows"))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key tuples held by more than one row, with the row count; NULLs group together."""
    key = resolve_columns(df, key)
    return (
        df.groupBy(*_cols(key))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Groups of two or more rows equal in every stored value (NULL equal to NULL).

    A first pass counts a 64-bit hash of all stored values; only rows whose
    hash repeats are then grouped on their full values, so the wide rows of
    a mostly-clean table never cross the network.
    """
    key = resolve_columns(df, key)
    all_cols = _cols(df.columns)
    fingerprint = F.xxhash64(*all_cols, *[c.isNull() for c in all_cols])
    with_fp = df.withColumn("__fp", fingerprint)
    repeated = with_fp.groupBy("__fp").count().where(F.col("count") > 1).select("__fp")
    candidates = with_fp.join(repeated, "__fp", "left_semi").drop("__fp")
    groups = candidates.groupBy(*_cols(df.columns)).agg(F.count(F.lit(1)).alias("copies"))
    groups = groups.where(F.col("copies") > 1)
    return groups.select(*_cols(key), hash32(canonical_row(df)).alias("row_hash"), "copies")


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """rows, distinct_keys, null_key_rows, duplicate_key_rows, min_key, max_key.

    min/max are the smallest and largest key tuples without NULL parts,
    written as the canonical texts of their parts joined by '|'.
    """
    key = resolve_columns(df, key)
    types = {f.name: f.dataType for f in df.schema.fields}
    any_null = F.exists(F.array(*[F.col(f"`{k}`").isNull() for k in key]), lambda x: x)
    per_key = df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias("__n"))
    tup = F.struct(*[F.col(f"`{k}`").alias(f"p{i}") for i, k in enumerate(key)])
    summary = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.min(F.when(~any_null, tup)).alias("__min"),
        F.max(F.when(~any_null, tup)).alias("__max"),
    )

    def text(c: str) -> Column:
        parts = [render_field(F.col(c)[f"p{i}"], types[k]) for i, k in enumerate(key)]
        return F.when(F.col(c).isNotNull(), F.concat_ws("|", *parts))

    return summary.select(
        "rows",
        "distinct_keys",
        "null_key_rows",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_key_rows"),
        text("__min").alias("min_key"),
        text("__max").alias("max_key"),
    )


def hash_collisions(df: DataFrame, rows: RowOptions = RowOptions()) -> DataFrame:
    """Row hashes shared by two or more different canonical rows.

    Distinct rows are told apart by the full 128-bit MD5 of their canonical
    text, so only (hash, digest) pairs are shuffled, never the text.
    """
    row = canonical_row(df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape)
    pairs = df.select(hash32(row).alias("row_hash"), F.md5(row).alias("digest")).distinct()
    return (
        pairs.groupBy("row_hash")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
    )


def key_text_of(df: DataFrame, key: Sequence[str]) -> Column:
    """Canonical key fields joined by '|' (NULL parts as the marker)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[render_field(F.col(f"`{k}`"), types[k]) for k in key])
