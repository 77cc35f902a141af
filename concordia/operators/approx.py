"""Cheap estimates for very large tables: distinct keys, key cut points, mismatch rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.operators.checksums import RowOptions, resolve_columns
from concordia.operators.diff import key_states


def _key_tuple(key: Sequence[str]):
    cols = [F.col(f"`{k}`") for k in key]
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    value = cols[0] if len(cols) == 1 else F.struct(*cols)
    return F.when(complete, value)


def distinct_key_estimate(df: DataFrame, key: Sequence[str], *, log_entries: int = 16) -> DataFrame:
    """One row: ``rows`` (exact) and ``distinct_keys_estimate`` of non-NULL key tuples.

    A theta sketch per partition, merged in one small final step.  It is exact
    for up to ``2 ** log_entries`` distinct keys; beyond that its relative
    standard deviation is ``2 ** (-log_entries / 2)``, 0.4% by default.
    """
    key = resolve_columns(df, key)
    complete = F.when(_key_tuple(key).isNotNull(), F.xxhash64(*[F.col(f"`{k}`") for k in key]))
    sketch = F.theta_sketch_agg(complete, log_entries)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0)).alias("distinct_keys_estimate"),
    )


def key_quantiles(df: DataFrame, key: str, n: int = 100, *, accuracy: int = 10_000) -> DataFrame:
    """Cut points q = 1..n-1 that split the non-NULL keys into n near-equal ranges.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    each cut is a key present in the table and its rank error is at most
    1/accuracy of the row count.
    """
    key = resolve_columns(df, [key])[0]
    probs = [q / n for q in range(1, n)]
    cuts = df.where(F.col(f"`{key}`").isNotNull()).agg(
        F.percentile_approx(F.col(f"`{key}`"), probs, accuracy).alias("cuts")
    )
    return cuts.select(F.posexplode("cuts").alias("pos", "cut")).select(
        (F.col("pos") + 1).cast("int").alias("q"), "cut"
    )


def sampled_mismatch_rate(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    *,
    fraction: float = 0.05,
    seed: int = 20240701,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Share of sampled source keys that are missing, repeated or changed on the target.

    Source rows are kept independently with probability ``fraction``; only
    target rows whose key was sampled are read into the comparison (a
    semi-join, which Spark can also prune with a runtime filter).
    """
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    width = len(key)
    sampled = key_states(source.sample(withReplacement=False, fraction=fraction, seed=seed), key, rows)
    names, digest = [f"__k{i}" for i in range(width)], ["__digest0", "__digest1"]
    # Only target rows whose key was sampled are rendered and grouped.
    wanted = sampled.select(*[F.col(n).alias(k) for n, k in zip(names, target_key)])
    tgt = key_states(target.join(wanted, list(target_key), "left_semi"), target_key, rows)
    t = tgt.select(*names, F.col("__rows").alias("__trows"), F.struct(*digest).alias("__tdigest"))
    joined = sampled.join(t, names, "left")
    bad = (
        F.col("__trows").isNull() | (F.col("__trows") > 1) | (F.struct(*digest) != F.col("__tdigest"))
    )
    summary = joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("sampled_rows"),
        F.coalesce(F.sum(F.when(bad, F.col("__rows"))), F.lit(0)).cast("long").alias("bad_rows"),
    )
    return summary.select(
        "sampled_rows",
        "bad_rows",
        F.when(F.col("sampled_rows") > 0, F.col("bad_rows") / F.col("sampled_rows")).alias("rate_estimate"),
    )
