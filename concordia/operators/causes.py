"""Sort differing fields by what probably changed them."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.functions.canonical import FRACTION_DIGITS, render_value, type_class
from concordia.operators.checksums import RowOptions, resolve_columns
from concordia.operators.diff import row_diff, with_keys

# Causes in the order in which they are tried; the first that applies counts.
CAUSES = ("late", "blank", "lost", "truncated", "unicode", "case", "hours", "cent", "other")


@F.pandas_udf(T.BooleanType())
def _equal_composed(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts are equal in normal form NFC; False where one is NULL."""
    return pd.Series(
        [
            x is not None and y is not None and unicodedata.normalize("NFC", x) == unicodedata.normalize("NFC", y)
            for x, y in zip(a, b)
        ],
        dtype="bool",
    )


def differing_fields(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    *,
    late: Column | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Fields that differ in rows both sides hold once: column, type class and both canonical values.

    Returns column_name (the target's), type_class (``mixed`` where the
    sides' classes differ), source_value and target_value (NULL as NULL, not
    escaped), and ``late``, a condition on the source row.
    """
    key = resolve_columns(source, key)
    target_key = resolve_columns(target, target_key or key)
    changed = row_diff(source, target, key, target_key, rows).where("kind = 'changed'")
    wanted = changed.select(*[F.col(f"`{k}`") for k in key]).checkpoint(eager=True)

    def side(df: DataFrame, keys: Sequence[str], name: str, *extra: Column) -> DataFrame:
        values = [
            render_value(F.col(f"`{f.name}`"), f.dataType, empty_as_null=rows.empty_as_null, escape=False)
            for f in df.schema.fields
        ]
        parts = [F.col(f"`{k}`").alias(f"{name}{i}") for i, k in enumerate(keys)]
        return with_keys(df, keys, wanted).select(*parts, F.array(*values).alias(name), *extra)

    s = side(source, key, "__s", (F.lit(False) if late is None else F.coalesce(late, F.lit(False))).alias("late"))
    t = side(target, target_key, "__t")
    both = s.join(t, [F.col(f"__s{i}").eqNullSafe(F.col(f"__t{i}")) for i in range(len(key))])
    fields = []
    for i, (a, b) in enumerate(zip(source.schema.fields, target.schema.fields)):
        classes = {type_class(a.dataType), type_class(b.dataType)}
        fields.append(
            F.struct(
                F.lit(b.name).alias("column_name"),
                F.lit(classes.pop() if len(classes) == 1 else "mixed").alias("type_class"),
                F.col("__s")[i].alias("source_value"),
                F.col("__t")[i].alias("target_value"),
            )
        )
    return both.select("late", F.explode(F.array(*fields)).alias("f")).select("f.*", "late").where(
        ~F.col("source_value").eqNullSafe(F.col("target_value"))
    )


def cause_of(fields: DataFrame) -> DataFrame:
    """``fields`` with a ``cause`` each, the first of ``CAUSES`` that applies.

    late: the source row changed after the copy; blank: NULL against empty
    text; lost: the target has nothing; truncated: the target holds the
    beginning of the source's text; unicode, case: equal once accents are
    composed, or in lower case; hours: times whole hours apart; cent:
    numbers at most 0.01 apart; other: all else, such as a value where the
    source has none.
    """
    s, t, kind = F.col("source_value"), F.col("target_value"), F.col("type_class")
    text = kind == "text"
    blank_s, blank_t = text & (s == ""), text & (t == "")
    known = (
        F.when(F.col("late"), "late")
        .when((s.isNull() & blank_t) | (t.isNull() & blank_s), "blank")
        .when(t.isNull() | blank_t, "lost")
        .when(text & s.startswith(t), "truncated")
    )
    # Canonical times end in minutes, seconds and milliseconds: ten characters.
    hours = (kind == "datetime") & (F.right(s, F.lit(10)) == F.right(t, F.lit(10)))
    # Text that is no plain number (NaN, Infinity) becomes NULL here.
    number = f"decimal(38,{FRACTION_DIGITS})"
    cent = (kind == "number") & (F.abs(s.try_cast(number) - t.try_cast(number)) <= F.lit("0.01").cast(number))
    # Only texts that are still open go to Python.
    open_text = text & F.col("known").isNull() & s.isNotNull()
    composed = _equal_composed(F.when(open_text, s), F.when(open_text, t))
    cause = (
        F.when(F.col("known").isNotNull(), F.col("known"))
        .when(F.col("composed"), "unicode")
        .when(text & (F.lower(s) == F.lower(t)), "case")
        .when(hours, "hours")
        .when(cent, "cent")
        .otherwise("other")
    )
    return (
        fields.withColumn("known", known).withColumn("composed", composed).withColumn("cause", cause).drop("known", "composed")
    )


def drift_causes(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str] | None = None,
    *,
    late: Column | None = None,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """column_name, cause and ``fields``, the number of differing fields with that cause."""
    found = cause_of(differing_fields(source, target, key, target_key, late=late, rows=rows))
    return found.groupBy("column_name", "cause").agg(F.count(F.lit(1)).alias("fields"))
