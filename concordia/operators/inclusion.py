"""Discover references between columns: nearly all values of one occur in another."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.functions.canonical import render_value


def column_inclusions(tables: Mapping[str, DataFrame], least_share: float = 0.99) -> DataFrame:
    """Pairs of columns of which the second can be a key that the first refers to.

    A parent has no NULL and no value twice; of a child's distinct values, at
    least ``least_share`` occur in the parent.  Values compare as canonical
    text, so numbers equal their digits.  Returns ``child_table``,
    ``child_column``, ``parent_table``, ``parent_column``, ``distinct_values``,
    ``missing_values`` and ``orphan_rows``.

    All columns are compared in one pass: every distinct value, as a digest,
    brings together the columns that hold it, and there are never more of these
    than the tables have columns.  Repeated values are counted before the
    shuffle.
    """
    names = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    number = {name: i for i, name in enumerate(names)}

    def cells(table: str, df: DataFrame) -> DataFrame:
        texts = [(number[table, f.name], render_value(F.col(f"`{f.name}`"), f.dataType)) for f in df.schema.fields]
        return df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.md5(text).alias("value")) for i, text in texts])).alias("c")).select("c.*")

    held = reduce(DataFrame.unionByName, [cells(t, df) for t, df in tables.items()]).groupBy("value", "column").agg(F.count(F.lit(1)).alias("rows"))
    held = held.checkpoint(eager=True)
    values = F.count("value")
    columns = held.groupBy("column").agg(
        values.alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("all_rows"),
        F.max("rows").alias("most"),
        F.max(F.col("value").isNull()).alias("has_null"),
    ).where("distinct_values > 0").collect()  # one row for each column
    facts = {r["column"]: r for r in columns}
    parents = [i for i, r in facts.items() if r["most"] == 1 and not r["has_null"]]
    meetings = held.where("value is not null").groupBy("value").agg(F.collect_list(F.struct("column", "rows")).alias("in"))
    pairs = meetings.select("in", F.explode("in").alias("parent")).where(F.col("parent.column").isin(parents))
    pairs = pairs.select(F.col("parent.column").alias("parent"), F.explode("in").alias("child")).where("parent <> child.column")
    found = pairs.groupBy(F.col("child.column").alias("child"), "parent").agg(F.count(F.lit(1)).alias("values"), F.sum("child.rows").alias("rows"))
    out = [
        (*names[r["child"]], *names[r["parent"]], facts[r["child"]]["distinct_values"], facts[r["child"]]["distinct_values"] - r["values"],
         facts[r["child"]]["all_rows"] - r["rows"])
        for r in found.collect()  # one row at most for each pair of columns
        if r["values"] >= least_share * facts[r["child"]]["distinct_values"]
    ]
    schema = (
        "child_table string, child_column string, parent_table string, parent_column string, "
        "distinct_values bigint, missing_values bigint, orphan_rows bigint"
    )
    return held.sparkSession.createDataFrame(out, schema)
