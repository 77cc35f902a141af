"""Catalog discovery: keys, columns, foreign keys, table pairs, mappings.

The catalogs are small, vendor-neutral tables (one row per column or per
constraint column) such as a database's dictionary views exported as-is:

* columns: ``side, schema_name, table_name, column_name, position, data_type``
* constraints: ``side, schema_name, table_name, constraint_name, kind,
  column_name, position, ref_schema, ref_table, ref_column, enabled``
  (kind P primary key, U unique, R foreign key)
* mapping: ``source_schema, source_table, target_schema, target_table,
  key_columns, chunks`` as typed by a person.

Everything here is DataFrame code, so catalogs read over JDBC work the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNKS = 100

# Base type names (lower case, without size) of each class.
NUMBER_TYPES = [
    "number", "float", "binary_float", "binary_double",
    "smallint", "integer", "bigint", "numeric", "real", "double precision",
]
DATETIME_TYPES = ["date"]  # plus every type that starts with "timestamp"
TEXT_TYPES = ["character varying", "character", "text"]  # plus every "char"/"clob" type

PAIR_COLUMNS = [
    "source_schema", "source_table", "target_schema", "target_table", "key_columns", "chunks",
]


def _same(a: Column, b: Column) -> Column:
    return F.lower(F.trim(a)) == F.lower(F.trim(b))


def data_type_class(data_type: Column) -> Column:
    """number, datetime, text or other for a vendor type name such as NUMBER(12,2)."""
    base = F.lower(F.trim(F.regexp_replace(data_type, r"\([^)]*\)", "")))
    base = F.regexp_replace(base, r"\s+", " ")
    return (
        F.when(base.isin(NUMBER_TYPES), F.lit("number"))
        .when(base.isin(DATETIME_TYPES) | base.startswith("timestamp"), F.lit("datetime"))
        .when(
            base.contains("char") | base.contains("clob") | base.isin(TEXT_TYPES), F.lit("text")
        )
        .otherwise(F.lit("other"))
    )


def discover_columns(columns: DataFrame) -> DataFrame:
    """Each catalogued column with its position and type class."""
    return columns.select(
        "side", "schema_name", "table_name", "column_name", "position",
        data_type_class(F.col("data_type")).alias("type_class"),
    )


def discover_keys(constraints: DataFrame, side: str, schema: str) -> DataFrame:
    """Tables of one schema with their primary-key columns in key order."""
    keys = constraints.where(
        (F.col("side") == side) & _same(F.col("schema_name"), F.lit(schema)) & (F.col("kind") == "P")
    )
    return keys.groupBy("schema_name", "table_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "column_name"))),
            lambda e: e["column_name"],
        ).alias("key_columns")
    )


def discover_foreign_keys(constraints: DataFrame, side: str, schema: str) -> DataFrame:
    """Foreign keys of one schema, child and parent columns paired by position."""
    fks = constraints.where(
        (F.col("side") == side) & _same(F.col("schema_name"), F.lit(schema)) & (F.col("kind") == "R")
    )
    grouped = fks.groupBy("constraint_name").agg(
        F.first("schema_name").alias("child_schema"),
        F.first("table_name").alias("child_table"),
        F.array_sort(F.collect_list(F.struct("position", "column_name", "ref_column"))).alias("cols"),
        F.first("ref_schema").alias("parent_schema"),
        F.first("ref_table").alias("parent_table"),
    )
    return grouped.select(
        F.col("constraint_name").alias("fk_name"),
        "child_schema",
        "child_table",
        F.transform("cols", lambda e: e["column_name"]).alias("child_columns"),
        "parent_schema",
        "parent_table",
        F.transform("cols", lambda e: e["ref_column"]).alias("parent_columns"),
    )


def _stripped(name: Column) -> Column:
    """A name without white space of any kind around it."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def read_table_map(mapping: DataFrame, default_chunks: int = DEFAULT_CHUNKS) -> DataFrame:
    """Clean the mapping, apply the chunk default and flag unusable rows.

    Names lose surrounding white space; source names are upper-cased and
    target names lower-cased; key column names keep their case.  Rows equal
    after cleaning count once.  ``error`` says why a row is invalid.
    """
    keys = F.transform(F.col("key_columns"), _stripped)
    cleaned = mapping.select(
        F.upper(_stripped(F.col("source_schema"))).alias("source_schema"),
        F.upper(_stripped(F.col("source_table"))).alias("source_table"),
        F.lower(_stripped(F.col("target_schema"))).alias("target_schema"),
        F.lower(_stripped(F.col("target_table"))).alias("target_table"),
        keys.alias("key_columns"),
        F.coalesce(F.col("chunks"), F.lit(default_chunks)).cast("int").alias("chunks"),
    ).distinct()

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    error = (
        F.when(blank("source_schema") | blank("source_table"), F.lit("source name is empty"))
        .when(blank("target_schema") | blank("target_table"), F.lit("target name is empty"))
        .when(
            F.col("key_columns").isNull() | (F.size("key_columns") == 0),
            F.lit("no key columns"),
        )
        .when(
            F.exists("key_columns", lambda k: k.isNull() | (k == "")),
            F.lit("empty key column name"),
        )
        .when(F.col("chunks") < 1, F.concat(F.lit("chunks must be at least 1, got "), F.col("chunks").cast("string")))
    )
    return cleaned.select(*PAIR_COLUMNS, error.isNull().alias("valid"), error.alias("error"))


def pair_tables(
    keys: DataFrame,
    mapping: DataFrame | None = None,
    *,
    target_schema: str = "public",
    default_chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """A target, key and chunk count for every keyed source table.

    A valid cleaned mapping row for the same source (names compared without
    case) wins; among several, the one with most chunks, then the smallest
    target name.  Otherwise the target is ``target_schema`` and the
    lower-cased table name, with the catalog key and the default chunks.
    """
    base = keys.select(
        F.col("schema_name").alias("source_schema"),
        F.col("table_name").alias("source_table"),
        F.col("key_columns").alias("catalog_key"),
    )
    if mapping is None:
        chosen = base.select(
            "source_schema", "source_table",
            F.lit(target_schema).alias("target_schema"),
            F.lower("source_table").alias("target_table"),
            F.col("catalog_key").alias("key_columns"),
            F.lit(default_chunks).cast("int").alias("chunks"),
        )
        return chosen
    valid = read_table_map(mapping, default_chunks).where("valid")
    m = valid.select(
        F.col("source_schema").alias("m_schema"),
        F.col("source_table").alias("m_table"),
        F.col("target_schema").alias("m_target_schema"),
        F.col("target_table").alias("m_target_table"),
        F.col("key_columns").alias("m_key"),
        F.col("chunks").alias("m_chunks"),
    )
    best = m.groupBy("m_schema", "m_table").agg(
        F.min(
            F.struct(
                (-F.col("m_chunks")).alias("neg_chunks"),
                F.col("m_target_schema"), F.col("m_target_table"), F.col("m_key"), F.col("m_chunks"),
            )
        ).alias("pick")
    )
    joined = base.join(
        best,
        _same(F.col("source_schema"), F.col("m_schema")) & _same(F.col("source_table"), F.col("m_table")),
        "left",
    )
    has = F.col("pick").isNotNull()
    return joined.select(
        "source_schema",
        "source_table",
        F.when(has, F.col("pick.m_target_schema")).otherwise(F.lit(target_schema)).alias("target_schema"),
        F.when(has, F.col("pick.m_target_table")).otherwise(F.lower("source_table")).alias("target_table"),
        F.when(has, F.col("pick.m_key")).otherwise(F.col("catalog_key")).alias("key_columns"),
        F.when(has, F.col("pick.m_chunks")).otherwise(F.lit(default_chunks)).cast("int").alias("chunks"),
    )


def catalog_tables(columns: DataFrame, side: str) -> DataFrame:
    """Distinct (schema_name, table_name) of one side's column catalog."""
    return columns.where(F.col("side") == side).select("schema_name", "table_name").distinct()


def pairs_missing_target(pairs: DataFrame, columns: DataFrame, target_side: str) -> DataFrame:
    """Pairs whose target is absent from the target catalog, with the reason."""
    targets = catalog_tables(columns, target_side)
    missing = pairs.join(
        targets,
        _same(pairs["target_schema"], targets["schema_name"]) & _same(pairs["target_table"], targets["table_name"]),
        "left_anti",
    )
    return missing.select(
        "source_schema", "source_table", "target_schema", "target_table",
        F.concat(
            F.lit("target "), F.col("target_schema"), F.lit("."), F.col("target_table"),
            F.lit(" not found in the target catalog"),
        ).alias("error"),
    )


def extra_tables(pairs: DataFrame, columns: DataFrame, target_side: str) -> DataFrame:
    """Target tables that no pair points to (names compared without case)."""
    targets = catalog_tables(columns, target_side)
    extra = targets.join(
        pairs,
        _same(pairs["target_schema"], targets["schema_name"]) & _same(pairs["target_table"], targets["table_name"]),
        "left_anti",
    )
    return extra.select(
        F.col("schema_name").alias("target_schema"), F.col("table_name").alias("target_table")
    )


def schema_diff(pairs: DataFrame, columns: DataFrame, source_side: str, target_side: str) -> DataFrame:
    """Both sides' columns of each pair side by side by position."""
    classes = discover_columns(columns)
    src = classes.where(F.col("side") == source_side).select(
        F.col("schema_name").alias("s_schema"), F.col("table_name").alias("s_table"),
        "position", F.col("column_name").alias("source_column"), F.col("type_class").alias("source_class"),
    )
    tgt = classes.where(F.col("side") == target_side).select(
        F.col("schema_name").alias("t_schema"), F.col("table_name").alias("t_table"),
        "position", F.col("column_name").alias("target_column"), F.col("type_class").alias("target_class"),
    )
    p = pairs.select("source_schema", "source_table", "target_schema", "target_table")
    src_tables = src.select("s_schema", "s_table").distinct()
    tgt_tables = tgt.select("t_schema", "t_table").distinct()
    both = p.join(
        src_tables, _same(F.col("source_schema"), F.col("s_schema")) & _same(F.col("source_table"), F.col("s_table")), "left_semi"
    ).join(
        tgt_tables, _same(F.col("target_schema"), F.col("t_schema")) & _same(F.col("target_table"), F.col("t_table")), "left_semi"
    )
    s_cols = both.join(
        src, _same(F.col("source_schema"), F.col("s_schema")) & _same(F.col("source_table"), F.col("s_table"))
    ).select("source_schema", "source_table", "position", "source_column", "source_class")
    t_cols = both.join(
        tgt, _same(F.col("target_schema"), F.col("t_schema")) & _same(F.col("target_table"), F.col("t_table"))
    ).select("source_schema", "source_table", "position", "target_column", "target_class")
    joined = s_cols.join(t_cols, ["source_schema", "source_table", "position"], "full")
    same = (
        F.col("source_column").isNotNull()
        & F.col("target_column").isNotNull()
        & (F.lower("source_column") == F.lower("target_column"))
        & (F.col("source_class") == F.col("target_class"))
    )
    return joined.select(
        "source_table", "position", "source_column", "target_column", "source_class", "target_class",
        F.coalesce(same, F.lit(False)).alias("same"),
    )
