"""Foreign-key orphan jobs over the declared keys of either side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.jobs import (
    SOURCE_SCHEMA,
    SOURCE_SIDE,
    TARGET_SCHEMA,
    TARGET_SIDE,
    read,
    source_side,
    target_side,
)
from concordia.operators.inclusion import column_inclusions
from concordia.operators.integrity import orphan_count, orphan_keys
from concordia.plans.reconcile import foreign_key_report
from concordia.session import scratch_path
from concordia.sinks.reports import write_csv
from concordia.sources.catalog import discover_foreign_keys


def _foreign_keys(spark, data_dir, side, schema):
    return discover_foreign_keys(read(spark, data_dir, "cat_constraints"), side, schema)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows per foreign key of the target schema (NULL keys not counted)."""
    fks = _foreign_keys(spark, data_dir, TARGET_SIDE, TARGET_SCHEMA)
    return foreign_key_report(spark, fks, target_side(spark, data_dir))


def fk_orphans_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows per foreign key of the source schema, on the source tables."""
    fks = _foreign_keys(spark, data_dir, SOURCE_SIDE, SOURCE_SCHEMA)
    return foreign_key_report(spark, fks, source_side(spark, data_dir))


def fk_orphan_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Target foreign-key orphans, also written as the fk_orphans_public CSV report."""
    report = fk_orphans(spark, data_dir).checkpoint(eager=True)
    folder = out_dir or scratch_path(spark, "fk-report")
    write_csv(report, f"{folder.rstrip('/')}/fk_orphans_{TARGET_SCHEMA}")
    return report


def fk_orphans_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans counted with NULL key parts as orphans, and how many those are."""
    side = target_side(spark, data_dir)
    parts = []
    for fk in _foreign_keys(spark, data_dir, TARGET_SIDE, TARGET_SCHEMA).orderBy("fk_name").collect():
        child = side.read(fk["child_schema"], fk["child_table"])
        parent = side.read(fk["parent_schema"], fk["parent_table"])
        counted = orphan_count(child, fk["child_columns"], parent, fk["parent_columns"], nulls_are_orphans=True)
        parts.append(counted.select(F.lit(fk["fk_name"]).alias("fk_name"), "orphan_rows", "null_key_rows"))
    return reduce(DataFrame.unionByName, parts)


def fk_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct missing parent keys per target foreign key, with their child rows."""
    side = target_side(spark, data_dir)
    parts = []
    for fk in _foreign_keys(spark, data_dir, TARGET_SIDE, TARGET_SCHEMA).orderBy("fk_name").collect():
        child = side.read(fk["child_schema"], fk["child_table"])
        parent = side.read(fk["parent_schema"], fk["parent_table"])
        keys = orphan_keys(child, fk["child_columns"], parent, fk["parent_columns"])
        parts.append(keys.select(F.lit(fk["fk_name"]).alias("fk_name"), "key_text", "child_rows"))
    return reduce(DataFrame.unionByName, parts)


def undeclared_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between source tables that no constraint declares."""
    tables = {t: read(spark, data_dir, f"src_{t.lower()}") for t in ("ORDERS", "ORDER_LINES", "CUSTOMERS", "PAYMENTS")}
    names = F.explode(F.arrays_zip("child_columns", "parent_columns")).alias("c")
    declared = _foreign_keys(spark, data_dir, SOURCE_SIDE, SOURCE_SCHEMA).select("child_table", "parent_table", names)
    declared = declared.select("child_table", F.col("c.child_columns").alias("child_column"), "parent_table", F.col("c.parent_columns").alias("parent_column"))
    return column_inclusions(tables).join(declared, declared.columns, "left_anti")
