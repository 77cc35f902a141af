"""Ready-made jobs over a folder laid out as one Parquet file per table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The folder
holds the source tables as ``src_<table>.parquet`` (schema ``APP``), their
copies as ``tgt_<table>.parquet`` (schema ``public``), and the catalogs
``cat_columns``, ``cat_constraints`` and ``table_map``.  Source side label
``ORA`` and target side label ``PG`` are the values the catalogs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordia.plans.reconcile import PairSpec
from concordia.sources.tables import FileSide

SOURCE_SIDE = "ORA"
TARGET_SIDE = "PG"
SOURCE_SCHEMA = "APP"
TARGET_SCHEMA = "public"
SOURCE_FILES = {SOURCE_SCHEMA: "src_{table}.parquet"}
TARGET_FILES = {TARGET_SCHEMA: "tgt_{table}.parquet"}

# The three copied tables with their keys, as (source table, key columns).
DATA_TABLES = [
    ("ORDERS", ("ORDER_ID",)),
    ("ORDER_LINES", ("ORDER_ID", "LINE_NO")),
    ("CUSTOMERS", ("CUSTOMER_ID",)),
]


def source_side(spark: SparkSession, data_dir: str) -> FileSide:
    return FileSide(spark, data_dir, SOURCE_FILES, label="source")


def target_side(spark: SparkSession, data_dir: str) -> FileSide:
    return FileSide(spark, data_dir, TARGET_FILES, label="target")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table file of the folder by its file name (without extension)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def data_pairs(chunks: int = 100) -> list[PairSpec]:
    """The three copied tables as pairs, target names lower-cased."""
    return [
        PairSpec(SOURCE_SCHEMA, t, TARGET_SCHEMA, t.lower(), key, chunks, tuple(k.lower() for k in key))
        for t, key in DATA_TABLES
    ]


def data_files() -> list[tuple[str, str, tuple[str, ...]]]:
    """(side, file name, key) of the six data tables, source first."""
    out = []
    for t, key in DATA_TABLES:
        out.append(("source", f"src_{t.lower()}", key))
        out.append(("target", f"tgt_{t.lower()}", tuple(k.lower() for k in key)))
    return out
