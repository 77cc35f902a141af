"""Jobs that narrow differences down to chunks, ranges, rows and columns."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.jobs import DATA_TABLES, read
from concordia.operators import causes, diff, multisets, sketches
from concordia.operators.families import Copy, broken_families
from concordia.plans import worklist
from concordia.plans.drilldown import SharedChunks, bisect_mismatches as bisect

# Instant the copy was taken; rows touched at or after it may legitimately differ.
CUTOVER = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _orders(spark, data_dir):
    return read(spark, data_dir, "src_orders"), read(spark, data_dir, "tgt_orders")


def _pair(spark, data_dir, table):
    return read(spark, data_dir, f"src_{table.lower()}"), read(spark, data_dir, f"tgt_{table.lower()}")


def shared_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing chunks of APP.ORDERS under bounds taken from the source."""
    src, tgt = _orders(spark, data_dir)
    return SharedChunks(src, tgt, ["ORDER_ID"], ["order_id"]).mismatches().select(
        F.lit("APP").alias("schema_name"), F.lit("ORDERS").alias("table_name"), "*"
    )


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra, changed and duplicated ORDER_IDs within the flagged shared chunks."""
    src, tgt = _orders(spark, data_dir)
    return SharedChunks(src, tgt, ["ORDER_ID"], ["order_id"]).row_diff()


def column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changed order, the columns whose canonical values differ."""
    src, tgt = _orders(spark, data_dir)
    changed = SharedChunks(src, tgt, ["ORDER_ID"], ["order_id"]).row_diff().where(F.col("kind") == "changed")
    return diff.column_diffs(src, tgt, ["ORDER_ID"], changed.select("ORDER_ID"), ["order_id"])


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many changed orders differ in each column, to show which columns the copy damaged."""
    src, tgt = _orders(spark, data_dir)
    return diff.column_drift(src, tgt, ["ORDER_ID"], ["order_id"])


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of missing, extra, changed, duplicated and equal keys per pair."""
    parts = []
    for table, key in DATA_TABLES:
        src = read(spark, data_dir, f"src_{table.lower()}")
        tgt = read(spark, data_dir, f"tgt_{table.lower()}")
        counts = diff.diff_counts(src, tgt, list(key), [k.lower() for k in key])
        parts.append(counts.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def mismatch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices of at most 500 source rows that differ, in every table, with key range and kinds of difference."""
    parts = []
    for table, key in DATA_TABLES:
        src, tgt = _pair(spark, data_dir, table)
        parts.append(worklist.mismatch_worklist(src, tgt, key).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def keyless_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, compared without a key: every row that one side holds more often."""
    return multisets.unequal_copies(*_pair(spark, data_dir, "ORDER_LINES"))


def sketch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row versions held more often on one side, named from a small summary of each table."""
    parts = []
    for table, key in DATA_TABLES:
        found = sketches.sketch_diff(*_pair(spark, data_dir, table), key, [k.lower() for k in key])
        parts.append(found.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fields of changed rows differ, by table, column and likely cause."""
    parts = []
    for table, key in DATA_TABLES:
        src, tgt = _pair(spark, data_dir, table)
        late = _late(src)[0] if table == "ORDERS" else None
        found = causes.drift_causes(src, tgt, key, late=late)
        parts.append(found.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def broken_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose copy is not whole: header, lines and customer taken together."""
    orders, lines, customers = (Copy(*_pair(spark, data_dir, table), key) for table, key in DATA_TABLES)
    return broken_families(orders, lines, customers).select(
        "ORDER_ID", F.col("head_kind").alias("order_kind"), *[f"{k}_lines" for k in diff.KINDS],
        F.col("owner_kind").alias("customer_kind"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, line_no) tuples held by more than one target order line."""
    return diff.duplicate_keys(read(spark, data_dir, "tgt_order_lines"), ["order_id", "line_no"])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target orders stored more than once with every value equal."""
    return diff.duplicate_rows(read(spark, data_dir, "tgt_orders"), ["order_id"])


def at_or_after(col: Column, dtype: T.DataType, instant: dt.datetime) -> Column:
    """``col >= instant``; a timestamp without zone or a date is read as UTC."""
    naive = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(dtype, T.TimestampType):
        # An aware datetime literal is an absolute instant; a plain
        # comparison lets the Parquet scan skip row groups.
        return col >= F.lit(instant)
    if isinstance(dtype, T.TimestampNTZType):
        return col >= F.expr(f"timestamp_ntz'{naive}'")
    if isinstance(dtype, T.DateType):
        return col >= F.lit(naive.date())
    raise TypeError(f"not a date or timestamp: {dtype}")


def _late(orders: DataFrame) -> tuple[Column, Column]:
    """Whether an order was inserted or updated at or after the cutover, and whether inserted."""
    types = {f.name: f.dataType for f in orders.schema.fields}
    inserted = at_or_after(F.col("ORDER_DATE"), types["ORDER_DATE"], CUTOVER)
    # Plain comparisons, so that the scan can skip by them.
    return inserted | at_or_after(F.col("UPDATED_AT"), types["UPDATED_AT"], CUTOVER), inserted


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source orders inserted or changed at or after the cutover."""
    df = read(spark, data_dir, "src_orders")
    late, inserted = _late(df)
    return df.where(late).select("ORDER_ID", F.when(inserted, "inserted").otherwise("updated").alias("reason"))


def bisect_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing key ranges of APP.ORDERS narrowed to at most 100 source rows."""
    src, tgt = _orders(spark, data_dir)
    return bisect(src, tgt, "ORDER_ID", "order_id")
