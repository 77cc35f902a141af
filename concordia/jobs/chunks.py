"""Jobs that count, chunk and checksum the copied tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.jobs import DATA_TABLES, SOURCE_SCHEMA, TARGET_SCHEMA, data_pairs, read
from concordia.operators import checksums as cs
from concordia.operators.counts import compare_counts as counts_side_by_side
from concordia.operators.counts import row_count, size_gate

ORDERS_KEY = ("ORDER_ID",)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def chunks_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source orders in 100 chunks by ORDER_ID."""
    df = read(spark, data_dir, "src_orders")
    return cs.chunked_rows(df, cs.ChunkSpec(ORDERS_KEY, 100))


def chunks_by_key_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target orders in 100 chunks by the text of order_id."""
    df = read(spark, data_dir, "tgt_orders")
    return cs.chunked_rows(df, cs.ChunkSpec(("order_id",), 100, cs.ORDER_KEY_TEXT))


def chunks_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source order lines in 100 chunks by (ORDER_ID, LINE_NO)."""
    df = read(spark, data_dir, "src_order_lines")
    out = cs.chunked_rows(df, cs.ChunkSpec(("ORDER_ID", "LINE_NO"), 100))
    return out.select("ORDER_ID", "LINE_NO", "chunk_id")


def chunks_by_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target order lines, treated as keyless, in 100 chunks by row hash."""
    df = read(spark, data_dir, "tgt_order_lines")
    out = cs.chunked_rows(df, cs.ChunkSpec(("order_id", "line_no"), 100, cs.ORDER_ROW_HASH))
    return out.select("order_id", "line_no", "row_hash", "chunk_id")


def _side_tables(spark, data_dir):
    """(side, schema, table, DataFrame, key) of the six data tables."""
    out = []
    for table, key in DATA_TABLES:
        out.append(("source", SOURCE_SCHEMA, table, read(spark, data_dir, f"src_{table.lower()}"), key))
        out.append(
            ("target", TARGET_SCHEMA, table.lower(), read(spark, data_dir, f"tgt_{table.lower()}"),
             tuple(k.lower() for k in key))
        )
    return out


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of each copied table on each side (recon_summary)."""
    return _union(
        [
            row_count(df).select(
                F.lit(side).alias("side"), F.lit(schema).alias("schema_name"),
                F.lit(table).alias("table_name"), F.col("rows").alias("rows_exact"),
            )
            for side, schema, table, df, _ in _side_tables(spark, data_dir)
        ]
    )


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts side by side, MATCH or DIFF."""
    parts = []
    for table, _ in DATA_TABLES:
        src = read(spark, data_dir, f"src_{table.lower()}")
        tgt = read(spark, data_dir, f"tgt_{table.lower()}")
        parts.append(counts_side_by_side(src, tgt).select(F.lit(table).alias("table_name"), "*"))
    return _union(parts)


def checksum_size_gate(spark: SparkSession, data_dir: str, max_rows: int | None = 50_000) -> DataFrame:
    """Which source tables get chunk checksums under a 50,000-row limit."""
    return _union(
        [
            size_gate(read(spark, data_dir, f"src_{table.lower()}"), max_rows).select(
                F.lit(table).alias("table_name"), "source_rows", "checksummed"
            )
            for table, _ in DATA_TABLES
        ]
    )


def pair_chunk_sums(source: DataFrame, target: DataFrame, spec) -> DataFrame:
    """recon_chunks rows of one pair: both sides labelled by the pair's source name."""
    sums = cs.side_chunk_sums(
        [
            ("source", source, cs.ChunkSpec(tuple(spec.key), spec.chunks)),
            ("target", target, cs.ChunkSpec(tuple(spec.target_key or spec.key), spec.chunks)),
        ]
    )
    return sums.select(
        "side", F.lit(spec.source_schema).alias("schema_name"), F.lit(spec.source_table).alias("table_name"),
        "chunk_id", "chunk_sum", "rows_in_chunk",
    )


def _orders_pair(spark, data_dir):
    spec = data_pairs()[0]
    return spec, read(spark, data_dir, "src_orders"), read(spark, data_dir, "tgt_orders")


def chunk_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chunk sums and counts of both sides of APP.ORDERS."""
    spec, src, tgt = _orders_pair(spark, data_dir)
    return pair_chunk_sums(src, tgt, spec)


def chunk_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last key of every chunk of APP.ORDERS on each side."""
    spec, src, tgt = _orders_pair(spark, data_dir)
    parts = []
    for side, df, key in (("source", src, "ORDER_ID"), ("target", tgt, "order_id")):
        chunked = cs.chunked_rows(df, cs.ChunkSpec((key,), spec.chunks))
        parts.append(cs.chunk_key_ranges(chunked, key).select(F.lit(side).alias("side"), "*"))
    return _union(parts)


def mismatched_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of APP.ORDERS whose sums or counts differ between the sides."""
    spec, src, tgt = _orders_pair(spark, data_dir)
    sums = pair_chunk_sums(src, tgt, spec)
    s = sums.where(F.col("side") == "source")
    t = sums.where(F.col("side") == "target")
    return cs.compare_chunk_sums(s, t).select(
        F.lit(spec.source_schema).alias("schema_name"), F.lit(spec.source_table).alias("table_name"), "*"
    )


def chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """recon_chunks: chunk sums of both sides of all three pairs.

    Each pair's chunking materialises its sorted keys when it is built, so
    the pairs are built concurrently and their small sums unioned.
    """

    def one(spec) -> DataFrame:
        src = read(spark, data_dir, f"src_{spec.source_table.lower()}")
        tgt = read(spark, data_dir, f"tgt_{spec.target_table}")
        return pair_chunk_sums(src, tgt, spec)

    with ThreadPoolExecutor(max_workers=len(DATA_TABLES)) as pool:
        parts = list(pool.map(one, data_pairs()))
    return _union(parts)
