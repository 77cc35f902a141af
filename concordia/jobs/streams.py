"""Streaming jobs: target tables read as streams of arriving files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.jobs import read
from concordia.session import scratch_path
from concordia.streaming import checks, late_copies

# How long the copy of a payment may take.
COPY_TIME = dt.timedelta(hours=1)


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read(spark, data_dir, name).schema
    return checks.file_stream(spark, data_dir, f"{name}.parquet", schema)


def stream_row_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running row counts of the three target tables as their files arrive."""
    names = ["tgt_orders", "tgt_order_lines", "tgt_customers"]
    streams = {n: _stream(spark, data_dir, n) for n in names}
    return checks.stream_row_counts(spark, streams, state_dir or scratch_path(spark, "stream-counts"))


def stream_row_diff(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed target orders classified against the static source orders."""
    return checks.stream_row_diff(
        read(spark, data_dir, "src_orders"), _stream(spark, data_dir, "tgt_orders"),
        ["ORDER_ID"], ["order_id"], state_dir or scratch_path(spark, "stream-diff"),
    )


def stream_chunk_checksums(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Shared-bound chunk sums of the streamed target orders against the source."""
    return checks.stream_chunk_checksums(
        read(spark, data_dir, "src_orders"), _stream(spark, data_dir, "tgt_orders"),
        "ORDER_ID", "order_id", state_dir or scratch_path(spark, "stream-chunks"),
    )


def stream_late_pairs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Payments whose copy came more than an hour after they were committed, or not at all."""
    state = state_dir or scratch_path(spark, "late-pairs")
    payments = _stream(spark, data_dir, "src_payments").select(F.col("PAYMENT_ID").cast("string").alias("id"), F.col("COMMITTED_AT").alias("at"))
    copies = _stream(spark, data_dir, "tgt_payments").select(F.rtrim("payment_no").alias("id"), F.col("arrived_at").alias("at"))
    late_copies.watch_copies(payments, copies, state, COPY_TIME)
    return late_copies.overdue(spark, state, COPY_TIME).select(
        F.col("id").cast("long").alias("PAYMENT_ID"),
        F.col("original_at").alias("committed_at"),
        F.col("copied_at").alias("arrived_at"),
        "status",
    )
