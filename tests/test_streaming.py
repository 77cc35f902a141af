"""Streaming checks end at the batch answers and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from concordia.operators import diff
from concordia.streaming import checks

ROWS = "id long, v string"


def write_batches(spark, folder, name, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ROWS).coalesce(1).write.parquet(f"{folder}/{name}-{i:03d}")


def stream_of(spark, folder, name):
    schema = spark.createDataFrame([], ROWS).schema
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .parquet(f"{folder}/{name}")
    )


def test_counts_survive_restart(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    rows = [(i, f"v{i}") for i in range(100)]
    os.makedirs(f"{data}/t", exist_ok=True)
    write_batches(spark, f"{data}/t", "part", [rows[:30], rows[30:50]])
    first = checks.stream_row_counts(spark, {"t": stream_of(spark, data, "t")}, state).first()["rows_exact"]
    assert first == 50
    write_batches(spark, f"{data}/t", "more", [rows[50:], rows[:10]])
    again = checks.stream_row_counts(spark, {"t": stream_of(spark, data, "t")}, state).first()["rows_exact"]
    assert again == 110


def test_row_diff_and_chunk_sums_end_at_batch_answers(spark, scratch):
    src_rows = [(i, f"v{i}") for i in range(200)]
    tgt_rows = [r for r in src_rows if r[0] != 7] + [(500, "x"), (3, "v3"), (9, "changed")]
    tgt_rows = [r for r in tgt_rows if r != (9, "v9")]
    source = spark.createDataFrame(src_rows, ROWS)
    os.makedirs(f"{scratch}/data/t", exist_ok=True)
    write_batches(spark, f"{scratch}/data/t", "b", [tgt_rows[:90], tgt_rows[90:150], tgt_rows[150:]])
    streamed = checks.stream_row_diff(source, stream_of(spark, f"{scratch}/data", "t"), ["id"], ["id"], f"{scratch}/s1")
    batch = diff.row_diff(source, spark.createDataFrame(tgt_rows, ROWS), ["id"])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    sums = checks.stream_chunk_checksums(
        source, stream_of(spark, f"{scratch}/data", "t"), "id", "id", f"{scratch}/s2", chunks=10
    )
    out = sums.collect()
    assert sum(r["target_rows"] or 0 for r in out) == len(tgt_rows)
    assert sum(r["source_rows"] or 0 for r in out) == 200
    # Keys 3, 7 and 9 fall in chunk 1 (keys 0..19); key 500 lies above every bound.
    assert sorted(r["chunk_id"] for r in out if not r["matching"]) == [1, 10]
    assert sums.where(F.col("matching")).count() == len(out) - 2
