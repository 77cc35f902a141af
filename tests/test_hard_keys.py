"""Repeated keys, NULL keys, awkward text and tables kept as folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from concordia.operators import diff
from concordia.operators.checksums import ChunkSpec, chunked_rows, hashed_rows, source_bounds
from concordia.plans.drilldown import bisect_mismatches
from concordia.sinks.reports import read_csv, write_csv
from concordia.streaming import checks

ROWS = "id long, v string"


def test_bisection_ends_on_a_repeated_key_and_keeps_null_keys(spark):
    rows = [(1, "a")] + [(5, f"v{i}") for i in range(300)] + [(None, f"n{i}") for i in range(200)]
    source = spark.createDataFrame(rows, ROWS)
    target = spark.createDataFrame(rows[:-1] + [(1, "b")], ROWS)
    ranges = bisect_mismatches(source, target, "id", chunks=2, max_rows=10).collect()
    assert any(r["low_key"] is None and r["source_rows"] == r["target_rows"] + 1 for r in ranges)
    assert any(r["low_key"] == r["high_key"] == 1 and r["target_rows"] == 2 for r in ranges)


def test_changed_rows_with_a_null_key_part_list_their_columns(spark):
    schema = "a long, b long, v string"
    source = spark.createDataFrame([(1, None, "x"), (1, 2, "y")], schema)
    target = spark.createDataFrame([(1, None, "z"), (1, 2, "y")], schema)
    changed = diff.row_diff(source, target, ["a", "b"]).where("kind = 'changed'").select("a", "b")
    found = diff.column_diffs(source, target, ["a", "b"], changed).collect()
    assert [tuple(r) for r in found] == [(1, None, 3, "v", "x", "z")]


def test_composite_bounds_outlast_a_chunk_of_null_parts(spark):
    rows = [(1, None, "x")] * 10 + [(k, k, "y") for k in range(2, 92)]
    df = spark.createDataFrame(rows, "a long, b long, v string")
    bounds, last = source_bounds(chunked_rows(df, ChunkSpec(("a", "b"), 10)), ["a", "b"])
    assert last == len(bounds) == 10
    assert len(set(bounds)) == 9


def test_csv_reports_keep_white_space_and_line_breaks(spark, scratch):
    rows = [("  lead", 'say "hi", \\ there'), ("trail  ", "two\nlines"), ("", None)]
    assert write_csv(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/csv") == 3
    back = read_csv(spark, f"{scratch}/csv", "k string, v string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert write_csv(spark.createDataFrame([], "k string"), f"{scratch}/none") == 0


def test_rows_with_a_map_column_are_hashed(spark):
    df = spark.range(100).select("id", F.create_map(F.lit("k"), "id").alias("m"), F.lit("x").alias("wide"))
    assert hashed_rows(df, ["id"]).select("row_hash").distinct().count() == 100


def test_streams_read_single_files_and_folders(spark, scratch):
    rows = spark.range(600).select("id", F.col("id").cast("string").alias("v"))
    rows.repartition(4).write.parquet(f"{scratch}/data/t.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/parts")
    part = spark.read.parquet(f"{scratch}/parts").inputFiles()[0]
    folder, name = part.rsplit("/", 1)
    streams = {
        "folder": checks.file_stream(spark, f"{scratch}/data", "t.parquet", rows.schema),
        "file": checks.file_stream(spark, folder, name, rows.schema),
    }
    counts = checks.stream_row_counts(spark, streams, f"{scratch}/state")
    assert [r["rows_exact"] for r in counts.collect()] == [600, 600]
