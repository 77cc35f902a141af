"""Checks that follow a target table while its files arrive.

Each check is a Structured Streaming query over a file source.  Every
micro-batch is reduced to a small partial result (counts per table, one
row per key, or sums per chunk) and written by ``foreachBatch`` into its own
``batch=<id>`` folder with overwrite.  The stream's checkpoint records which
files each batch read, so after a stop the restarted query replays an
unfinished batch with the same id and the same files and replaces its
partial: nothing is lost and nothing is counted twice.  The current result
at any time is one aggregate over the partials written so far.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.operators.checksums import (
    RowOptions,
    assign_shared_chunks,
    chunk_sums,
    hashed_rows,
    resolve_columns,
)
from concordia.operators.diff import classify, key_states
from concordia.plans.drilldown import SharedChunks


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema, *, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Rows of the files in ``folder`` matching ``pattern``, as they arrive.

    A match may be a file or a folder of part files.  A batch takes all files
    that are new, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not set(pattern) & set("*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"  # a plain path would have to be a folder
    return reader.load(f"{folder.rstrip('/')}/{pattern}")


def run_to_partials(
    stream: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    state_dir: str,
    *,
    available_now: bool = True,
):
    """Run ``stream`` and write each batch's reduced rows to ``state_dir/partials``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    partials = f"{state_dir.rstrip('/')}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{partials}/batch={batch_id:09d}")

    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_partials(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """All partials written so far (empty with ``schema`` before the first batch)."""
    path = f"{state_dir.rstrip('/')}/partials"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def stream_row_counts(
    spark: SparkSession, streams: Mapping[str, DataFrame], state_dir: str
) -> DataFrame:
    """Running exact row counts of several streamed tables: table_name, rows_exact."""
    names = list(streams)
    labelled = [s.select(F.lit(n).alias("table_name")) for n, s in streams.items()]
    union = labelled[0]
    for s in labelled[1:]:
        union = union.unionByName(s)
    run_to_partials(
        union, lambda b: b.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")), state_dir
    )
    partial = read_partials(spark, state_dir, "table_name string, rows bigint")
    totals = partial.groupBy("table_name").agg(F.sum("rows").alias("rows"))
    every = spark.createDataFrame([(n,) for n in names], "table_name string")
    return every.join(totals, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_exact")
    )


def stream_row_diff(
    source: DataFrame,
    target_stream: DataFrame,
    key: Sequence[str],
    target_key: Sequence[str],
    state_dir: str,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Classification of streamed target rows against a static source, so far.

    Each batch keeps one row per key (row count and row digest); merged partials are then classified like the batch row diff.
    """
    spark = source.sparkSession
    key = resolve_columns(source, key)
    width = len(key)
    names = [f"__k{i}" for i in range(width)]

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return key_states(batch, target_key, rows).select(*names, "__rows", "__digest0", "__digest1")

    run_to_partials(target_stream, reduce_batch, state_dir)
    types = {f.name.lower(): f.dataType.simpleString() for f in source.schema.fields}
    schema = ", ".join(f"__k{i} {types[k.lower()]}" for i, k in enumerate(key))
    partial = read_partials(spark, state_dir, f"{schema}, __rows bigint, __digest0 bigint, __digest1 bigint")
    target_states = partial.groupBy(*names).agg(
        F.sum("__rows").alias("__rows"), *[F.min(d).alias(d) for d in ("__digest0", "__digest1")]
    )
    out = classify(key_states(source, key, rows), target_states, width)
    return out.select(*[F.col(f"__k{i}").alias(k) for i, k in enumerate(key)], "kind")


def stream_chunk_checksums(
    source: DataFrame,
    target_stream: DataFrame,
    key: str,
    target_key: str,
    state_dir: str,
    *,
    chunks: int = 100,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """Shared-bound chunk sums of a streamed target beside the static source's.

    Bounds are fixed once from the source (at most ``chunks`` values); each
    arriving row adds its hash and a count of one to its chunk.
    """
    spark = source.sparkSession
    shared = SharedChunks(source, source, [key], [key], chunks, rows)
    bounds, last = shared.bounds, shared.last_chunk

    def reduce_batch(batch: DataFrame) -> DataFrame:
        assigned = assign_shared_chunks(hashed_rows(batch, [target_key], rows), [target_key], bounds, last)
        return chunk_sums(assigned)

    run_to_partials(target_stream, reduce_batch, state_dir)
    partial = read_partials(spark, state_dir, "chunk_id int, chunk_sum bigint, rows_in_chunk bigint")
    tgt = partial.groupBy("chunk_id").agg(
        F.sum("chunk_sum").cast("long").alias("target_sum"), F.sum("rows_in_chunk").cast("long").alias("target_rows")
    )
    if last == 0:
        src = spark.createDataFrame([], "chunk_id int, source_sum bigint, source_rows bigint")
    else:
        src_sums = chunk_sums(assign_shared_chunks(hashed_rows(source, [key], rows), [key], bounds, last))
        src = src_sums.select("chunk_id", F.col("chunk_sum").alias("source_sum"), F.col("rows_in_chunk").alias("source_rows"))
    joined = src.join(tgt, "chunk_id", "full")
    matching = F.col("source_sum").eqNullSafe(F.col("target_sum")) & F.col("source_rows").eqNullSafe(F.col("target_rows"))
    return joined.select(
        "chunk_id", "source_sum", "target_sum", "source_rows", "target_rows", matching.alias("matching")
    )
