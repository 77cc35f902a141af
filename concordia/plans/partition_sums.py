"""Chunk sums kept by date, so that a daily load is accepted without reading older dates.

A folder holds the sums of every check that was made, in files that are only
ever added.  A check covers some dates, or all; its number is one above those
before it, and each date's newest check stands for the date.  A date that has
become empty leaves a mark instead of sums, so its old sums don't stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.operators.checksums import RowOptions, hashed_rows, resolve_columns
from concordia.operators.chunking import assign_chunks, null_last_key
from concordia.session import path_exists

STORE_SCHEMA = (
    "check_no int, partition_date date, side string, chunk_id int, chunk_sum bigint, rows_in_chunk bigint"
)
_MARK = "checked"


def day_of(col: Column, dtype: T.DataType) -> Column:
    """The calendar date of a stored time; instants in UTC, in any session zone."""
    if isinstance(dtype, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))
    return col.cast("date")


def on_day(col: Column, dtype: T.DataType, day: dt.date | None) -> Column:
    """Whether a stored time falls on ``day``, as a range that a scan can skip files by."""
    if day is None:
        return col.isNull()
    if isinstance(dtype, T.DateType):
        return col == F.lit(day)
    next_day = day + dt.timedelta(days=1)
    if isinstance(dtype, T.TimestampType):
        low, high = (F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in (day, next_day))
    else:
        low, high = (F.expr(f"timestamp_ntz'{d}'") for d in (day, next_day))
    return (col >= low) & (col < high)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(folder)


def check_dates(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    date_column: str,
    folder: str,
    days: Sequence[dt.date | None] | None = None,
    *,
    chunks: int = 100,
    rows: RowOptions = RowOptions(),
) -> None:
    """Add the chunk sums of ``days`` (None in it: rows without a date) to the store, or of all dates.

    Target columns have the source's names, compared without case.  Each side
    of each date is cut into ``chunks`` near-equal chunks of its own, all in
    one distributed sort.  Check a date from one run at a time.
    """
    spark = source.sparkSession
    stored = _stored(spark, folder)
    number = (stored.agg(F.max("check_no")).first()[0] or 0) + 1
    width = len(key)

    def side(df: DataFrame, label: str) -> DataFrame:
        column = resolve_columns(df, [date_column])[0]
        dtype = df.schema[column].dataType
        if days is not None:
            wanted = F.lit(False)
            for day in days:
                wanted = wanted | on_day(F.col(column), dtype, day)
            df = df.where(wanted)
        dated = df.withColumn("__date", day_of(F.col(column), dtype))
        # The date is no field of the row: only the stored columns are hashed.
        options = RowOptions(rows.columns or tuple(df.columns), rows.empty_as_null, rows.escape)
        held = hashed_rows(dated, [*key, "__date"], options)
        names = resolve_columns(df, key)
        return held.select(
            F.lit(label).alias("side"), F.col("__date").alias("partition_date"),
            F.concat_ws(" ", F.lit(label), F.col("__date").cast("string")).alias("__group"),
            *[F.col(f"`{n}`").alias(f"__k{i}") for i, n in enumerate(names)], "row_hash",
        )

    both = side(source, "source").unionByName(side(target, "target"))
    order = [*null_last_key([F.col(f"__k{i}") for i in range(width)]), F.col("row_hash")]
    sums = assign_chunks(both, order, chunks, group="__group").groupBy("partition_date", "side", "chunk_id").agg(
        F.sum("row_hash").cast("long").alias("chunk_sum"), F.count(F.lit(1)).alias("rows_in_chunk")
    )
    if days is None:
        covered = stored.select("partition_date").distinct()
    else:
        covered = spark.createDataFrame([(d,) for d in days], "partition_date date").distinct()
    marks = covered.select(
        "partition_date", F.lit(_MARK).alias("side"), F.lit(0).alias("chunk_id"),
        F.lit(0).cast("long").alias("chunk_sum"), F.lit(0).cast("long").alias("rows_in_chunk"),
    )
    sums.unionByName(marks).select(F.lit(number).alias("check_no"), "*").write.mode("append").parquet(folder)


def date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' newest sums by date and chunk, whether they agree, and whether the whole date does.

    Reads nothing but the stored sums.
    """
    newest = F.max("check_no").over(Window.partitionBy("partition_date"))
    current = (
        _stored(spark, folder).withColumn("newest", newest).where((F.col("check_no") == F.col("newest")) & (F.col("side") != _MARK))
    )

    def of(side: str, column: str, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column))).alias(name)

    chunks = current.groupBy("partition_date", "chunk_id").agg(
        of("source", "chunk_sum", "source_sum"), of("target", "chunk_sum", "target_sum"),
        of("source", "rows_in_chunk", "source_rows"), of("target", "rows_in_chunk", "target_rows"),
    )
    same = (F.col("source_sum") == F.col("target_sum")) & (F.col("source_rows") == F.col("target_rows"))
    return chunks.withColumn("matching", F.coalesce(same, F.lit(False))).withColumn(
        "accepted", F.min("matching").over(Window.partitionBy("partition_date"))
    )
