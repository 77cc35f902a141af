"""Watch rows being copied one by one, and report each whose copy is overdue.

Originals and copies are read as one stream.  Spark's state keeps, for every
id, the earliest time of the original and of a copy, however late or often
they come.  What changed in a micro-batch is written under its number, in
folders by the month of the original, so a repeated batch replaces itself.
After each batch a report follows on the months it can have changed: those of
the rows it brought, and those whose time ran out as the clock moved on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHANGES = "id string, original_at timestamp, copied_at timestamp, latest timestamp, month date, batch int"
_NOTICES = "id string, original_at timestamp, copied_at timestamp, status string, batch int"
_CLOCK = "clock bigint, batch int"  # microseconds since 1970


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _status(wait: dt.timedelta, clock: Column) -> Column:
    """'late', 'missing', or NULL while nothing is wrong."""
    due = F.col("original_at") + F.lit(wait)
    return F.when(F.col("copied_at") > due, "late").when(F.col("copied_at").isNull() & (due < clock), "missing")


def _merged(changes: DataFrame) -> DataFrame:
    """One row for each original: times only ever get earlier, so the earliest are the newest."""
    times = [F.min(c).alias(c) for c in ("original_at", "copied_at")]
    return changes.groupBy("id").agg(*times).where("original_at IS NOT NULL")


def watch_copies(originals: DataFrame, copies: DataFrame, state_dir: str, wait: dt.timedelta, *, available_now: bool = True):
    """Follow two streams with the columns ``id`` (text) and ``at``; returns the streaming query.

    Copies of unknown originals only move the clock, which is the latest time
    in either stream.  With ``available_now`` the query takes what is there
    and stops; started again on the same ``state_dir`` it goes on from there.
    """
    spark, root = originals.sparkSession, state_dir.rstrip("/")
    never = F.lit(None).cast("timestamp")
    rows = originals.select("id", F.col("at").alias("original_at"), never.alias("copied_at")).unionByName(
        copies.select("id", never.alias("original_at"), F.col("at").alias("copied_at"))
    )
    pairs = rows.groupBy("id").agg(
        F.min("original_at").alias("original_at"),
        F.min("copied_at").alias("copied_at"),
        F.max(F.greatest("original_at", "copied_at")).alias("latest"),
    )

    def write_batch(batch: DataFrame, number: int) -> None:
        changed = batch.withColumn("month", F.trunc("original_at", "month"))
        changed.write.mode("overwrite").partitionBy("month").parquet(f"{root}/changes/batch={number}")
        new = spark.read.schema(_CHANGES).parquet(f"{root}/changes").where(F.col("batch") == number)
        before = _clock(spark, root, number) if number else None
        newest = new.agg(F.unix_micros(F.max("latest"))).first()[0]
        after = max((t for t in (before, newest) if t is not None), default=None)
        spark.createDataFrame([(after,)], "clock bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{root}/clock/batch={number}"
        )
        _notices(spark, root, number, new, wait, before, after).write.mode("overwrite").parquet(
            f"{root}/notices/batch={number}"
        )

    writer = pairs.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _clock(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Latest time seen in all batches or in those before one."""
    clocks = spark.read.schema(_CLOCK).parquet(f"{root}/clock")
    return (clocks if before is None else clocks.where(F.col("batch") < before)).agg(F.max("clock")).first()[0]


def _notices(spark, root, number, new, wait, before, after) -> DataFrame:
    """What a batch reports: overdue rows of the months it touches, and 'in time' for rows it brought that are not."""
    changes = spark.read.schema(_CHANGES).parquet(f"{root}/changes").where(F.col("batch") <= number)
    touched = F.col("month").isin([r["month"] for r in new.select("month").distinct().collect() if r["month"]])
    if after is not None:
        ran_out = F.col("month") <= F.trunc(_time(after) - F.lit(wait), "month")
        if before is not None:
            ran_out &= F.col("month") >= F.trunc(_time(before) - F.lit(wait), "month")
        touched = touched | ran_out
    brought = new.select("id", F.lit(True).alias("brought"))
    judged = _merged(changes.where(touched)).withColumn("status", _status(wait, _time(after)))
    reported = judged.join(brought, "id", "left").where("status IS NOT NULL OR (brought AND copied_at IS NOT NULL)")
    return reported.select("id", "original_at", "copied_at", F.coalesce("status", F.lit("in time")).alias("status"))


def notices(spark: SparkSession, state_dir: str) -> DataFrame:
    """Everything reported so far, with the number of the batch; the newest row of an id holds."""
    return spark.read.schema(_NOTICES).parquet(f"{state_dir.rstrip('/')}/notices")


def overdue(spark: SparkSession, state_dir: str, wait: dt.timedelta) -> DataFrame:
    """Originals without a copy in time, as of all batches: id, original_at, copied_at and status."""
    root = state_dir.rstrip("/")
    clock = _time(_clock(spark, root))
    changes = spark.read.schema(_CHANGES).parquet(f"{root}/changes")
    return _merged(changes).withColumn("status", _status(wait, clock)).where("status IS NOT NULL")
