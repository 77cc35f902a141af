"""Helpers that several text operations share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.session import scratch_path

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


# Parquet looks at the size of what it holds only every hundred rows or more, and Spark reads
# as many at once.  Rows of several megabytes need a look at each, and small groups.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}


def saved(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and reread it.

    Later steps read the files, so a lost executor costs a reread and never a
    second, possibly different, run of the steps before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _free_memory() -> None:
    """Give freed memory back to the system, where the C library has a call for it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


T = TypeVar("T")
_CACHE: dict = {}


def worker_cache(key: str, make: Callable[[], T]) -> T:
    """What tasks in this worker process remember for each other.

    A worker outlives its tasks, and may serve several operations in turn.
    Only the last one's memory is kept, so that they don't add up.
    """
    if key not in _CACHE:
        if _CACHE:
            _CACHE.clear()
            gc.collect()
            _free_memory()
        _CACHE[key] = make()
    return _CACHE[key]
