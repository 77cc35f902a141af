"""Name the differing rows of two copies from one small summary of each.

A summary is an invertible Bloom lookup table.  Each row version (key text
and row hash) is added into three cells as a vector of numbers, so that the
cells of two sides can be subtracted: what both hold cancels out.  A cell
that only one version is left in shows that version, which is then taken out
of its other cells, and so on until all are empty.

The table is cut into parts of a fixed number of cells, and each part is read
out by its own task.  How many parts it takes depends on the number of
differences alone; a summary that was too small is written again with as many
parts as its own cells show to be needed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.functions.canonical import canonical_row, hash32, key_text
from concordia.operators.checksums import RowOptions
from concordia.session import scratch_path

PLACES = 3  # cells that hold a version
CELLS = 512  # cells of a part for each place
FILL = 1000  # versions that a part of 3 * 512 cells surely gives back
_HALF = 1 << 31
# A version as hexadecimal text: check, row hash, length of the key, key.  Six
# digits make one number, so that sums over 2^39 rows still fit a long.
_HEAD = 12 + 12 + 6
_FOUND = "key_text string, row_hash bigint, surplus bigint"


def _hex(number: Column, digits: int) -> Column:
    return F.lpad(F.hex(number), digits, "0")


def row_versions(df: DataFrame, key: Sequence[str], rows: RowOptions = RowOptions()) -> DataFrame:
    """``key_text`` and ``row_hash`` of every row."""
    row = canonical_row(df, rows.columns, empty_as_null=rows.empty_as_null, escape=rows.escape)
    return df.select(key_text(df, key).alias("key_text"), hash32(row).alias("row_hash"))


def key_bytes(versions: DataFrame) -> int:
    """Length of the longest key text, which sets how wide a cell has to be."""
    return versions.agg(F.max(F.octet_length("key_text"))).first()[0] or 0


def summary(versions: DataFrame, parts: int, width: int, salt: int = 0) -> DataFrame:
    """The cells that ``versions`` fill: part, cell, copies and the sums ``w0``, ``w1`` and so on.

    ``width`` is the longest key text of either side in bytes.  Both sides
    must use the same ``parts``, ``width`` and ``salt``.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(salt)), F.col("row_hash").cast("string"), "key_text"))
    words = math.ceil((_HEAD + 2 * width) / 6)
    text = F.concat(
        F.substring("digest", 1, 12),
        _hex(F.col("row_hash") + _HALF, 12),
        _hex(F.octet_length("key_text"), 6),
        F.rpad(F.hex(F.encode("key_text", "UTF-8")), 6 * words - _HEAD, "0"),
    )
    names = [f"w{i}" for i in range(words)]

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Part, cells and numbers of each version, from its digest and text."""
        for batch in batches:
            digests, texts = (
                np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(batch.num_rows, size).astype(np.int64)
                for column, size in zip(batch.columns, (16, 3 * words))
            )
            pairs = digests[:, 0::2] << 8 | digests[:, 1::2]
            cells = pairs[:, 3 : 3 + PLACES] % CELLS + np.arange(PLACES) * CELLS
            sums = texts[:, 0::3] << 16 | texts[:, 1::3] << 8 | texts[:, 2::3]
            columns = [(pairs[:, 6] << 16 | pairs[:, 7]) % parts, *cells.T, *sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", *places, *names])

    places = [f"place{i}" for i in range(PLACES)]
    placed = (
        versions.withColumn("digest", digest)
        .select(F.unhex("digest"), F.unhex(text))
        .mapInArrow(numbers, ", ".join(f"{c} long" for c in ["part", *places, *names]))
    )
    return (
        placed.withColumn("cell", F.explode(F.array(*places)))
        .groupBy("part", "cell")
        .agg(F.count(F.lit(1)).alias("copies"), *[F.sum(c).alias(c) for c in names])
    )


def subtract(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target cells minus source cells, without those that come out empty."""
    values = [c for c in source.columns if c not in ("part", "cell")]
    negative = source.select("part", "cell", *[(-F.col(c)).alias(c) for c in values])
    cells = target.unionByName(negative).groupBy("part", "cell").agg(*[F.sum(c).alias(c) for c in values])
    filled = " OR ".join(f"{c} <> 0" for c in values)
    return cells.where(filled)


def _version(cell: int, sums: np.ndarray, salt: int) -> tuple[str, int, list[int]] | None:
    """The one version left in a cell with its places, or None where there are several."""
    copies = int(sums[0])
    if copies == 0 or (sums[1:] % copies).any():
        return None
    words = sums[1:] // copies
    if (words < 0).any() or (words >= 1 << 24).any():
        return None
    text = "".join(f"{w:06x}" for w in words.tolist())
    row_hash, length = int(text[12:24], 16) - _HALF, int(text[24:30], 16)
    key = bytes.fromhex(text[_HEAD : _HEAD + 2 * length])
    digest = hashlib.md5(f"{salt}|{row_hash}|".encode() + key).hexdigest()
    places = [int(digest[12 + 4 * i : 16 + 4 * i], 16) % CELLS + i * CELLS for i in range(PLACES)]
    if digest[:12] != text[:12] or cell not in places:
        return None
    return key.decode(), row_hash, places


def _read_part(cells: pd.DataFrame, salt: int) -> pd.DataFrame:
    """All versions of a part; a last row without a key if some could not be told apart."""
    values = cells.drop(columns=["part", "cell"]).to_numpy(np.int64)
    left = dict(zip(cells["cell"].tolist(), values))
    found, waiting = [], list(left)
    while waiting:
        cell = waiting.pop()
        version = _version(cell, left[cell], salt) if cell in left else None
        if version is None:
            continue
        key, row_hash, places = version
        sums = left[cell].copy()
        found.append((key, row_hash, int(sums[0])))
        for place in places:
            rest = left.pop(place, 0) - sums
            if rest.any():
                left[place] = rest
                waiting.append(place)
    if left:
        found.append((None, None, None))
    return pd.DataFrame(found, columns=["key_text", "row_hash", "surplus"]).astype({"row_hash": "Int64", "surplus": "Int64"})


def read_out(cells: DataFrame, salt: int = 0) -> DataFrame:
    """Versions behind subtracted cells: key_text, row_hash and surplus (copies on the target minus the source).

    A part with too many differences gives a row of NULLs beside what could be read.
    """

    def read_part(part: pd.DataFrame) -> pd.DataFrame:
        return _read_part(part, salt)

    return cells.groupBy("part").applyInPandas(read_part, _FOUND)


def _parts_needed(cells: DataFrame, parts: int) -> int:
    """Parts for as many versions as the spread of the copies over all cells tells of.

    Versions fall into cells at random, so the variance of a cell's copies
    is the number of versions for each cell, whichever side holds them.
    """
    total = parts * PLACES * CELLS
    sums = cells.agg(F.sum("copies").cast("double"), F.sum(F.col("copies").cast("double") ** 2)).first()
    versions = (sums[1] - sums[0] ** 2 / total) / PLACES
    return max(2 * parts, math.ceil(1.2 * versions / FILL))


def sketch_diff(
    source: DataFrame, target: DataFrame, key: Sequence[str], target_key: Sequence[str], rows: RowOptions = RowOptions()
) -> DataFrame:
    """Row versions that two copies hold a different number of times, found from their summaries alone.

    Returns key_text, row_hash and surplus.  Each side is summed up by itself,
    and only the written summaries meet.  Copies without differences, or
    without rows, give no rows.  Rows are rendered once; a larger summary
    starts from the versions that each side has kept.
    """
    spark = source.sparkSession
    sides = {"source": row_versions(source, key, rows), "target": row_versions(target, target_key, rows)}
    kept = scratch_path(spark, "versions")
    for name, side in sides.items():
        side.write.parquet(f"{kept}/{name}")
        sides[name] = spark.read.schema(side.schema).parquet(f"{kept}/{name}")
    width, parts, salt = max(key_bytes(side) for side in sides.values()), 4, 0
    while True:
        folder = scratch_path(spark, "summaries")
        for name, side in sides.items():
            summary(side, parts, width, salt).write.parquet(f"{folder}/{name}")
        cells = subtract(*[spark.read.parquet(f"{folder}/{name}") for name in sides])
        read_out(cells, salt).write.parquet(f"{folder}/found")
        found = spark.read.schema(_FOUND).parquet(f"{folder}/found")
        if found.where("surplus IS NULL").isEmpty():
            return found
        parts, salt = _parts_needed(cells, parts), salt + 1
