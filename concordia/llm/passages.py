"""Remove passages that already occur earlier in the corpus.

A byte goes if it lies in a stretch of ``DEPTH`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

Comparing all stretches of a corpus would mean to shuffle one row for each
byte.  Instead each stretch names an anchor, the short gram in it with the
smallest hash.  Equal stretches name the same gram at the same place, and
neighbouring stretches mostly share an anchor.  So only stretches around
grams that occur again are sent out, in groups by gram, and a suffix sort
there tells which of them are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import saved
from concordia.llm.suffixes import BASE, INVERSE, Text, powers, repeated

DEPTH = 100
GRAM = 38
NEAR = DEPTH - GRAM + 1  # places of a gram in a stretch; a repeat mask needs a bit for each
PIECE = 4_000_000  # bytes searched at once
BITS = 1 << 27
ALL = (1 << 63) - 1


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of stretches with one anchor: first stretch, number of stretches, anchor's place, its gram's hash."""
    if len(data) < DEPTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data) - GRAM + 1)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    places = np.arange(len(hashes), dtype=np.uint64)
    packed = hashes >> np.uint64(24) << np.uint64(24) | places
    blocks = np.pad(packed, (0, -len(packed) % NEAR), constant_values=~np.uint64(0)).reshape(-1, NEAR)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(data) - DEPTH + 1
    least = (np.minimum(behind[:n], ahead[NEAR - 1 : NEAR - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    return first, np.diff(np.append(first, n)), least[first], hashes[least[first]]


def _anchored(text: str | None) -> Iterator[tuple[int, bytes, tuple[np.ndarray, ...]]]:
    """Anchors of a text, piece by piece, with the piece's start."""
    data = (text or "").encode()
    for start in range(0, max(1, len(data) - DEPTH + 1), PIECE):
        piece = data[start : start + PIECE + DEPTH - 1]
        yield start, piece, anchors(np.frombuffer(piece, np.uint8))


def _shared_grams(texts: DataFrame) -> np.ndarray:
    """Bitmap of fixed size of the anchor grams that occur more than once."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [a[3] for text in batch.column(0).to_pylist() for _, _, a in _anchored(text)]
            gram, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "n": n.astype(np.int32)})

    counts = texts.select("text").mapInArrow(grams, "gram long, n int").groupBy("gram").agg(F.sum("n").alias("n"))
    bit = F.pmod("gram", F.lit(BITS))
    parts = counts.filter("n > 1").groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits"))
    bitmap = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in saved(parts, "passage-grams").toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _stretches(texts: DataFrame, shared: np.ndarray) -> DataFrame:
    """Runs of stretches around shared grams, each with its bytes."""
    bitmap = texts.sparkSession.sparkContext.broadcast(shared)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for i, text in enumerate(batch.column(2).to_pylist()):
                for start, data, (first, n, anchor, gram) in _anchored(text):
                    bit = gram & np.uint64(BITS - 1)
                    for j in np.flatnonzero(bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1):
                        f, size = int(first[j]), int(n[j])
                        values = (i, f + start, size, int(anchor[j]) - f, int(gram[j].view(np.int64)), data[f : f + size + DEPTH - 1])
                        for column, value in zip(rows, values):
                            column.append(value)
            at = pa.array(rows[0], pa.int64())
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, rows[1:], kinds)],
                names=["doc_id", "text_key", "start", "n", "anchor", "gram", "bytes"],
            )

    schema = "doc_id long, text_key long, start long, n int, anchor int, gram long, bytes binary"
    return texts.select("doc_id", "text_key", "text").mapInArrow(find, schema)


def _repeats(rows: pa.Table) -> pa.Array:
    """For each run of stretches, in order of first occurrence, a bit for each stretch that occurs earlier."""
    n, anchor = rows["n"].to_numpy(), rows["anchor"].to_numpy()
    data = rows["bytes"].to_pylist()
    offset = np.concatenate([[0], np.cumsum([len(x) for x in data])])[:-1]
    _, gram = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    run = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    part = gram[run] * 128 + anchor[run] - inside
    order = np.argsort(part, kind="stable")
    part, run, inside = part[order], run[order], inside[order]
    again = repeated(Text(np.frombuffer(b"".join(data), np.uint8), DEPTH), offset[run] + inside, part)
    masks = np.zeros(len(n), np.int64)
    np.bitwise_or.at(masks, run[again], np.int64(1) << inside[again])
    return pa.array(masks)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds repeat masks to runs sorted by gram; a gram's runs are judged together."""
    held: list[pa.RecordBatch] = []

    def judged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            yield from pa.table({"run_key": rows["run_key"], "at": rows["at"], "repeats": _repeats(rows)}).to_batches()

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        grams = rows["gram"].to_numpy()
        cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
        if cut:
            for i in range(0, cut, 20_000):  # whole grams, some thousand runs at a time
                low, high = (int(np.searchsorted(grams, grams[min(x, cut)])) for x in (i, i + 20_000))
                yield from judged(rows.slice(low, high - low))
            held = rows.slice(cut).to_batches()
    if held:
        yield from judged(pa.Table.from_batches(held))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts repeated stretches out of each text."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + DEPTH + 64, np.int32)
            for run in runs or ():
                bits = run["repeats"]
                starts = run["start"] + np.flatnonzero(np.array([bits >> i & 1 for i in range(run["n"])]))
                edges[starts] += 1
                edges[starts + DEPTH] -= 1
            gone = np.cumsum(edges)[: len(data)] > 0
            spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        if out:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that occur earlier.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the bytes
    that stay).  NULL counts as empty text.  Equal rows with one id count as
    one document; different texts with one id follow each other in a fixed
    order; rows without an id come first.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = saved(_stretches(texts, _shared_grams(texts)).withColumn("run_key", F.xxhash64("bytes", "anchor")), "passage-runs")
    place = F.struct("doc_id", "text_key", "start")
    runs = found.groupBy("gram", "run_key").agg(F.min(place).alias("at"), F.first("n").alias("n"), F.first("anchor").alias("anchor"), F.first("bytes").alias("bytes"))
    schema = "run_key long, at struct<doc_id:long,text_key:long,start:long>, repeats long"
    judged = runs.repartition("gram").sortWithinPartitions("gram", "at").mapInArrow(_judged, schema)
    judged = saved(judged, "passage-repeats")
    again = F.when(place.eqNullSafe(F.col("at")), F.col("repeats")).otherwise(F.lit(ALL))
    spans = found.select("doc_id", "text_key", "start", "n", "run_key").join(judged, "run_key").withColumn("repeats", again)
    spans = spans.filter("repeats <> 0").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n", "repeats")).alias("runs"))
    same = [texts[c].eqNullSafe(spans[c]) for c in ("doc_id", "text_key")]
    rows = texts.join(spans, same, "left").select(texts.doc_id, "text", "runs")
    return rows.mapInArrow(_cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
