"""Short digests of texts that stay alike when the text changes a little.

Each run of three bytes is hashed into one of 256 buckets.  The digest tells
for each bucket which quarter of the buckets it belongs to by count, and how
long the text is.  Few edits move few buckets into another quarter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import saved

BUCKETS = 256
# Mean difference of a bucket's quarter between texts that have nothing in common.
UNRELATED = 1.25
LENGTH_WEIGHT = 4


def fingerprint(text: str | None) -> str:
    """Digest of a text in hexadecimal: two digits of length, then two bits a bucket.

    NULL counts as empty.  Texts under three bytes are told apart by length.
    """
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1]) * np.uint32(0x85EBCA6B) + data[2:] if len(data) > 2 else data[:0]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    counts = np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    quarters = np.searchsorted(np.quantile(counts, (0.25, 0.5, 0.75), method="lower"), counts)
    bits = (quarters.reshape(-1, 4) << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return f"{length:02x}{bits.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 as they differ as much as unrelated texts do."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8).astype(int) for d in (a, b))
    apart = sum(np.abs((x[1:] >> s & 3) - (y[1:] >> s & 3)).sum() for s in (0, 2, 4, 6)) + LENGTH_WEIGHT * abs(x[0] - y[0])
    return float(1 - min(1.0, apart / (UNRELATED * BUCKETS)))


def with_next(docs: DataFrame, width: int = 500) -> DataFrame:
    """Each document with the text of the next one by falling ``doc_id``; the last is followed by the first.

    Ids are dealt into blocks of ``width``, and each block also gets the first
    document of the next block, so neighbours meet without a global sort.
    Rows with one id follow each other by text; those without an id come last.
    """
    none = F.lit(-(1 << 62))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("block", F.coalesce(F.floor(F.col("doc_id") / width).cast("long"), none))
    heads = docs.groupBy("block").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy(F.desc("block"))
    above = F.coalesce(F.lag("block").over(order), F.first("block").over(Window.orderBy("block")))
    heads = saved(heads.withColumn("above", above), "text-blocks")  # its size is known then, so texts stay in place for the join
    last = docs.alias("d").join(heads.alias("h"), (F.col("d.block") == F.col("h.block")) & F.col("doc_id").eqNullSafe(F.col("head")))
    first_text = last.groupBy("above", "doc_id").agg(F.min("text").alias("text"))
    guests = first_text.select("doc_id", "text", F.col("above").alias("block"), F.lit(True).alias("guest"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    line = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return rows.withColumn("next_text", F.lead("text").over(line)).filter("not guest").select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, whose second half comes from the next document."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    rows = with_next(docs).select("doc_id", "text", edited.alias("edited"), "next_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}  # a text comes again as its neighbour's next one

        def of(text: str) -> str:
            if text not in known:
                if len(known) > 50:
                    known.clear()
                known[text] = fingerprint(text)
            return known[text]

        for batch in batches:
            texts, edited, following = (batch.column(i).to_pylist() for i in (1, 2, 3))
            prints = [(of(t), fingerprint(e), of(n)) for t, e, n in zip(texts, edited, following)]
            columns = {
                "doc_id": batch.column(0), "n_chars": pa.array(map(len, texts), pa.int64()), "edited": batch.column(2),
                "fingerprint": pa.array([p[0] for p in prints], pa.string()), "edited_fingerprint": pa.array([p[1] for p in prints], pa.string()),
                "near_edited": pa.array([likeness(p[0], p[1]) for p in prints], pa.float64()),
                "near_next": pa.array([likeness(p[0], p[2]) for p in prints], pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(run, schema)
