"""Find documents whose word 5-grams overlap by 80% or more, without missing a pair.

The join follows the PartEnum scheme.  The domain of 5-grams is split by hash
into regions, and each region into three parts.  Of two sets that differ in
few enough 5-grams, some region differs in one 5-gram at most, so the sets
agree on two of its parts: these, hashed, are a signature, and a set signs
each region three times, each time without one part.

5-grams that very many documents share say little and would bring together
documents with nothing else in common, so regions hold only the others.  A
set with too few of these signs with single ones as well.  Only pairs without
any rare 5-gram in common are left then; they consist almost wholly of common
ones and are nearly equal in size, so they meet by size and regions of all
their 5-grams.

A family of edited copies shares 5-grams that are rare in a large corpus and
common in the family.  Where a signature still brings together more than a
few sets that are not known to be linked, these sets sign again, with only
what is rare among themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from concordia.llm.common import WORD, saved, worker_cache
from concordia.llm.components import components

GRAM = 5
SLOTS = 1 << 20  # counters for 5-grams that share a slot
FACTOR = np.uint64(0xD6E8FEB86659FD93)
COMMON = 1 / 200  # share of the documents that makes a slot common
FIRST_LETTERS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes
LONG_WORD = 64
CROWD = 32  # how many sets with one signature are compared with each other; only speed depends on it
FINE = 1.07  # growth of the size bands for sets of common grams


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, built from eight letters at a time."""
    data = np.frombuffer(b" " + text + b" " * 8, np.uint8)
    letter = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    hashes = sizes.astype(np.uint64)
    going = np.arange(len(starts))
    for done in range(0, min(LONG_WORD, sizes.max(initial=0)), 8):
        going = going[sizes[going] > done]
        letters = eights[starts[going] + done] & FIRST_LETTERS[np.minimum(sizes[going] - done, 8)]
        hashes[going] = _mixed(hashes[going] * FACTOR + letters)
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


def all_grams(text: str | None) -> np.ndarray:
    """Hashes of a text's word 5-grams, in order.

    Letters A to Z are lower-cased.  A text of fewer words is one gram; one
    without words has none.
    """
    hashes = word_hashes((text or "").encode().lower())
    if not len(hashes):
        return hashes
    size = min(GRAM, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * FACTOR + hashes[i : len(hashes) - size + 1 + i]
    return _mixed(grams)


def gram_set(text: str | None) -> np.ndarray:
    """A text's distinct grams, sorted."""
    grams = np.sort(all_grams(text))
    return grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def node_of(grams: np.ndarray) -> int | None:
    """One number for a set of grams; documents with equal sets are one node."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def band_of(size: int) -> int:
    """Size bands grow by half an octave; a similar set is in the next band at most."""
    return int(2 * math.log2(size) + 1e-9)


def largest(band: int) -> int:
    """The largest size in a band."""
    return math.ceil(2 ** ((band + 1) / 2) - 1e-9) - 1


def signed_regions(grams: np.ndarray, regions: int, apart: int, key: int) -> tuple[np.ndarray, bool]:
    """Signatures of the regions of the hash domain, each with one of its three parts left out.

    Sets that differ in ``apart`` grams at most differ in one gram at most in
    some region, unless they have too few grams; the flag tells that this set
    has enough.  A region counts twice if it still has grams whichever part is
    left out, and once if all its grams are in one part.
    """
    part = ((grams >> np.uint64(32)) * np.uint64(3 * regions) >> np.uint64(32)).astype(np.int64)  # ascending, as grams are
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    inside, filled = np.zeros(3 * regions, np.uint64), np.zeros(3 * regions, bool)
    if len(part):
        inside[part[starts]] = np.add.reduceat(_mixed(grams + np.uint64(key)), starts)
        filled[part[starts]] = True
    inside, filled = inside.reshape(-1, 3), filled.reshape(-1, 3)
    number = filled.sum(1)
    weight = np.cumsum(np.minimum(number, 2))
    used = int(np.searchsorted(weight, apart + 1)) + 1
    left = inside.sum(1, keepdims=True)[:used] - inside[:used]
    place = np.arange(left.size, dtype=np.uint64).reshape(-1, 3) << np.uint64(16) | np.uint64(key)
    return _mixed(left + _mixed(place))[(number[:, None] > filled)[:used]], bool(weight[-1] > apart)


def signatures(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Signatures of a set; two sets with a Jaccard index of 0.8 or more share one.

    The last bit is no part of a signature: it marks a guest, which looks for
    smaller sets than itself and has no business with other guests.
    """
    return signatures_by(grams, grams[~common[grams & np.uint64(SLOTS - 1)]])


def signatures_by(grams: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Signatures of a set of which these grams are rare.  All sets that are to meet must call the same grams rare."""
    size, out, enough = len(grams), [], True
    for band in range(band_of(size), band_of(5 * size // 4) + 1):
        # Similar sets differ by a ninth of their joint size at most; here is the largest partner in this band.
        apart = (size + min(5 * size // 4, largest(band))) // 9
        signs, whole = signed_regions(rare, largest(band) // 8 + 1, apart, band << 2)
        out.append(signs)
        enough &= whole
    if enough:
        return np.concatenate(out).view(np.int64) & ~1
    # A fifth of a set's grams at most are not in a similar one, so the first rare gram of both is among these.
    out.append(_mixed(rare[: size // 5 + 1] + np.uint64(1)))
    guests = [rare[:0]]
    if 5 * len(rare) <= size:
        # What is left are pairs without a rare gram in common.  Their sizes can only differ so far, as the smaller set must
        # hold four fifths of both; both sign for the smaller one's size.
        most = min(size, (5 * size - 9 * len(rare)) // 4)
        for band in range(fine_band(-(-4 * size // 5)), fine_band(most) + 1):
            top = math.ceil(FINE ** (band + 1))
            apart = (size + (5 * size // 4 if fine_band(size) == band else min(top, size))) // 9
            signs, whole = signed_regions(grams, top // 7 + 1, apart, band << 2 | 2)
            if not whole:
                signs = np.append(signs, _mixed(grams[: apart + 1] + _mixed(np.array([band << 2 | 3], np.uint64))))
            guests.append(signs[:0] if fine_band(size) == band else signs)
            out.append(signs if fine_band(size) == band else signs[:0])
    return np.concatenate([np.concatenate(out).view(np.int64) & ~1, np.concatenate(guests).view(np.int64) | 1])


def fine_band(size: int) -> int:
    return int(math.log(size, FINE) + 1e-9)


def sketch(grams: np.ndarray) -> bytes:
    """Counts of grams by hash, up to 255, in about as many buckets as there are grams.

    Two sets differ in at least as many grams as their counts differ in sum.
    """
    bits = max(7, len(grams).bit_length() - 1)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def apart(a: bytes, b: bytes) -> int:
    """How many grams two sketched sets differ in at least."""
    buckets = min(len(a), len(b))
    x, y = (np.minimum(np.frombuffer(v, np.uint8).reshape(buckets, -1).sum(1, dtype=np.int64), 255) for v in (a, b))
    return int(np.abs(x - y).sum())


@F.arrow_udf(IntegerType())
def least_apart(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(apart, a.to_pylist(), b.to_pylist()), pa.int32())


def common_slots(docs: DataFrame) -> np.ndarray:
    """Which gram slots occur in very many documents.

    Every task counts all its documents and reports the slots common among
    them; those common overall are then at most 1 / COMMON per 5-gram of a
    document.  Only speed depends on the choice, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("near copies", dict)  # frees what an earlier operation left
        counts, docs = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                grams = all_grams(text)
                counts[(grams & np.uint64(SLOTS - 1)).astype(np.int64)] += 1  # once for each document
                docs += len(grams) > 0
        slots = np.flatnonzero(counts > max(2, docs * COMMON / 2))
        yield pa.RecordBatch.from_pydict(
            {"slot": pa.array([-1, *slots.tolist()], pa.int64()), "n": pa.array([docs, *counts[slots].tolist()], pa.int64())}
        )

    counts = saved(docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), "gram-slots")
    total = counts.filter("slot < 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = np.zeros(SLOTS, bool)
    top = counts.filter((F.col("slot") >= 0) & (F.col("n") > max(20, total * COMMON)))
    found[[r.slot for r in top.select("slot").collect()]] = True  # at most one row per slot
    return found


def _nodes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Each document's set size and node; the first of a batch with a node carries its signatures."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sizes, nodes, signs, sketches, rare = set(), [], [], [], [], []
            for text in batch.column(1).to_pylist():
                grams = gram_set(text)
                node = node_of(grams)
                sizes.append(len(grams))
                nodes.append(node)
                new = node is not None and node not in seen
                signs.append(signatures(grams, shared.value) if new else None)
                sketches.append(sketch(grams) if new else None)
                rare.append(int(np.count_nonzero(~shared.value[grams & np.uint64(SLOTS - 1)])))
                seen.add(node)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64())
            columns = [batch.column(0), batch.column(2), *map(pa.array, (sizes, nodes, signs, sketches, rare), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "node", "signatures", "sketch", "rare"])

    schema = "doc_id long, text_key long, n_shingles long, node long, signatures array<long>, sketch binary, rare long"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, schema)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature, those whose signature several nodes have, with the first of these.

    A signature's rows may fill many batches; its first node goes on to the
    next one.  Signatures that only guests have are dropped.
    """
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        if batch.num_rows:
            sign, node = (np.append(kept, batch.column(i).to_numpy()) for i, kept in enumerate(last))
            starts = np.flatnonzero(np.append(True, sign[1:] >> 1 != sign[:-1] >> 1))
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(sign)))
            first = node[starts]
            met = (np.logical_or.reduceat(node != first[group], starts) & (sign[starts] & 1 == 0))[group]
            yield pa.RecordBatch.from_arrays([pa.array(c[met]) for c in (sign, node, first[group])], names=["sign", "node", "first"])
            last = np.array([sign[starts[-1:]], first[-1:]])


def _gram_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Grams by node of the texts whose ``text_key`` is wanted, with a few others.

    The wanted keys are sent out as a bitmap of fixed size; a text that only
    shares its bit with a wanted one comes along and finds no partner later.
    """
    bit = F.pmod("text_key", F.lit(1 << 23))
    parts = wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")
    )
    bitmap = np.zeros((256, 4096), np.uint8)
    for row in parts.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(1).to_numpy()
            found = {}
            for i in np.flatnonzero(shared.value[bits >> 3] >> (bits & 7) & 1):
                grams = gram_set(batch.column(0)[int(i)].as_py())
                found[node_of(grams)] = grams.view(np.int64)
            found.pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["node", "grams"]
            )

    rows = docs.select("text", F.xxhash64("text").alias("text_key")).select("text", bit)
    return rows.mapInArrow(sets, "node long, grams array<long>").dropDuplicates(["node"])


def _similar(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets overlap by 80% or more.

    Most pairs are told apart by their sketches; only the sets of the others
    are made again from the texts and compared.
    """
    kinds = nodes.filter("sketch is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    for x in "ab":
        pairs = pairs.join(kinds.toDF(x, f"n_{x}", f"sketch_{x}"), x)
    near = pairs.filter("5 * n_a >= 4 * n_b and 5 * n_b >= 4 * n_a").filter(9 * least_apart("sketch_a", "sketch_b") <= F.col("n_a") + F.col("n_b"))
    near = saved(near.select("a", "b"), "near-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = saved(_gram_sets(docs, nodes.join(wanted, "node", "left_semi")), "near-sets")
    a, b = (sets.select(F.col("node").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - both
    return near.join(a, "a").join(b, "b").filter(100 * both >= 80 * union).select("a", "b")


def _apart(signs: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows whose signature brings together nodes of several groups, with their ``root``.

    ``members`` is how many nodes have the signature, and ``other`` one of
    them in another group, a different one for each signature.
    """
    rows = signs.select("sign", "guest", "node").join(roots, "node", "left").select("sign", "guest", "node", F.coalesce("root", "node").alias("root")).distinct()
    place = F.struct("root", F.xxhash64("sign", "node"), "node")
    mixed = rows.groupBy("sign").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("members"))
    other = F.when(F.col("root") == F.col("low.root"), F.col("high.node")).otherwise(F.col("low.node")).alias("other")
    return rows.join(mixed.filter("low.root < high.root"), "sign").select("sign", "guest", "node", "root", "members", other)


def _signed_again(docs: DataFrame, nodes: DataFrame, crowd: DataFrame) -> DataFrame:
    """New signatures for the nodes in ``crowd``, by the grams that at most ``CROWD`` of them have.

    Similar nodes of the crowd share one of these too, and one that holds a
    rare gram brings no more than ``CROWD`` nodes together.
    """
    sets = saved(_gram_sets(docs, nodes.join(crowd, "node", "left_semi")).join(crowd, "node", "left_semi"), "near-crowd")
    grams = sets.select("node", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD)
    marked = grams.join(common, "gram", "left_semi").groupBy("node").agg(F.collect_list("gram").alias("common"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = []
            for i in range(batch.num_rows):
                grams, common = (batch.column(c)[i].values.to_numpy().view(np.uint64) for c in (1, 2))
                signs.append(signatures_by(grams, np.setdiff1d(grams, common, assume_unique=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs, pa.list_(pa.int64()))], names=["node", "signatures"])

    common = F.coalesce("common", F.array().cast("array<long>"))
    signs = sets.join(marked, "node", "left").select("node", "grams", common).mapInArrow(sign, "node long, signatures array<long>")
    # Hashed once more, as the old signatures of other nodes stay in use beside these.
    return _split(signs.select("node", F.explode("signatures").alias("sign"))).withColumn("sign", F.xxhash64("sign"))


def _split(signs: DataFrame) -> DataFrame:
    """Signatures without their last bit, and this as ``guest``."""
    return signs.select(F.shiftright("sign", 1).alias("sign"), (F.col("sign").bitwiseAND(1) == 1).alias("guest"), "node")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents by links of 80% overlap.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id of the group), ``group_key`` (the
    same for all rows of a group; NULL for texts without words, which belong
    to no group) and ``text_key`` (a digest of the text).

    A first pass checks each document against the one it shares most
    signatures with, which joins nearly all members of a large family; a
    second checks it against one document of another group for each
    signature.  The last checks every pair that shares a signature and is
    still apart.
    """
    nodes = saved(_nodes(docs, common_slots(docs)), "near-nodes")
    signs = nodes.filter("signatures is not null").select(F.explode("signatures").alias("sign"), "node", "rare")
    # The set with the fewest rare 5-grams comes first: in a family of edited copies, most resemble that one.
    signs = signs.repartition(F.shiftright("sign", 1)).sortWithinPartitions("sign", "rare", "node").drop("rare")
    met = saved(signs.mapInArrow(_met, "sign long, node long, first long"), "near-met")

    counts = met.filter("node <> first").groupBy("node", "first").agg(F.count("*").alias("shared"))
    pairs = counts.groupBy(F.col("node").alias("b")).agg(F.max_by("first", F.struct("shared", "first")).alias("a"))
    links = saved(_similar(docs, nodes, pairs.select("a", "b")), "near-links")
    roots = components(links)

    placed = saved(_apart(_split(met), roots), "near-apart")
    pairs = placed.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    links = saved(links.union(_similar(docs, nodes, pairs)), "near-links")
    roots = components(links)

    placed = saved(_apart(placed, roots), "near-apart")
    crowd = saved(placed.filter(F.col("members") > CROWD).select("node").distinct(), "near-crowd")
    again = _apart(_signed_again(docs, nodes, crowd), roots).withColumn("signed_again", F.lit(False))
    placed = placed.filter(F.col("members") <= CROWD).join(crowd.withColumn("signed_again", F.lit(True)), "node", "left")
    placed = saved(placed.fillna(False, "signed_again").unionByName(again), "near-apart")
    # Two nodes that signed again meet by their new signatures only.
    a, b = (placed.select("sign", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "guest", "signed_again")]) for x in "ab")
    apart = a.join(b, "sign").filter("root_a < root_b and not (guest_a and guest_b) and not (signed_again_a and signed_again_b)")
    apart = apart.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    roots = components(links.union(_similar(docs, nodes, apart)))

    known = nodes.groupBy("node").agg(F.min("doc_id").alias("least")).filter("node is not null")
    known = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(groups, "root").select("node", "root", "component_id")
    return nodes.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("root").alias("group_key"), "text_key",
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Texts without words belong to no group and all stay.  Of repeated rows
    with that id one stays.
    """
    groups = near_copies(docs).filter("group_key is not null and doc_id <=> component_id")
    stay = groups.groupBy("group_key").agg(F.min(F.struct("text_key", "doc_id")).alias("stay"))
    rows = docs.withColumns({"_stay": F.struct(F.xxhash64("text").alias("text_key"), "doc_id"), "_words": F.col("text").rlike(WORD)})
    first = rows.filter("_words").alias("r").join(stay, F.col("_stay").eqNullSafe(F.col("stay"))).dropDuplicates(["group_key"])
    return first.select("r.*").union(rows.filter("_words is null or not _words")).select(*[F.col(f"`{c}`") for c in docs.columns])
