"""Mix text sources to target weights by highest quotients.

Word budgets are dealt out in equal blocks.  Sources compete for blocks by
the Sainte-Lague rule (a party with weight w that holds k blocks bids
w / (2k + 1); the highest bid wins), then the shards of each source compete
for the source's blocks by the same rule.  Inside a shard the documents lie
end to end in a seeded random order, and the shard's blocks are taken from
the front, starting over when the shard is used up.  A hot source has many
shards, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concordia.llm.common import ASCII_SPACE, saved

_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def highest_quotients(parties: DataFrame, group: Sequence[str], party: str, weight: str, seats: str) -> DataFrame:
    """Deal ``seats`` of each group to its parties; adds column ``quota``.

    ``parties`` has one row per (group, party).  A party's share of seats at
    any divisor differs from its exact share by half a seat at most, so the
    divisor that gives out exactly N seats among n parties lies between those
    for N - n/2 and N + n/2.  Seats certain at the lower end are granted at
    once; only the two seats or so per party in between are ranked by
    quotient.  Equal quotients go to the smaller ``party``.
    """
    whole = Window.partitionBy(*group).orderBy(party).rowsBetween(*_ALL)
    n, total = F.count(F.lit(1)).over(whole), F.sum(F.col(weight).cast("double")).over(whole)

    def share(house: Column) -> Column:
        exact = F.coalesce(F.try_divide(F.col(weight) * house, F.col("_total")), F.lit(0.0))
        return F.floor(exact + 0.5).cast("long")

    bounds = (
        parties.withColumns({"_n": n, "_total": total})
        .withColumn("_sure", F.greatest(F.lit(0), share(F.col(seats) - F.col("_n") / 2) - 1))
        .withColumn("_most", F.greatest(F.col("_sure"), share(F.col(seats) + F.col("_n") / 2)) + 1)
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    )
    bids = bounds.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
    quotient = F.col(weight) / (2 * F.col("_seat") - 1)
    ranked = bids.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(quotient.desc(), party, "_seat")))
    won = (F.col("_rank") <= F.col("_open")) & (F.col(weight) > 0)
    return ranked.groupBy(*parties.columns).agg(
        (F.first("_sure") + F.count_if(won)).alias("quota")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, NULL last, take ``weights`` in turn.  The mix
    holds ``share`` times all words.  A source gives at most ``repeats`` times
    its size; what it can't give goes to the others by weight.  Sorted by
    size over weight, the sources at their limit form a prefix, so running
    sums find the common level of the rest in one pass.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("fill", F.col("limit") / F.col("weight"))
    )
    order = Window.orderBy("fill", "source_no")
    whole, before = order.rowsBetween(*_ALL), order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumns({"level": left / weight_left, "place": F.row_number().over(order)})
    open_level = F.min(F.when(F.col("fill") > F.col("level"), F.struct("place", "level"))).over(whole)["level"]
    target = F.least("limit", F.coalesce(F.col("weight") * open_level, F.col("limit")))
    return rows.withColumn("target", target).select("source", "source_no", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 16,
    shard_words: int = 500_000,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: ``doc`` (the row as a struct, so its
    column names can't clash), ``doc_id``, ``size``, ``source_size``,
    ``target`` (the source's) and ``taken``.  ``taken`` is at most
    ``repeats`` times ``size`` and may end inside a document.  Equal input
    gives equal output; documents without words take nothing; an empty table
    gives an empty result; repeated rows count as documents of their own.
    """
    rows = saved(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source", size.alias("size")), "mix-rows"
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)
    everything = Window.partitionBy("all")
    blocks = F.round(F.sum("target").over(everything.orderBy("source_no").rowsBetween(*_ALL)) / block_words)
    quotas = highest_quotients(
        targets.withColumn("all", F.lit(0)).withColumn("seats", blocks.cast("long")), ["all"], "source_no", "target", "seats"
    )
    sources = saved(
        quotas.select(
            "source", "source_no", "source_size", "target", F.col("quota").alias("source_quota"),
            F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards"),
        ),
        "mix-sources",
    )
    place = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("doc", "doc_id", "size", "source_no", "source_size", "target", "source_quota", "shards")
        .withColumns({"shard": F.pmod(place, F.col("shards")), "place": F.xxhash64(F.lit(seed + 1), "doc_id")})
    )
    shards = placed.groupBy("source_no", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shard_quotas = highest_quotients(shards, ["source_no"], "shard", "shard_size", "source_quota").select(
        "source_no", "shard", "shard_size", "quota"
    )
    line = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size")
    laid = placed.withColumn("start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * repeats)
    rounds = F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0)).cast("long")
    rest = words - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return laid.join(shard_quotas, ["source_no", "shard"]).select(
        "doc", "doc_id", "size", "source_size", "target", (F.col("size") * rounds + part).cast("long").alias("taken")
    )


def whole_documents(mix: DataFrame) -> DataFrame:
    """The mix without parts of documents: each is taken whole or not at all, whichever is nearer to its share."""
    times = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0))
    return mix.withColumn("taken", (times * F.col("size")).cast("long"))


def mixed_documents(mix: DataFrame, text: str = "text") -> DataFrame:
    """The documents that a mix holds, as rows with the columns of the input.

    A document taken twice appears twice; one that the mix leaves part-way
    appears with its first words only, white space between them kept.
    """
    space = "".join(f"\\x{ord(c):02x}" for c in ASCII_SPACE)
    pieces = F.split(f"doc.{text}", f"(?<=[^{space}])(?=[{space}])")
    copies = mix.filter(F.col("taken") > 0).withColumn(
        "words", F.explode(F.expr("transform(sequence(0, (taken - 1) div size), i -> least(size, taken - i * size))"))
    )
    start = F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")
    body = F.when(F.col("words") == F.col("size"), F.col(f"doc.{text}")).otherwise(start)
    return copies.select(F.col("doc").withField(text, body).alias("doc")).select("doc.*")
