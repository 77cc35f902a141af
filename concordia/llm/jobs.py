"""Ready-made jobs: each applies one operation to a table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm import alignment, encoding, fingerprints, mixing, near_copies, neighbours, passages, privacy, shards, toxicity, url_rules, web_archive, whitening
from concordia.llm.common import table, word_count


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), F.col("size"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    rows, terms = privacy.find_private(table(spark, data_dir, "documents"))
    rows = rows.join(terms, "text_key", "left")
    counts = [privacy.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    spans = privacy.all_spans(F.col("spans"), F.col("term_spans"))
    return rows.select(
        "doc_id", *counts, F.sha2(privacy.listed(F.col("spans")), 256).alias("base_sha256"), privacy.listed(spans).alias("spans")
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = encoding.encode(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, decoded="decoded")
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that copy each other with small changes."""
    return near_copies.near_copies(table(spark, data_dir, "documents")).drop("group_key", "text_key")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labels of four fifths of the ids."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_on(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for each document; shards are near equal in bytes."""
    placed = shards.assign_shards(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document, compared with an edited form and with another document."""
    rows = fingerprints.compare_with_edits(table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the web pages, then tell from the archives' headers how each page was stored."""
    records = web_archive.archive(table(spark, data_dir, "pages"))
    return records.select(
        web_archive.page_of("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", web_archive.page_of("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    rows = passages.drop_repeats(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents")
    return alignment.align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of each vector; a deviation too large for a long is NULL."""
    rows = whitening.whiten(table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address: a short list of host rules, and rules mined from what they decide."""
    rules = [
        url_rules.HostRule("allow", "com"), url_rules.HostRule("block", "example.com", "/en/"), url_rules.HostRule("allow", "www.example.com", "/en/"),
        url_rules.HostRule("block", "net", "/es/"), url_rules.HostRule("block", "net", "/fr/"),
    ]
    return url_rules.judge(table(spark, data_dir, "pages"), rules)
