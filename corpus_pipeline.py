"""From raw documents to token ids: drop toxic texts and near copies, mask personal data, mix sources, encode.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame; all but the last return the columns of the
documents.  ``run`` writes each step's rows to the shared folder and gives
them to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm import encoding, mixing, near_copies, privacy, toxicity
from concordia.llm.common import saved, table, word_count


def _recounted(docs: DataFrame, before: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date, and the columns as they were."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))
    return docs.select(*[F.col(f"`{c}`") for c in before.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below one half; learns from the labelled ones."""
    model = toxicity.train_on(docs, table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model, spark) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and all texts without words."""
    return near_copies.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind."""
    return _recounted(privacy.mask_private(docs), docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or leave out whole documents so that sources come near their target shares."""
    taken = mixing.whole_documents(mixing.mix_sources(docs, word_count(F.col("text"))))
    return _recounted(mixing.mixed_documents(taken), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids."""
    return encoding.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
