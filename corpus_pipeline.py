"""A training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before it kept. ``run`` applies
them in order to the ``documents`` table; every result is written to the shared
work folder and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netspend.llm import exact_dedup, near_dedup, queries, secret_examples, secrets, toxicity
from netspend.llm.common import load, stored


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic more likely than not."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the first."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the first."""
    return near_dedup.drop_near_copies(docs)


def secret_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets in them replaced."""
    words = queries.dictionary(spark)
    return secrets.redact(docs, secrets.train(secret_examples.made_up_findings(spark), words), words)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences. Executors
    still hold memory of the earlier stages, so less text is encoded at once."""
    return queries.pack_documents(docs, text_bytes=2 << 20)


STAGES = [
    ("toxic", toxic),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("secret_values", secret_values),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
