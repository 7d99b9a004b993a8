"""The operators applied to the tables of a folder, with their usual settings."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netspend.llm import (
    exact_dedup, language_model, near_dedup, neighbours, packing, passages, secret_examples, secrets, segmentations,
    token_files, toxicity,
)
from netspend.llm.common import load, stored
from netspend.session import new_work_dir


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies and the
    digest of its text."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the size of its shingle set, the component of near
    copies it belongs to, and whether it is the one that stays."""
    return near_dedup.near_copies(load(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model is fitted to."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = load(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(load(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with the sentences that cause it."""
    scored = toxicity.score(load(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The content of a public tokenizer's file, from TOKENIZER_DIR if no folder is given."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def dictionary(spark: SparkSession, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word endings of a public vocabulary, one ``word`` a row (some 30,000).
    They are read from a file: otherwise each plan that uses them would spell them all."""
    vocabulary = json.loads(vocabulary_file("word_bpe_49k.json", tokenizer_dir))["model"]["vocab"]
    words = " ".join(w[:-4] for w in vocabulary if w.endswith("</w>") and w[:-4].isalpha() and len(w) > 6)
    return stored(spark.range(1).select(F.explode(F.split(F.lit(words), " ")).alias("word")), "dictionary")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible secret in the documents and whether it is one.
    The finding itself is reported as a digest."""
    words = dictionary(spark)
    model = secrets.train(secret_examples.made_up_findings(spark), words)
    found = secrets.find_secrets(load(spark, tables_dir, "documents"), model, words)
    return found.select("doc_id", "number", "start", F.length("finding").alias("length"),
                        F.sha2("finding", 256).alias("finding_sha256"), "probability", "secret")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files, and report what these hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(load(spark, tables_dir, "documents"), path, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return token_files.token_index(spark, path)


def pack_documents(docs: DataFrame, text_bytes: int = packing.TEXT_BYTES) -> DataFrame:
    """Sequences of 1,024 tokens, with documents closed by id 2."""
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.json"), end_id=2, capacity=1024, text_bytes=text_bytes)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and place of every document or piece of one."""
    return pack_documents(load(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return passages.drop_repeated_passages(load(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different segmentations of every document, as subword regularisation uses them,
    and whether each spells the document's text again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    samples = segmentations.sample_segmentations(load(spark, tables_dir, "documents"), model, k=2)
    restored = F.crc32("text") == F.col("text_crc32")
    return segmentations.decode(samples, model).withColumn("restored", restored).drop("text", "text_crc32")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a model of nine tenths of them."""
    docs, unseen = load(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language_model.train(docs.where(~unseen))
    return language_model.score(docs, model).select(
        "doc_id", unseen.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
