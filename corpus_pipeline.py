"""From raw documents to packed training sequences.

Every stage takes the documents that its predecessor kept, applies one operator of
``passflow.llm`` to all of them and returns documents with the same columns; the
last one returns where their tokens stand. ``run`` writes each stage's result to
the cluster's shared folder and reads it back, so a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small
from passflow.llm import packing, personal, quality, repeats, shingles
from passflow.session import checkpoint_root, cut_lineage


def _like(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``changed.row`` and a new ``text``, with ``n_chars`` counted anew."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that are short, repetitive or lose too much."""
    judged = quality.judged_documents(docs).where("kept")
    return _like(docs, judged, F.col("cleaned"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Of rows that repeat both ``doc_id`` and text one is kept. Different texts under one ``doc_id`` are
    documents of their own: they are compared under an id made from their text, larger than usual ids.
    """
    own = "near_id"
    while own in docs.columns:
        own += "_"
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    named = docs.withColumn(own, F.col("doc_id").cast("long"))
    if not repeated.isEmpty():
        text_id = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
        once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(own, text_id)
        named = named.join(repeated, "doc_id", "left_anti").unionByName(once)
    found = shingles.near_duplicates(named.select(F.col(own).alias("doc_id"), "text"), size=5, percent=80)
    # Few ids go to the texts; the texts don't travel for them.
    copies = broadcast_if_small(found.where("doc_id <> component_id").select(F.col("doc_id").alias(own)), shingles.MOST_SENT)
    return named.join(copies, own, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand in more than one place."""
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    cut = repeats.repeats_in_rows(docs, docs["text"], row, length=200)
    return _like(docs, cut, repeats.as_text(F.col("kept")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = personal.masked_documents(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2,048 tokens."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("quality", reject_poor_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
