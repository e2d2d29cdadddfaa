"""One query per text-preparation operator, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow.llm import chat, divergence, packing, personal, pieces, products, quality, repeats, shingles, tokens, urls, vectors
from passflow.session import cut_lineage


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 200 bytes or more that repeat in the corpus are cut."""
    found = repeats.repeated_passages(_read(spark, tables_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return shingles.near_duplicates(_read(spark, tables_dir, "documents"), size=3, percent=90)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    return tokens.token_counts(_read(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), limit=512)


def packed_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    return packing.packed_sequences(_read(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), capacity=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of each document and whether line-first cleaning keeps it."""
    return quality.judged_documents(_read(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal.personal_spans(_read(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, personal.KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] < personal.N_BASE)
    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return found.select("row.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal.KINDS[: personal.N_BASE])],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, of which one is kept."""
    return vectors.near_vectors(_read(spark, tables_dir, "embeddings"), threshold=0.9)


#: Which parts of the web are allowed or blocked whatever the reputation of their hosts.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on each page's URL by rules, else by host reputation.

    ``labels`` gives the outcomes: a page is good if the text of the same id has quality and isn't toxic.
    """
    labels = _read(spark, tables_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((labels["quality"] == 1) & (labels["toxic"] == 0)).alias("good"))
    return urls.judged_pages(_read(spark, tables_dir, "pages"), outcomes, URL_RULES)


def conversation_formats(conversations: DataFrame) -> DataFrame:
    """Digest of each conversation as read back from its training format."""
    return chat.conversation_digests(chat.formatted_turns(chat.canonical_turns(conversations)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document's whole text, and whether they decode to it."""
    model = _vocabulary("piece_bpe_32k.model")
    encoded = pieces.encoded_texts(_read(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          pieces.decoded(F.col("ids"), model).eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabulary of each source of ``documents`` differs from the others of its language."""
    return divergence.source_divergence(_read(spark, tables_dir, "documents"), min_docs=3, top_terms=200)


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, components in whole 256ths."""
    vectors = products.whole_vectors(_read(spark, tables_dir, "embeddings"), scale=256).transform(cut_lineage)
    return products.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
