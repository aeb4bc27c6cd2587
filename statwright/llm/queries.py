"""The corpus operators applied to the standard tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import (html_text, line_templates, near_duplicates, piece_tokens, quality_rules, sequence_packing, source_mixing,
               token_alignment, top_k, toxicity)


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mix = source_mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "first_finish")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(documents)).drop("text")
    base = F.col("failed_rules").bitwiseAND(F.lit(quality_rules.policy_mask("base"))) != 0
    return ledger.withColumn("base_failed", base)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled rows outside the held-out fifth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates_of(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.duplicate_classes(documents).select("doc_id", "class_id", "kept")


def vocabulary_path() -> str:
    """The SentencePiece file that is used unless another is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and whether they decode to the same text.

    vocabulary: a SentencePiece file; by default piece_bpe_32k.model in TOKENIZER_DIR.
    """
    vocabulary = vocabulary or vocabulary_path()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return piece_tokens.encode_texts(spark, documents, piece_tokens.load_pieces(vocabulary)).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (read_table(spark, root, "embeddings").where(F.coalesce(finite, F.lit(False)))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's ids in training sequences of 2,048 ids.

    vocabulary: a tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    ids = sequence_packing.encode_documents(spark, F.col("text"), vocabulary)
    pieces = sequence_packing.cut_documents(documents, ids)
    return sequence_packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def aligned_tokens(spark: SparkSession, root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    byte_level, pieces: vocabulary files; by default byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return token_alignment.align_documents(documents, byte_level, pieces or vocabulary_path())
