"""A corpus from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  ``run`` writes the
result of every stage as Parquet in the shared checkpoint folder and reads it again for the
next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwright.llm import line_templates, near_duplicates, piece_tokens, source_mixing, toxicity
from statwright.llm.queries import vocabulary_path
from statwright.session import checkpoint_dir, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from all labels, does not take for toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5).select(COLUMNS)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those left without any text go."""
    remaining = line_templates.drop_recurring_lines(docs)
    remaining = remaining.where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_duplicates.drop_duplicates(docs).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix in its order; documents taken twice occur twice."""
    return source_mixing.mixed_documents(docs).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; decoding them gives the text."""
    return piece_tokens.encode_texts(spark, docs, piece_tokens.load_pieces(vocabulary_path())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
