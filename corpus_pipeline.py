"""Clean a corpus for training: quality, repeated lines, near duplicates, benchmark passages, tokens.

Each stage reads what the one before it has written, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm import contamination, jobs, line_repeats, near_duplicates, pieces, quality
from marginalia.llm.columns import prepare
from marginalia.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by a model learned from the labels of the others."""
    labels = prepare(spark).read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, labels, ~jobs.is_held_out()).where("score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line has, and documents of which nothing but white space is left."""
    prepare(spark)
    cut = line_repeats.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that owe at least a twentieth of their words to benchmark items."""
    return contamination.remove_passages(docs, prepare(spark).read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document that is left."""
    prepare(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the ids of the documents that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
