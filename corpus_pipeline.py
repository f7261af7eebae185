"""Turn raw documents into token files for training, stage by stage.

Each stage takes (spark, docs, data folder) and returns a DataFrame that is written and read
again before the next stage, so a lost executor costs no more than the stage it was working on.
All stages but the last return the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicube.llm.decontamination import mark_benchmark_words
from epicube.llm.mixing import mix_sources
from epicube.llm.near_duplicates import near_duplicate_groups
from epicube.llm.texts import kept, read_table
from epicube.llm.token_files import token_digests
from epicube.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = learn_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Rows that
    repeat an id and its text count as one; documents without an id stay only where their whole
    group has none."""
    groups = near_duplicate_groups(docs)
    # Few documents are removed; those without an id are told apart by their text.
    extra = groups.where("not doc_id <=> component_id").select(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_text")).distinct()
    own = docs.withColumn("own_text", F.xxhash64("text"))
    left = own.join(extra, F.col("doc_id").eqNullSafe(F.col("extra_id")) & (F.col("own_text") == F.col("extra_text")), "left_anti")
    repeated = F.row_number().over(Window.partitionBy("doc_id", "own_text").orderBy("source", "lang"))
    return left.withColumn("repeated", repeated).where("repeated = 1").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return mark_benchmark_words(docs, read_table(spark, data_dir, "benchmark")).where("not contaminated").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token files, with the place and checksum of each document's ids."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
