"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept and returns those
that go on; the last one returns packed sequences. ``run`` writes every
stage's result as Parquet to the session's shared scratch folder and reads it
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import decontaminate, languages, packing, shingle_join, suffixes
from larkspur.session import scratch_path, unique_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text has an identifiable language, with that language in ``lang``; others (no text, no letters) go.

    The labels teach the languages, and every text gets its own, labelled or
    not. Without any label none can be told, and texts with a letter stay as
    they are. Equal texts get equal languages; other columns stay.
    """
    model = languages.fit(docs.where("lang is not null"))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = languages.identify(docs, model).where("lang_pred != 'und'")
    return named.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by 80 percent of their 5-word shingles, the one with the smallest id."""
    extra = shingle_join.linked_groups(docs).where("component != doc").select(F.col("doc").alias("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without text that earlier ones have; a document goes if nothing is left of it.

    What a cut leaves of a character that it divides goes too. Of equal texts
    the one with the smallest id stays whole.
    """
    rest = unique_name("rest")
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    kept = suffixes.remove_repeats(docs).where("n_removed > 0").select(F.col("doc").alias("doc_id"), left.alias(rest))
    n_chars = F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(F.length(rest))
    cut = docs.join(kept, "doc_id", "left").withColumn("n_chars", n_chars).withColumn("text", F.coalesce(rest, "text"))
    return cut.where(F.col(rest).isNull() | (F.trim(rest) != "")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of 2048, a row for each piece of a document."""
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumnRenamed("doc", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        place = scratch_path(spark, name)
        stage(spark, docs, tables).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
