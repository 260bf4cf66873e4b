"""Streams over the message topics: pass-through, keyword filter to CSV,
running word count, and a replay-safe append into a database table.

Each job takes a streaming DataFrame in the topic record shape, so the same
code runs on a live subscription (``sources.messages.stream_topic``) or on
an archived log (``sources.messages.stream_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.relational import word_count
from larkspur.sources.files import read_csv
from larkspur.sources.messages import decode_text
from larkspur.streaming import sinks

CHATTER_TOPIC = "bank-chatter"
KEYWORD = "bank"


def keyword_messages(stream: DataFrame, topic: str = CHATTER_TOPIC, word: str = KEYWORD) -> DataFrame:
    """Messages of ``topic`` whose text contains ``word`` (case-sensitive; NULL never matches)."""
    decoded = decode_text(stream)
    return decoded.where((F.col("topic") == topic) & F.col("value").contains(word))


def chatter_word_count(stream: DataFrame, topic: str = CHATTER_TOPIC) -> DataFrame:
    """Running word count over the values of ``topic``."""
    return word_count(decode_text(stream).where(F.col("topic") == topic), "value")


def passthrough_job(stream: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Decode keys and values to text and append every message to Parquet."""
    return sinks.to_files(decode_text(stream), target, "parquet", checkpoint, every)


def keyword_job(stream: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Append the chatter messages mentioning the keyword to CSV files."""
    return sinks.to_files(keyword_messages(stream), target, "csv", checkpoint, every)


def word_count_job(stream: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Complete word counts, rewritten after every micro-batch."""
    return sinks.complete_to_parquet(chatter_word_count(stream), target, checkpoint, every)


def warehouse_job(stream: DataFrame, url: str, table: str, checkpoint: str, every: str = "5 seconds",
                  properties: dict[str, str] | None = None):
    """Every ``every``, append new messages to a database table, replay-safe by batch id."""
    return sinks.to_jdbc(decode_text(stream), url, table, checkpoint, every, properties)


def batch_table_job(stream: DataFrame, target: str, checkpoint: str, every: str = "5 seconds"):
    """The same replay-safe append into a Parquet table partitioned by batch id."""
    return sinks.to_batch_table(decode_text(stream), target, checkpoint, every)


def read_keyword_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the keyword sink back with the writer's options."""
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    return read_csv(spark, path, schema=schema, multiline=True)
