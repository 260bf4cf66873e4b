"""Streaming sources with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larkspur.session import child_session
from larkspur.sources.files import CSV_OPTIONS

CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def stream_session(spark: SparkSession, state_partitions: int | None = None, more_to_come: bool = False) -> SparkSession:
    """A child session for one streaming query, with its own state partition count.

    A stateful query keeps the shuffle partition count it started with (it is
    stored in the checkpoint), and every micro-batch runs one state-store task
    per partition; the count should follow the state's size, not a batch
    default.

    After its last input Spark runs one more batch, without data, which closes
    windows and moves the watermark on. A later run would then judge its first
    rows by a newer watermark than one uninterrupted run does. With
    ``more_to_come`` that batch is left out: the windows stay open until the
    next run, and any number of runs give what a single one gives.

    Spark can write a checksum file beside every file of the checkpoint. File
    systems check their files themselves, and small micro-batches spend much of
    their time on these files, so they are left out unless the caller's session
    sets them.
    """
    return child_session(spark, {
        CHECKSUMS: spark.conf.getAll.get(CHECKSUMS, "false"),
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come).lower()})


def stream_csv(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
               **options: str) -> DataFrame:
    """Watch a folder for new headered CSV files.

    Files are taken oldest first, at most ``max_files`` per micro-batch; the
    checkpoint remembers every file read, so a file is never read twice.
    """
    reader = spark.readStream.schema(schema).options(**{**CSV_OPTIONS, **options})
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.csv(path)
