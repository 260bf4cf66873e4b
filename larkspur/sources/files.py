r"""File sources and sinks with options shared between writer and reader.

CSV is written and read with one option set, so a round trip is exact:
headers are written and skipped per file, surrounding spaces survive (Spark's
writer trims them by default), quotes are doubled and may hold line breaks as in RFC 4180, NULL is
written as ``\N`` so it stays apart from an empty string, and timestamps keep
microseconds and their offset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Files that one task of a capped layout writes: making a file takes longer than writing a few rows.
FILES_PER_TASK = 200
# Tasks move their own files into place; otherwise the driver moves all files of a job one by one.
# A task that runs again gives its files the same names and replaces them.
TASKS_MOVE_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Files that a task of a partitioned CSV write may have open at once.
OPEN_FILES = 100


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files under a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs; filters and columns push down to the scan."""
    return spark.read.parquet(*paths)


def string_schema(columns: Sequence[str]) -> T.StructType:
    """An all-string schema, as a header-only CSV read gives it."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
             header: bool = True, multiline: bool = True, **options: str) -> DataFrame:
    """Read CSV; without a schema every column is a string (no inference pass).

    A quoted value may hold line breaks, so each file is read by one task. If
    none does, ``multiline=False`` lets several tasks share a large file.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "header": str(header).lower(),
                                   "multiLine": str(multiline).lower(), **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


@contextmanager
def open_writers(spark: SparkSession) -> Iterator[None]:
    """Let a task of a partitioned CSV write keep a file open for each directory.

    Otherwise it sorts all its rows by directory first, in memory that grows
    with its share of the table. It still sorts the rest once it meets more
    directories than ``OPEN_FILES``.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True,
              partition_by: Sequence[str] = (), max_records_per_file: int | None = None) -> None:
    """Write CSV with the shared options; the reader gets the same header option back."""
    writer = df.write.mode(mode).options(**{**CSV_OPTIONS, "header": str(header).lower()})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.options(maxRecordsPerFile=int(max_records_per_file), **TASKS_MOVE_FILES)
    writer.csv(path)


def watch_line_breaks(df: DataFrame) -> tuple[DataFrame, Callable[[], bool]]:
    """``df`` to write, and a function that tells after the write whether a value holds a line break.

    If none does, the CSV can be read with ``multiline=False``. The values are
    looked at while the write runs, not in a pass of their own.
    """
    seen = Observation()
    texts = [c for c, kind in df.dtypes if kind == "string"]
    broken = F.coalesce(F.concat_ws("", *texts).rlike(r"[\r\n]"), F.lit(False))
    return df.observe(seen, F.count_if(broken).alias("rows")), lambda: bool(seen.get.get("rows"))


def cluster_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group rows by ``by`` before a partitioned write, splitting oversized groups.

    The ``rebalance`` hint shuffles on the partition columns in one pass (no
    sampling pass over the input); adaptive execution then splits partitions
    above the advisory size, so a value holding a large share of the rows is
    written by several tasks, and merges small ones. A write thus makes about
    one file per partition value and split, rather than one per value in
    every input task.
    """
    return df.hint("rebalance", *by)


def spread_files(df: DataFrame, by: Sequence[str], max_rows: int) -> DataFrame:
    """Deal rows to tasks for files of at most ``max_rows`` rows.

    Many small files are few bytes, which :func:`cluster_by` would give to a
    single task; here the number of tasks follows the number of files.
    """
    files = df.count() / max_rows
    if files <= FILES_PER_TASK:
        return cluster_by(df, by)
    return df.repartition(max(math.ceil(files / FILES_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), dynamic: bool = False,
                  layout: str | None = None) -> None:
    """Write Parquet; ``dynamic`` replaces only the partitions present in ``df``.

    ``layout`` shuffles before a partitioned write: ``"hash"`` sends each
    partition value to one task (one file per value; use it when a value's
    size is bounded, e.g. a calendar month of daily rates), ``"balanced"``
    groups with :func:`cluster_by` for values of any size.
    """
    if partition_by and layout == "hash":
        df = df.repartition(*partition_by)
    elif partition_by and layout == "balanced":
        df = cluster_by(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "csv",
                      mode: str = "overwrite", max_rows: int | None = None,
                      tasks: int | None = None) -> None:
    """One directory per value of ``by``.

    ``tasks`` redistributes rows round-robin into exactly that many write
    tasks, so no directory receives more than ``tasks`` files. Otherwise rows
    are grouped by ``by`` with :func:`cluster_by` (about one file per
    directory, large directories split over several tasks). ``max_rows``
    caps the rows in any one file; many such files are shared out evenly
    (:func:`spread_files`).
    """
    df = df.repartition(int(tasks)) if tasks else spread_files(df, by, int(max_rows)) if max_rows else cluster_by(df, by)
    if fmt == "csv":
        with open_writers(df.sparkSession):
            write_csv(df, path, mode=mode, partition_by=by, max_records_per_file=max_rows)
        return
    writer = df.write.mode(mode).partitionBy(*by)
    if max_rows:
        writer = writer.options(maxRecordsPerFile=int(max_rows), **TASKS_MOVE_FILES)
    writer.format(fmt).save(path)


def read_partitioned(spark: SparkSession, base: str, schema: T.StructType, fmt: str = "csv",
                     where: Column | None = None, **options: str) -> DataFrame:
    """Read a ``col=value`` layout with an explicit schema.

    Partition columns keep the declared type (so a month ``01`` stays text) and
    a ``where`` on them prunes directories before any file is opened.
    """
    if fmt == "csv":
        df = read_csv(spark, base, schema=schema, **options)
    else:
        df = spark.read.schema(schema).options(**options).format(fmt).load(base)
    return df.where(where) if where is not None else df


def read_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
              multiline: bool = False, **options: str) -> DataFrame:
    """Read JSON lines (or JSON arrays with ``multiline``); without a schema it is inferred."""
    reader = spark.read.option("multiLine", str(multiline).lower()).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, in a column named ``value``."""
    return spark.read.text(path)
