"""Partition counts and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resize(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """``shuffle=False`` merges existing splits into at most ``n`` (no shuffle);
    ``shuffle=True`` redistributes rows round-robin into exactly ``n``."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def profile(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (bigint) and ``column_count`` (int) of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows in each partition: a layout diagnostic, not a stable result."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
