"""Numbering rows at scale without a single global task.

``Window.orderBy`` with no partition moves every row into one task. Instead
rows are range-partitioned and sorted by Spark, and a row's number is the
count of rows in earlier partitions plus its position inside its own. Only
those counts, one for each partition, are added up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import scratch_root, unique_name

_PARTITION_SHIFT = 2**33  # monotonically_increasing_id() = partition << 33 | row


def _position_in_partition() -> Column:
    return F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(_PARTITION_SHIFT)


def number_rows(df: DataFrame, order_by: Sequence[str | Column], out: str = "row_number",
                start: int = 1) -> DataFrame:
    """Add ``out`` = position in the total order ``order_by``, counting from ``start``.

    The sorted rows are checkpointed to the shared checkpoint folder so that
    the counting pass and the numbering pass see identical partitions.
    """
    scratch_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    part, before = unique_name("part"), unique_name("before")
    placed = ordered.select("*", F.spark_partition_id().alias(part), (_position_in_partition() + F.lit(start)).alias(out))
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    return placed.join(offsets, part).select(*(F.col(f"`{c}`") for c in df.columns if c != out), (F.col(out) + F.col(before)).alias(out))


def assign_identity(df: DataFrame, col: str) -> DataFrame:
    """Give rows whose ``col`` is NULL new ids; rows with an id keep it.

    New ids are distinct and above the current maximum, but leave gaps. They
    hold however the input is split over tasks.
    """
    current = df.agg(F.max(col)).first()[0] or 0
    missing = df.where(F.col(col).isNull())
    new_id = F.lit(current + 1).cast("bigint") + F.monotonically_increasing_id()
    return df.where(F.col(col).isNotNull()).unionByName(missing.withColumn(col, new_id.cast(df.schema[col].dataType)))
