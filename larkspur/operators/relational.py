"""Relational helpers: predicates, counting, ordering, SQL over views."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def where_like(df: DataFrame, col: str, pattern: str, ignore_case: bool = False,
               negate: bool = False) -> DataFrame:
    """``[NOT] LIKE`` / ``ILIKE``; a NULL value never passes."""
    c = F.col(col)
    test = c.ilike(pattern) if ignore_case else c.like(pattern)
    return df.where(~test if negate else test)


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key; NULL forms its own group. Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Pieces between single spaces and their counts; case, punctuation and empty pieces kept.

    Works on batch and streaming input alike; counts combine map-side, so a
    very common word does not skew the shuffle.
    """
    pieces = F.split(F.col(col), " ", -1)
    return (df.where(F.col(col).isNotNull()).select(F.explode(pieces).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def distinct_of(df: DataFrame, expr: Column, name: str = "value") -> DataFrame:
    """Distinct values of an expression."""
    return df.select(expr.alias(name)).distinct()


def first_n(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """First ``n`` rows; after an ordering this is a top-k, computed per partition then merged."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None,
            as_view: str | None = None, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered under the given view names.

    ``args`` binds named parameters (``:name``) so values never get spliced
    into the text; ``as_view`` registers the result as a further view that
    later statements can query (Catalyst inlines views, so filters still
    reach the scans underneath).
    """
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    result = spark.sql(text, args=dict(args) if args else None)
    if as_view:
        result.createOrReplaceTempView(as_view)
    return result


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; a value that does not convert becomes NULL instead of failing."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep a table that feeds several outputs for the duration of a block."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
