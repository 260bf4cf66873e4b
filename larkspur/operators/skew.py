"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution broadcasts small sides and splits skewed partitions. Where
keys are known to be hot beforehand, a dimension can instead be joined on (key, salt): keys holding a large share of the fact
side get their fact rows spread over ``buckets`` salts and their few
dimension rows replicated once per salt; every other key keeps salt 0, so
only hot keys pay for replication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SALT = "_salt"


def hot_keys(fact: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that may hold at least ``share`` of the rows of ``fact``.

    One pass over the key column with Spark's frequent-items sketch: every
    key above the share is returned, at most ``1 / share`` keys come back
    whatever the table's size, and an occasional false positive is merely
    salted without need.
    """
    items = fact.select(key).stat.freqItems([key], support=share).first()[0]
    return [k for k in items if k is not None]


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                hot: Sequence | None = None, buckets: int = 32) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key``, spreading the hot keys over ``buckets`` tasks."""
    hot = list(hot_keys(fact, key) if hot is None else hot)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    # A row's salt comes from a hash of its columns (maps cannot be hashed).
    hashable = [f.name for f in fact.schema.fields if not isinstance(f.dataType, T.MapType)]
    spread = F.pmod(F.xxhash64(*hashable), F.lit(buckets))
    salted_fact = fact.withColumn(_SALT, F.when(is_hot, spread).otherwise(F.lit(0)).cast("int"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(_SALT, F.explode(salts))
    return salted_fact.join(salted_dim, [key, _SALT], how).drop(_SALT)
