"""Placing rows in shards by descending a tree of regions, racks and shards.

At each level the children draw: a child's time is ``-ln(u) / weight``, with
``u`` a hash of the key and the child's name, and the earliest takes the row.
The chance is in proportion to the weight, and a child whose weight changes
only wins rows from its siblings or loses rows to them; all other subtrees
keep theirs. A new shard opens a region of its own, so rows move to it alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Five regions of four racks of two equal shards: 40 shards.
LAYOUT = [[[1.0] * 2 for _ in range(4)] for _ in range(5)]
#: Rows that one task numbers at most, on average.
ROWS_NUMBERED = 50_000


def grown(regions: Sequence) -> list:
    """The layout with one more shard, in a region of its own."""
    return [*regions, [[1.0]]]


def _children(node: Sequence | float, name: str = "") -> dict[str, list[tuple[str, float]]]:
    """Name and weight of the children of every inner node; a node weighs what its shards do."""
    def weight(x: Sequence | float) -> float:
        return float(x) if isinstance(x, int | float) else sum(map(weight, x))

    if isinstance(node, int | float):
        return {}
    found = {name: [(f"{name}/{i}", weight(x)) for i, x in enumerate(node)]}
    for i, x in enumerate(node):
        found |= _children(x, f"{name}/{i}")
    return found


def shard_of(rows: DataFrame, key: str, regions: Sequence, into: str) -> DataFrame:
    """Add the number of each row's shard; shards count from 0 in the layout's order. Null keys share a shard."""
    tree = _children(regions)
    leaves = [c for level in tree.values() for c, _ in level if c not in tree]
    leaves.sort(key=lambda name: [int(i) for i in name.split("/")[1:]])
    children = F.create_map(*[x for name, level in tree.items() for x in (
        F.lit(name), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in level if w > 0]))])

    def draw(node: Column) -> Column:
        def time(child: Column) -> Column:
            unit = (F.shiftrightunsigned(F.xxhash64(F.col(key), child["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
            return F.struct((-F.ln(unit) / child["weight"]).alias("time"), child["name"].alias("name"))

        return F.array_min(F.transform(children[node], time))["name"]

    return (rows.withColumn("_region", draw(F.lit(""))).withColumn("_rack", draw(F.col("_region"))).withColumn("_shard", draw(F.col("_rack")))
            .withColumn(into, (F.array_position(F.array(*map(F.lit, leaves)), F.col("_shard")) - 1).cast("int")).drop("_region", "_rack", "_shard"))


def number_rows(rows: DataFrame, shard: str, key: str, into: str) -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    A shard is numbered in slices, each after the rows that the slices before
    it hold, so no task sorts a whole shard.
    """
    shards = max(1, rows.select(shard).distinct().count())
    slices = rows.count() // (shards * ROWS_NUMBERED) + 1
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(key, F.lit("slice")), F.lit(slices)))
    sizes = rows.groupBy(shard, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_of"), F.col("_slice").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(shard, "_slice").orderBy(key)))
    return (numbered.join(starts, (F.col(shard) == F.col("_of")) & (F.col("_slice") == F.col("_at")))
            .withColumn(into, F.col("_before") + F.col("_rank") - 1).drop("_slice", "_of", "_at", "_before", "_rank", "_n"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard out of 40 for each of ``documents``, its place there, and its shard once there are 41."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_of(docs, "doc_id", LAYOUT, "shard")
    numbered = number_rows(placed, "shard", "doc_id", "slot")
    return shard_of(numbered, "doc_id", grown(LAYOUT), "grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
