"""Connected components of a graph given as links, without gathering it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches (``node``, ``component``).

    ``links`` has ``a`` and ``b``. Each round hangs the larger neighbours of a
    node, then the smaller ones, on the smallest (large-star and small-star),
    until every node hangs on its component's smallest. Each round is written
    to the shared scratch folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        place = scratch_path(spark, "components")
        edges.write.parquet(place)
        edges = spark.read.parquet(place)
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``a`` > ``b``. Hang neighbours of each node on the smallest among it and them."""
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        if larger:
            around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        moved = around.join(least, "node")
        moved = moved.where("other > node") if larger else moved.select(F.explode(F.array("node", "other")).alias("other"), "least")
        return moved.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()

    edges, state = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while state[0]:
        edges, after = kept(star(star(edges, True), False))
        if after == state:
            break
        state = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
