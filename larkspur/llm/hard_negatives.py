"""Hard negatives: vectors of another label that score almost as high as an anchor's best of its own.

Each vector is cut into segments, and each segment keeps its mean and
deviation. Two segments of ``m`` entries have an inner product within
``m * (mean * mean' +- deviation * deviation')``, so a pair's score is bounded
without reading its entries. Bounds start from whole vectors and are refined
by halving the segments; only pairs that no bound rules out are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.vectors import whole_steps
from larkspur.llm.whitening import finite

#: Vectors and anchors that meet in one task. Every vector travels once for each lot of anchors.
BLOCK, LOT = 16_384, 32_768
#: Entries of the shortest segments, at least.
SHORTEST = 4


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each cut, from one segment to the shortest: all means, then all deviations, times the root of the length."""
    width, parts, levels = vectors.shape[1], 1, []
    while True:
        starts = np.arange(parts) * width // parts
        sizes = np.diff([*starts, width])
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        off = vectors - np.repeat(means, sizes, axis=1)
        levels.append(np.hstack([means * np.sqrt(sizes), np.sqrt(np.add.reduceat(off * off, starts, axis=1))]))
        parts *= 2
        if width // parts < SHORTEST:
            return levels


class Block:
    """Vectors of one task with their summaries."""

    def __init__(self, table: pa.Table):
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(float)
        self.levels = summaries(self.vectors)
        self.order = order

    def scores(self, anchor: Block, i: int, rows: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that score from ``low`` to ``high`` with an anchor, best first (ties: smaller id), and their scores."""
        for own, other in zip(self.levels, anchor.levels, strict=True):
            half = own.shape[1] // 2
            middle, reach = own[rows, :half] @ other[i, :half], own[rows, half:] @ other[i, half:]
            # Scores are whole numbers, so half a step is more than any rounding.
            rows = rows[(middle + reach > low - 0.5) & (middle - reach < high + 0.5)]
        found = self.vectors[rows] @ anchor.vectors[i]
        kept = (found >= low) & (found <= high)
        rows, found = rows[kept], found[kept]
        best = np.lexsort((rows, -found))
        return rows[best], found[best].astype(np.int64)

    def best(self, anchor: Block, i: int, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` of ``rows`` with the highest scores."""
        low = -np.inf
        if len(rows) > k:  # k exact scores of promising rows give a first limit
            promising = rows[np.argpartition(-(self.levels[-1][rows] @ anchor.levels[-1][i]), k - 1)[:k]]
            low = (self.vectors[promising] @ anchor.vectors[i]).min()
        rows, found = self.scores(anchor, i, rows, low, np.inf)
        return rows[:k], found[:k]


def _meet(anchors: DataFrame, vectors: DataFrame, lots: int, blocks: int, search, returns: str) -> DataFrame:
    """Run ``search`` on every lot of anchors with every block of vectors of the same length."""
    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # Both sides need keys of one type, or equal ones would land in different tasks.
        return rows.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys, schema = ["width", "lot", "block"], pa.schema([(column.split()[0], pa.int64()) for column in returns.split(", ")])

    def task(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = search(anchors, vectors) if anchors.num_rows and vectors.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * len(schema)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return (spread(anchors, "lot", lots, "block", blocks).groupBy(*keys)
            .cogroup(spread(vectors, "block", blocks, "lot", lots).groupBy(*keys)).applyInArrow(task, returns))


def _first(rows: DataFrame, keys: list[str], score: str, k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), "id"))).where(F.col("rank") <= k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    Both tables have ``id`` and ``label`` (whole numbers) and ``vector``
    (array of longs); other columns are left behind, and rows with a null in
    these three, or without entries, take no part. An anchor's positives are
    the ``positives`` vectors of its own label with the highest inner product;
    for each, its negatives are the ``negatives`` best of another label that
    score from ``lowest`` to ``highest`` percent of the positive. Ties go to
    the smaller id; vectors are compared with those of their own length, and
    never with one of their own id. If an anchor's id occurs again, its
    smallest row asks; repeated rows among ``vectors`` all count.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``; an anchor without positives, or a
    positive without negatives, gives no row. Scores must stay under 2**53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").dropna().where(
            (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))

    vectors = usable(vectors)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector")
    # Small tables are still dealt to all cores.
    blocks = max(vectors.count() // BLOCK + 1, vectors.sparkSession.sparkContext.defaultParallelism)
    lots = anchors.count() // LOT + 1

    def find_positives(asking: pa.Table, others: pa.Table) -> list[tuple[np.ndarray, ...]]:
        anchor, block, found = Block(asking), Block(others), []
        for i, (name, label) in enumerate(zip(anchor.ids, anchor.labels, strict=True)):
            rows, scores = block.best(anchor, i, np.flatnonzero((block.labels == label) & (block.ids != name)), positives)
            found.append((np.full(len(rows), name), block.ids[rows], scores))
        return found

    def find_negatives(asking: pa.Table, others: pa.Table) -> list[tuple[np.ndarray, ...]]:
        anchor, block, found = Block(asking), Block(others), []
        wanted = asking.column("positives").to_pylist()
        for i, (name, label) in enumerate(zip(anchor.ids, anchor.labels, strict=True)):
            pairs = [(p["id"], p["score"]) for p in wanted[anchor.order[i]] if lowest * p["score"] <= highest * p["score"]]
            if not pairs:
                continue
            low, high = min(p for _, p in pairs) * lowest / 100, max(p for _, p in pairs) * highest / 100
            rows, scores = block.scores(anchor, i, np.flatnonzero((block.labels != label) & (block.ids != name)), low - 1, high + 1)
            for positive, score in pairs:
                start = np.searchsorted(-100 * scores, -highest * score)
                end = np.searchsorted(-100 * scores, -lowest * score, side="right")
                part = slice(start, min(end, start + negatives))
                n = len(scores[part])
                found.append((np.full(n, name), np.full(n, positive), np.full(n, score), block.ids[rows[part]], scores[part]))
        return found

    best = _first(_meet(anchors, vectors, lots, blocks, find_positives, "anchor long, id long, score long"), ["anchor"], "score", positives)
    asking = anchors.join(best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set(F.struct("id", "score")).alias("positives")), "id")
    found = _meet(asking, vectors, lots, blocks, find_negatives, "anchor long, positive long, positive_score long, id long, score long")
    return _first(found, ["anchor", "positive", "positive_score"], "score", negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 100th of ``embeddings`` (``vec_id``, ``label``, ``embedding``), in steps of 1/256."""
    vectors = embeddings.where(finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), "label", whole_steps(F.col("embedding"), 256).alias("vector"))
    return mine(vectors.where(F.col("id") % 100 == 0), vectors)
