"""Exact nearest vectors by inner product, through vector-approximation files.

A block of vectors is first scanned as coarse cells, which bound every score
from above. Exact vectors are then read in the order of those bounds until the
k-th best exact score is at least the next bound, so the result is certain
without scoring every vector exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task. Every vector travels once for each lot of queries.
BLOCK, QUERIES = 16_384, 65_536
#: Queries whose bounds are held at once; cells along each dimension.
BATCH, CELLS = 128, 16

_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, by id."""
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], values[order]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of ``vectors`` (sorted by id) for each query, itself left out; ties go to the smaller id."""
    low = vectors.min(axis=0)
    step = (vectors.max(axis=0) - low) // CELLS + 1
    cells = ((vectors - low) // step).astype(np.uint8)
    floor = low + cells * step
    found = []
    for at in range(0, len(query_ids), BATCH):
        part = queries[at : at + BATCH].astype(np.float64)
        # Of each cell the corner that suits the query's sign gives the most that the vector can score.
        bounds = part @ floor.T.astype(np.float64) + np.maximum(part, 0) @ (step - 1).astype(np.float64)[:, None]
        for query_id, query, bound in zip(query_ids[at : at + BATCH], queries[at : at + BATCH], bounds, strict=True):
            bound[ids == query_id] = -np.inf
            n = min(len(ids), 4 * k)
            while True:
                near = np.argpartition(-bound, n - 1)[:n]
                near = np.sort(near[np.isfinite(bound[near])])
                scores = vectors[near] @ query
                best = np.lexsort((near, -scores))[:k]
                if n == len(ids) or (len(best) == k and scores[best[-1]] > bound[near].min()):
                    break
                n = min(len(ids), max(4 * n, int((bound >= scores[best[-1]]).sum()) + 1) if len(best) == k else 4 * n)
            found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``id`` (unique long) and ``vector`` (array of longs, no
    nulls). Vectors meet only those of their own length. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; a query with fewer partners gets
    them all, without any it gets no row. Scores are 64-bit integers; bounds
    are exact while they stay under 2**53.
    """
    blocks, lots = vectors.count() // BLOCK + 1, queries.count() // QUERIES + 1

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return _RESULT.empty_table()
        found = search_block(*_matrix(queries), *_matrix(vectors), k)
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in found], schema=_RESULT)

    keys = ["width", "lot", "block"]
    parts = spread(queries, "lot", lots, "block", blocks).groupBy(*keys).cogroup(spread(vectors, "block", blocks, "lot", lots).groupBy(*keys))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return parts.applyInArrow(search, "query_id long, vec_id long, score long").select(
        "query_id", F.row_number().over(ranked).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def whole_steps(vector: Column, steps: int) -> Column:
    """Components in steps of 1/``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most similar others for every 20th of ``embeddings``, in steps of 1/64."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = rows.select(F.col("vec_id").alias("id"), whole_steps(F.col("embedding"), 64).alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0), 20)
