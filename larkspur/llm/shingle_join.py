"""Documents linked by the Jaccard similarity of their word n-grams.

The global n-gram order (rarest first) is cut into fragments. Each fragment is
counted apart from the others: first how many documents hold each of its
n-grams, later how much two documents share in it. A pair's partial overlaps
add up to its intersection.

No step forms all pairs of a group of near copies:

- Two documents over the threshold share one of their rarest n-grams (their
  prefix). Within each such n-gram every document is compared with one *hub*,
  the member with the fewest n-grams of its own before it.
- What a hub links forms components. Only documents outside their hub's
  component are then compared with the rest, so no link between components is
  missed and links inside them are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import bucket_count, pack, small_batches, unpack
from larkspur.llm.components import components
from larkspur.llm.text_arrays import FOLDED, SpanHash, mix, slices, text_bytes, words
from larkspur.session import scratch_path

#: n-grams that a task gathers before it packs them by fragment.
GATHERED = 1 << 22
#: Documents in one packed lot; their places in it fit two bytes.
LOT = 1 << 16
#: Pieces of the n-gram order in which the overlap of a pair is counted.
FRAGMENTS = 8

_PACKED = {"gram": np.uint64, "place": np.uint16, "holders": np.uint32, "doc": np.int64, "size": np.int32}
_SCHEMA = "bucket int, lot long, " + ", ".join(f"{n} binary" for n in _PACKED)
_ARROW = pa.schema([("bucket", pa.int32()), ("lot", pa.int64()), *((n, pa.binary()) for n in _PACKED)])


def shingles(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams (a shorter text is one n-gram) and the text each belongs to."""
    begin, end, before = words(data, starts)
    word = SpanHash(data, FOLDED)(begin, end)
    count = np.diff(before)
    whole = np.maximum(count - n + 1, (count > 0).astype(count.dtype))
    text = np.repeat(np.arange(len(count)), whole)
    first = np.repeat(before[:-1] - np.cumsum(whole) + whole, whole) + np.arange(len(text))
    gram = np.zeros(len(text), np.uint64)
    for i in range(n):
        there = i < count[text]
        gram[there] = mix(gram[there] * np.uint64(3) + word[first[there] + i] + np.uint64(1))
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], text[new]


def _lots(batches: Iterator[pa.RecordBatch], n: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack n-grams by fragment, with the place of their document in its lot; the lot's ids and sizes travel along."""
    task, lots = TaskContext.get().partitionId(), 0
    grams, places, docs, sizes, held = [], [], [], [], 0

    def packed() -> Iterator[pa.RecordBatch]:
        lot = (task << 32) + lots
        gram, place = np.concatenate(grams), np.concatenate(places).astype(np.uint16)
        for batch in pack((gram % np.uint64(buckets)).astype(np.int32), {"gram": gram, "place": place}):
            yield _row(batch, lot)
        table = {"doc": np.concatenate(docs), "size": np.concatenate(sizes).astype(np.int32)}
        for batch in pack(np.full(len(table["doc"]), lot % buckets), table):
            yield _row(batch, lot)

    for part in slices(batches, "text"):
        for at in range(0, part.num_rows, LOT):
            piece = part.slice(at, LOT)
            if docs and (sum(map(len, docs)) + piece.num_rows > LOT or held > GATHERED):
                yield from packed()
                grams, places, docs, sizes, held, lots = [], [], [], [], 0, lots + 1
            gram, text = shingles(*text_bytes(piece.column("text")), n)
            grams.append(gram)
            places.append(text + sum(map(len, docs)))
            docs.append(piece.column("doc").to_numpy())
            sizes.append(np.bincount(text, minlength=piece.num_rows))
            held += len(gram)
    if docs:
        yield from packed()


def _row(batch: pa.RecordBatch, lot: int) -> pa.RecordBatch:
    have = {name: batch.column(name) for name in batch.schema.names} | {"lot": pa.array([lot] * batch.num_rows, pa.int64())}
    return pa.RecordBatch.from_arrays([have.get(f.name, pa.array([b""] * batch.num_rows, pa.binary())) for f in _ARROW], schema=_ARROW)


def _count_holders(table: pa.Table) -> pa.Table:
    """Of one fragment's n-grams, those that several documents hold, with how many do, back to their lots."""
    gram, place = unpack(table, "gram", np.uint64), unpack(table, "place", np.uint16)
    lots = table.column("lot").to_numpy()
    lot = np.repeat(np.arange(len(lots)), pc.binary_length(table.column("gram")).to_numpy() // 8)
    order = np.argsort(gram, kind="stable")
    value = gram[order]
    edges = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]])) if len(value) else np.zeros(1, int)
    holders = np.repeat(np.diff(edges), np.diff(edges))
    several = holders > 1
    chosen = order[several]
    rows = pack(lot[chosen], {"gram": gram[chosen], "place": place[chosen], "holders": holders[several].astype(np.uint32)})
    out = [_row(b.drop_columns(["bucket"]).append_column("bucket", pa.array([0] * b.num_rows, pa.int32())), 0).set_column(
        1, _ARROW.field("lot"), pa.array(lots[b.column("bucket").to_numpy()])) for b in rows]
    tables = table.filter(pc.greater(pc.binary_length(table.column("doc")), 0)).select(_ARROW.names).cast(_ARROW)
    return pa.concat_tables([pa.Table.from_batches(out, schema=_ARROW), tables])


_SETS = pa.schema([("doc", pa.int64()), ("size", pa.int32()), ("shared", pa.list_(pa.int64()))])


def _order_sets(table: pa.Table) -> pa.Table:
    """For each document of a lot: how many n-grams it has, and those that others hold too, rarest first."""
    doc, size = unpack(table, "doc", np.int64), unpack(table, "size", np.int32)
    gram, place, holders = (unpack(table, n, _PACKED[n]) for n in ("gram", "place", "holders"))
    order = np.lexsort((gram, holders, place))
    offsets = np.searchsorted(place[order], np.arange(len(doc) + 1)).astype(np.int32)
    shared = pa.ListArray.from_arrays(pa.array(offsets), pa.array(gram[order].view(np.int64)))
    return pa.Table.from_arrays([pa.array(doc), pa.array(size), shared], schema=_SETS)


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc``, ``size`` and ``shared``: its n-grams that other documents hold, in the global order."""
    buckets = bucket_count(docs.sparkSession)
    packed = docs.mapInArrow(lambda batches: _lots(batches, n, buckets), _SCHEMA)
    counted = packed.groupBy("bucket").applyInArrow(_count_holders, _SCHEMA)
    return counted.groupBy("lot").applyInArrow(_order_sets, "doc long, size int, shared array<long>")


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) over the threshold: overlaps counted in each fragment of the n-gram order, then summed."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)), lambda i: F.filter("shared", lambda g: F.pmod(g, F.lit(FRAGMENTS)) == i))
    pieces = sets.select("doc", "size", F.posexplode(parts).alias("fragment", "grams")).where(F.size("grams") > 0)
    left = pieces.select(F.col("doc").alias("a"), "fragment", F.col("grams").alias("a_grams"), F.col("size").alias("a_size"))
    right = pieces.select(F.col("doc").alias("b"), "fragment", F.col("grams").alias("b_grams"), F.col("size").alias("b_size"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("common"))
    total = partial.groupBy("a", "b", "a_size", "b_size").agg(F.sum("common").alias("common"))
    return total.where(F.col("common") * (100 + percent) >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b")


def _can_reach(percent: int, a_left: str, b_left: str, a_size: str, b_size: str):
    """Whether what two documents have from their first common n-gram on can still reach the threshold."""
    return F.least(a_left, b_left) * (100 + percent) >= percent * (F.col(a_size) + F.col(b_size))


def linked_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of ``percent`` similarity or more.

    Returns ``doc``, ``size`` (distinct n-grams) and ``component`` (the
    smallest id that links reach). Words are runs without white space, A to Z
    lower-cased. A text of fewer than ``n`` words is one n-gram; a null, empty
    or blank text has none and stays alone. Ids must be unique and not null;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))

    def kept(rows: DataFrame) -> DataFrame:
        place = scratch_path(spark, "shingle-join")
        rows.write.parquet(place)
        return spark.read.parquet(place)

    sets = kept(shingle_sets(rows, n))

    # An n-gram at place p of the order leaves size - p to share; beyond the prefix too few are left.
    entries = sets.select("doc", "size", F.size("shared").alias("n"), F.posexplode("shared").alias("at", "gram")).select(
        "gram", "doc", "size", (F.col("n") - F.col("at")).alias("left")).where(F.col("left") * 100 >= percent * F.col("size"))
    hubs = entries.groupBy("gram").agg(F.min(F.struct((-F.col("left") / F.col("size")).alias("own"), "doc", "size", "left")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = entries.join(hubs.select("gram", F.col("hub.doc").alias("hub"), F.col("hub.size").alias("hub_size"), F.col("hub.left").alias("hub_left")), "gram")
    pairs = near.where(F.col("doc") != F.col("hub")).where(_can_reach(percent, "left", "hub_left", "size", "hub_size"))
    links = kept(_overlapping(pairs.select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct(), sets, percent))
    groups = components(links)

    # Members outside their hub's component meet everything else under the n-gram.
    named = near.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    homes = groups.select(F.col("node").alias("hub"), F.col("component").alias("home"))
    named = named.join(homes, "hub", "left").withColumn("home", F.coalesce("home", "hub"))
    outside = named.where("component != home").select("gram", F.col("doc").alias("o"), F.col("size").alias("o_size"), F.col("left").alias("o_left"), F.col("component").alias("o_component"))
    rest = outside.join(named, "gram").where((F.col("component") != F.col("o_component")) & _can_reach(percent, "left", "o_left", "size", "o_size"))
    more = kept(_overlapping(rest.select(F.least("doc", "o").alias("a"), F.greatest("doc", "o").alias("b")).distinct(), sets, percent))
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    return sets.select("doc", "size").join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of ``documents`` whose 4-word shingles overlap by 85 percent or more."""
    groups = linked_groups(spark.read.parquet(f"{tables}/documents.parquet"), n=4, percent=85)
    return groups.select(F.col("doc").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))
