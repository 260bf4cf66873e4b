"""Packing tokenised documents into training sequences of a fixed length.

Each document's ids are cut at multiples of the length; what is left over at
its end shares a sequence with other ends. Documents fall into random groups,
as many as their volume needs, and each group is packed alone: pieces go by
decreasing length into the first sequence with room, which a tournament tree
over the free room finds in logarithmic time. Pieces that fill a sequence gain
nothing from company, so those of a long document go to all groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import small_batches
from larkspur.llm.text_arrays import slices, text_bytes
from larkspur.llm.tokens import WordTokens

#: Text bytes of the documents packed together on average: enough for well-filled sequences, few enough for one task's memory.
GROUP_BYTES = 4 << 20

_PIECE = "doc long, start long, length int, ids binary, doc_tokens long"
_COLUMNS = ["doc", "start", "length", "ids", "doc_tokens"]


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[node]: most free room of any bin below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


_models: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``docs`` (``doc``, ``text``) as pieces of at most ``capacity`` ids (little-endian, 4 bytes each)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _models:  # kept for the tasks that follow in this worker
            _models[tokenizer] = WordTokens(tokenizer)
        for part in slices(batches, "text"):
            ids, starts = _models[tokenizer].encode(*text_bytes(part.column("text")))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            total = np.diff(starts)
            pieces = -(-total // capacity)
            text = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, total[text] - start)
            raw, at = ids.tobytes(), (starts[text] + start) * 4
            yield pa.RecordBatch.from_arrays([
                part.column("doc").take(pa.array(text)), pa.array(start), pa.array(length.astype(np.int32)),
                pa.array([raw[a : a + 4 * n] for a, n in zip(at.tolist(), length.tolist(), strict=True)], pa.binary()), pa.array(total[text])], names=_COLUMNS)

    return docs.mapInArrow(cut, _PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents with their place in packed sequences.

    Returns ``doc``, ``start`` (ids of the document before the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``, so a null or empty text is one id; an empty
    table gives an empty result. The result is the same on every run.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    # An empty text still takes an id and a row.
    groups = (rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0) // GROUP_BYTES + 1
    whole = F.when(F.col("length") == capacity, F.col("start"))
    pieces = token_pieces(rows, tokenizer, capacity, end_id).withColumn("group", F.pmod(F.xxhash64("doc", whole), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        sequence = (table.column("group").to_numpy() << 32) + bins
        return table.select(_COLUMNS).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    return pieces.groupBy("group").applyInArrow(pack, f"{_PIECE}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens, a row for each piece."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        F.col("doc").alias("doc_id"), "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
