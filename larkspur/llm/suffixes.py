"""Removing passages that repeat anywhere in a corpus, by sorting suffixes.

A byte goes if some string of ``width`` bytes covers it that also starts
earlier in the corpus (a smaller id, or the same document further left). The
result is exact at every size.

Sorting the suffix at every byte would move the corpus a hundred times over.
Suffixes are first sorted in *runs*: neighbouring start points whose strings
share the same leading token, the ``token``-byte gram with the smallest hash
in them. Equal strings always pick the same token, so they meet in one place:

1. Sampled splitters cut the order of leading tokens, and of the runs under a
   token that very many share, into ranges. Each task packs its runs by range,
   keeping only the earliest of equal ones, so a passage with very many copies
   arrives once a task.
2. Each range is sorted by multikey quicksort. A run equal to an earlier
   neighbour repeats as a whole. A run that only shares its token with
   different neighbours may still repeat in part.
3. Only those runs are cut into single suffixes and go through the same sort.

Equal runs never lie on two sides of a boundary. Different runs of one token
may, and since neither range sees the other's, runs with a boundary's token
always go on to step 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import pack, packed_schema, small_batches, unpack
from larkspur.llm.text_arrays import SpanHash, mix, slices, text_bytes
from larkspur.session import scratch_path

#: Sampled runs behind each range.
SAMPLED_RUNS = 16
#: Suffixes that a task gathers before it packs them by range.
GATHERED = 1 << 19
#: Text bytes in a bucket of documents on average; a call holds one whole bucket.
BUCKET_BYTES = 8 << 20

#: Low bits of a gram's rank that hold its place.
_PLACE = np.uint64((1 << 28) - 1)
#: What travels with a run of suffixes: leading token, hash of its text, document, first start, number of starts.
_RUN = {"token": np.uint64, "rest": np.uint64, "doc": np.int64, "start": np.int32, "count": np.int32}
#: Bytes of a document that repeat (settled), or starts that may.
_SPAN = {"doc": np.int64, "start": np.int32, "end": np.int32}


def multikey_sort(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by several keys, looking at a later key only where the earlier ones tie.

    Returns the order and, for each place in it, the number of leading keys
    that are equal to those of the row before.
    """
    order = np.argsort(keys[0], kind="stable")
    same = np.zeros(len(order), np.int8)
    for depth, key in enumerate(keys):
        if depth:
            tied = np.zeros(len(order), bool)
            tied[1:] = same[1:] == depth
            tied[:-1] |= tied[1:]
            rows = np.flatnonzero(tied)
            if not len(rows):
                break
            group = np.cumsum(same[rows] < depth)
            order[rows] = order[rows][np.lexsort((key[order[rows]], group))]
        values = key[order]
        same[1:] += (same[1:] == depth) & (values[1:] == values[:-1])
    return order, same


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def suffix_runs(data: np.ndarray, starts: np.ndarray, width: int, token: int) -> tuple[np.ndarray, ...]:
    """Runs of start points that share a leading token: token, hash of the run's text, text number, start, length.

    Of equal smallest grams the last one counts, so a run belongs to one place
    in the text and text that repeats itself falls into several runs.
    """
    if len(data) < width:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = SpanHash(data)
    strings, grams = hashes.windows(width), hashes.windows(token)
    lead = _smallest((grams & ~_PLACE) | (_PLACE - np.arange(len(grams), dtype=np.uint64)), width - token + 1)
    whole = np.zeros(len(strings) + 1, np.int8)
    long = np.diff(starts) >= width
    whole[starts[:-1][long]] = 1
    whole[starts[1:][long] - width + 1] -= 1
    inside = np.cumsum(whole[:-1], dtype=np.int8) > 0
    first = inside.copy()
    first[1:] &= (lead[1:] != lead[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    count = end - begin + 1
    text = np.searchsorted(starts, begin, side="right") - 1
    rest = mix(strings[begin] * np.uint64(3) + mix(strings[end] + count.astype(np.uint64)))
    return grams[_PLACE - (lead[begin] & _PLACE)], rest, text, begin - starts[text], count


def document_bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a document's spans; ``bucketed`` says the same in Spark's functions."""
    return (doc ^ (doc >> 7) ^ (doc >> 17)) % buckets


def _sorted(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Runs in suffix order, and how many keys each shares with the one before it; 2 or more: an equal one is earlier."""
    order, same = multikey_sort([runs["token"], runs["rest"], runs["doc"], runs["start"]])
    return {k: v[order] for k, v in runs.items()}, same


def _flagged(batches: Iterator[pa.RecordBatch], settled: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("settled", pa.array([settled] * batch.num_rows))


def _ranges(runs: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many splitters come at or before each run; both are rows of leading token and hash of the text."""
    both = np.concatenate([splitters, runs])
    order = np.lexsort((np.arange(len(both)) >= len(splitters), both[:, 1], both[:, 0]))
    before = np.empty(len(both), np.int64)
    before[order] = np.cumsum(order < len(splitters))
    return before[len(splitters) :]


def _deal(parts: Iterable[dict[str, np.ndarray]], splitters: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack runs by range. Of equal runs only the earliest competes; the task's others are settled and spread evenly."""
    def packed(held: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        runs = {k: np.concatenate([p[k] for p in held]).astype(t) for k, t in _RUN.items()}
        order, same = multikey_sort([runs["token"], runs["rest"], runs["doc"], runs["start"]])
        first, again = np.sort(order[same < 2]), np.sort(order[same >= 2])  # in text order, which compresses
        ranges = _ranges(np.column_stack([runs["token"][first], runs["rest"][first]]), splitters)
        yield from _flagged(pack(ranges, {k: v[first] for k, v in runs.items()}), False)
        again = {k: v[again] for k, v in runs.items()} | {"token": np.empty(0, np.uint64), "rest": np.empty(0, np.uint64)}
        yield from _flagged(pack(document_bucket(again["doc"], buckets), again), True)

    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part["doc"])
        if n >= GATHERED:
            yield from packed(held)
            held, n = [], 0
    if n:
        yield from packed(held)


def _compare(width: int, buckets: int, cut: np.ndarray | None) -> Callable[[pa.Table], pa.Table]:
    """Sort one range of suffixes and tell which repeat; with the tokens that boundaries cut, also which may in part."""
    def compare(table: pa.Table) -> pa.Table:
        settled, competing = table.filter(table.column("settled")), table.filter(pc.invert(table.column("settled")))
        runs, same = _sorted({k: unpack(competing, k, t) for k, t in _RUN.items()})
        again = same >= 2
        spans = [_spans(runs, again, width - 1, buckets, True), _spans({k: unpack(settled, k, _RUN[k]) for k in ("doc", "start", "count")}, slice(None), width - 1, buckets, True)]
        if cut is not None:
            # Different runs under one token: all the earliest ones of that token compete again, start by start.
            group = np.cumsum(same == 0)
            several = np.bincount(group[~again]) > 1
            spans.append(_spans(runs, (several[group] | np.isin(runs["token"], cut)) & ~again, 0, buckets, False))
        return pa.Table.from_batches([b for s in spans for b in s], schema=_SPAN_ARROW)

    return compare


_SPAN_ARROW = pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in _SPAN), ("settled", pa.bool_())])


def _spans(runs: dict[str, np.ndarray], chosen: np.ndarray | slice, more: int, buckets: int, settled: bool) -> Iterator[pa.RecordBatch]:
    doc, start = runs["doc"][chosen], runs["start"][chosen]
    return _flagged(pack(document_bucket(doc, buckets), {"doc": doc, "start": start, "end": start + runs["count"][chosen] + np.int32(more)}), settled)


def _by_text(docs: pa.Table, spans: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a bucket's documents with their bytes, their starts, and the spans that fall to them as joined positions."""
    doc, start, end = (unpack(spans, k, t) for k, t in _SPAN.items())
    order = np.argsort(doc, kind="stable")
    doc, start, end = doc[order], start[order], end[order]
    for part in slices(docs.to_batches(), "text"):
        data, starts = text_bytes(part.column("text"))
        ids = part.column("doc").to_numpy()
        low, high = np.searchsorted(doc, ids, side="left"), np.searchsorted(doc, ids, side="right")
        n = high - low
        rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shift = np.repeat(starts[:-1], n)
        yield part, data, starts, start[rows] + shift, end[rows] + shift


def _covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0


def repeated_spans(docs: DataFrame, buckets: int, width: int = 100, token: int = 40) -> DataFrame:
    """Where each document repeats text that starts earlier in the corpus.

    ``docs`` has ``doc`` (a unique long) and ``text`` (binary; null: empty).
    Returns packed rows: ``bucket`` (by document), and the arrays ``doc``,
    ``start`` and ``end`` of byte ranges, which may overlap.
    """
    spark = docs.sparkSession
    small_batches(spark)
    splitters = _splitters(docs, width, token, buckets)
    # A single suffix is placed by the hash of its whole string, not by the smallest of many: those spread evenly.
    even = np.column_stack([np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets), np.zeros(buckets - 1, np.uint64)])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for part in slices(batches, "text"):
                lead, rest, text, start, count = suffix_runs(*text_bytes(part.column("text")), width, token)
                yield {"token": lead, "rest": rest, "doc": part.column("doc").to_numpy()[text], "start": start, "count": count}

        yield from _deal(found(), splitters, buckets)

    def single(_: tuple, docs: pa.Table, spans: pa.Table) -> pa.Table:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for part, data, starts, begin, end in _by_text(docs, spans):
                if not len(begin):
                    continue
                at = np.flatnonzero(_covered(len(data), begin, end))
                text = np.searchsorted(starts, at, side="right") - 1
                hashes = SpanHash(data)
                rest = hashes(at, at + width // 2) * np.uint64(3) + hashes(at + width // 2, at + width)
                yield {"token": hashes(at, at + width), "rest": rest, "doc": part.column("doc").to_numpy()[text], "start": at - starts[text], "count": np.ones(len(at))}

        return pa.Table.from_batches(_deal(found(), even, buckets), schema=_RUN_ARROW)

    first = scratch_path(spark, "repeated-runs")
    docs.select("doc", "text").mapInArrow(runs, _RUN_SCHEMA).groupBy("bucket").applyInArrow(_compare(width, buckets, np.unique(splitters[:, 0])), _SPAN_SCHEMA).write.parquet(first)
    spans = spark.read.schema(_SPAN_SCHEMA).parquet(first)
    open_runs = spans.where("not settled").groupBy("bucket")
    alone = bucketed(docs, buckets).groupBy("bucket").cogroup(open_runs).applyInArrow(single, _RUN_SCHEMA)
    rest = alone.groupBy("bucket").applyInArrow(_compare(width, buckets, None), _SPAN_SCHEMA)
    return spans.where("settled").unionByName(rest).drop("settled")


_RUN_SCHEMA = packed_schema(_RUN) + ", settled boolean"
_SPAN_SCHEMA = packed_schema(_SPAN) + ", settled boolean"
_RUN_ARROW = pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in _RUN), ("settled", pa.bool_())])


def _splitters(docs: DataFrame, width: int, token: int, buckets: int) -> np.ndarray:
    """Runs that cut their order into ranges of about equal weight, as rows of leading token and hash of the text.

    The sample grows with the number of ranges; documents give more runs each
    where there are few.
    """
    rows, wanted = max(docs.count(), 1), SAMPLED_RUNS * buckets
    each = wanted // rows + 1

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lead, rest, text, _, _ = suffix_runs(*text_bytes(part.column("text")), width, token)
            _, first, n = np.unique(text, return_index=True, return_counts=True)
            steps = text * each + (np.arange(len(text)) - np.repeat(first, n)) * each // np.repeat(n, n)
            chosen = np.flatnonzero(np.diff(steps, prepend=-1))  # as many from each document, evenly apart
            yield pa.RecordBatch.from_arrays([pa.array(x[chosen].view(np.int64)) for x in (lead, rest)], names=["lead", "rest"])

    sample = docs.sample(min(1.0, wanted / each / rows), seed=1).select("text").mapInArrow(leads, "lead long, rest long")
    found = sample.toArrow()
    found = np.column_stack([found.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("lead", "rest")])
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return np.unique(found[np.arange(1, buckets) * len(found) // buckets], axis=0) if len(found) else np.empty((0, 2), np.uint64)


def bucketed(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents with the bucket that their spans are packed under."""
    doc = F.col("doc")
    mixed = doc.bitwiseXOR(F.shiftright(doc, 7)).bitwiseXOR(F.shiftright(doc, 17))
    return docs.withColumn("bucket", F.pmod(mixed, F.lit(buckets)).cast("int"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 100, token: int = 40) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    Returns ``doc`` (the id), ``kept`` (the remaining bytes, joined),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). A null
    text counts as empty; texts under ``width`` bytes lose nothing; an empty
    table gives an empty result. Rows without an id have no place in the order:
    they lose nothing, and others lose nothing for them. Other ids must be
    unique. A cut can fall inside a character, so ``kept`` is binary.
    """
    every = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    rows, text = every.where("doc is not null"), F.coalesce("text", F.lit(b""))
    whole = every.where("doc is null").select("doc", text.alias("kept"), F.octet_length(text).cast("long"), *[F.lit(0).cast("long")] * 2)
    # The volume of text sets the number of buckets, so the packed rows between them do not grow with the partitions.
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def cut(_: tuple, docs: pa.Table, spans: pa.Table) -> pa.Table:
        out = []
        for part, data, starts, begin, end in _by_text(docs, spans):
            gone = _covered(len(data), begin, end)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[starts[:-1][starts[:-1] < len(data)]] = gone[starts[:-1][starts[:-1] < len(data)]]
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens)]
            removed, runs = (s[starts[1:]] - s[starts[:-1]] for s in sums)
            left = data[~gone].tobytes()
            cuts = starts - sums[0][starts]
            kept = [left[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            out.append(pa.RecordBatch.from_arrays([part.column("doc"), pa.array(kept, pa.binary()), *map(pa.array, (np.diff(starts), removed, runs))], schema=_KEPT))
        return pa.Table.from_batches(out, schema=_KEPT)

    return bucketed(rows, buckets).groupBy("bucket").cogroup(repeated_spans(rows, buckets, width, token).groupBy("bucket")).applyInArrow(
        cut, "doc long, kept binary, n_bytes long, n_removed long, n_spans long").union(whole)


_KEPT = pa.schema([("doc", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each of ``documents`` once text of 100 bytes or more that occurs earlier is gone."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
