"""Scoring text with a language model that mixes bit predictors.

A text is its words in lower case, each followed by a space, and an end mark.
A prefix code turns each byte into a few yes-or-no choices. For each choice,
several predictors look up how it went in the corpus after the same context,
hashed: the last two or four bytes, or all since one or two words before. A
logistic mixer weighs their answers. Its weights depend on a gate, how sure the
two long contexts are, and follow the text as it is read: after every few bytes
they move towards what would have predicted those better. The choices' chances
multiply to that of the word.

A last stage refines the result: it averages a word's chance with its share in
the corpus in several proportions at once. Each text counts the proportions by
how well they predict it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import bucket_count, pack, packed_schema, small_batches, unpack
from larkspur.llm.text_arrays import FOLDED, SpanHash, slices, text_bytes, words
from larkspur.session import scratch_path

#: What each predictor sees: so many bytes, or, if negative, all since the start of so many words before; and the hashed contexts that it counts.
ORDERS, CONTEXTS = (2, 4, -1, -2), 1 << 22
#: Bytes after which the mixer's weights move, and how far.
STEP, RATE = 16, 0.02
#: Steps that a logit is kept in, in one byte, so that all tables fit into a core's cache.
STEPS = 12
#: A long context is sure from this logit on; each answer of the two has weights of its own.
SURE, GATES = 1.5, 4
#: Proportions in which a word's mixed chance is averaged with its share in the corpus.
PARTS = (0.02, 0.1, 0.3, 0.6, 0.9, 0.98)
#: Words whose counts every task holds; counts of all others are joined. Scores don't depend on it.
HELD_WORDS = 1 << 18

#: Answers of either kind that every context is taken to have had.
PRIOR = 0.3
#: The least chance that a word can have.
LEAST = 1e-300

#: Text bytes handled at once, and slots whose counts are packed at once.
SLICE, PACKED = 1 << 19, 1 << 19
END, SPACE = 10, 32
#: Bytes from the most to the least common in ordinary text; all others follow in order.
COMMON = b" etaoinshrdlucmwfgypbvk,.\n\xc3jxqz'-\"0123456789"


def _prefix_code() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte where its choices start and how many it has; for each choice its tree node, hashed to a slot, and the answer."""
    order = [*COMMON, *(b for b in range(256) if b not in COMMON)]
    heap = [(1 / (rank + 2) ** 1.5, byte, byte) for rank, byte in enumerate(order)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, int]] = {}
    node = 256
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    starts, sizes, nodes, answers = [], [], [], []
    for byte in range(256):
        path, at = [], byte
        while at in above:
            at, answer = above[at]
            path.append((at - 256, answer))
        starts.append(len(nodes))
        sizes.append(len(path))
        nodes += [n for n, _ in reversed(path)]
        answers += [a for _, a in reversed(path)]
    slots = np.random.default_rng(7).integers(0, CONTEXTS, 256)
    return np.array(starts), np.array(sizes), slots[nodes].astype(np.uint32), np.array(answers, np.uint32)


_START, _SIZE, _NODE, _ANSWER = _prefix_code()
_SIGN = 2 * _ANSWER.astype(np.float32) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def plain_bytes(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in lower case with a space after each and an end mark after each text; where texts start."""
    sizes = end - begin + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(begin - first[:-1], sizes) + np.arange(first[-1])
    joined = _LOWER[data[np.minimum(at, max(0, len(data) - 1))]] if len(data) else np.empty(0, np.uint8)
    joined[first[1:] - 1] = SPACE
    texts = first[before]
    return np.insert(joined, texts[1:], END), texts + np.arange(len(texts))


def contexts(joined: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each predictor the slot of the context it sees before each byte; end marks stand in before a text."""
    found, seen = {}, np.zeros(len(joined), np.uint32)
    heads = starts[:-1]
    for back in range(1, max(ORDERS) + 1):
        byte = np.full(len(joined), END, np.uint32)
        byte[back:] = joined[:-back]
        for i in range(back):  # the first bytes of a text have fewer before them
            byte[np.minimum(heads + i, starts[1:] - 1)] = END
        seen = (seen + byte + np.uint32(1)) * np.uint32(0x85EBCA6B)
        seen ^= seen >> np.uint32(15)
        if back in ORDERS:
            found[back] = ((seen * np.uint32(0xC2B2AE35)) >> np.uint32(33 - CONTEXTS.bit_length()))
    spans, at = SpanHash(joined), np.arange(len(joined))
    opens = np.concatenate([[True], joined[:-1] <= SPACE])[: len(joined)]
    word, place = np.cumsum(opens) - 1, np.flatnonzero(opens)
    text = np.repeat(heads, np.diff(starts))
    for order in ORDERS:
        if order < 0:
            since = np.maximum(place[np.maximum(word + order, 0)], text)
            found[order] = (spans(since, at) >> np.uint64(65 - CONTEXTS.bit_length())).astype(np.uint32)
    return [found[order] for order in ORDERS]


def choices(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many choices each byte has, and the place of every choice in the code."""
    sizes = _SIZE[joined]
    place = np.repeat(_START[joined] - np.cumsum(sizes) + sizes, sizes)
    place += np.arange(len(place))
    return sizes, place


def slots(context: np.ndarray, sizes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Where a predictor keeps each choice's record."""
    slot = np.repeat(context, sizes)
    slot ^= nodes
    return slot


def mix_chances(joined: np.ndarray, starts: np.ndarray, predictors: np.ndarray) -> np.ndarray:
    """The natural logarithm of each byte's chance. ``predictors``: a logit for each order and slot, in steps of 1/``STEPS``."""
    if not len(joined):
        return np.empty(0)
    texts = np.diff(starts)
    at = np.arange(len(joined))
    seen = contexts(joined, starts)
    # How sure the long contexts are of a byte's first choice, which is the same for all bytes.
    sure = [np.abs(table[context ^ _NODE[0]]) > SURE * STEPS for table, context in zip(predictors[-2:], seen[-2:], strict=True)]
    lanes = len(texts) * GATES
    lane = np.repeat(np.arange(len(texts)), texts) * GATES + sure[0] + 2 * sure[1]
    # All texts are read side by side, a step of each at a time, and in it one gate after the other.
    inside = at - np.repeat(starts[:-1], texts)
    bits = len(joined).bit_length()
    key = np.sort((inside // STEP * lanes + lane) << bits | at)
    order = key & ((1 << bits) - 1)
    key >>= bits
    sizes, place = choices(joined[order])
    first = np.cumsum(sizes) - sizes
    nodes, sign = _NODE[place], _SIGN[place]
    logits = np.empty((len(place), len(predictors)), np.float32)
    for column, table, context in zip(logits.T, predictors, seen, strict=True):
        column[:] = table.take(slots(context[order], sizes, nodes), mode="wrap")
    logits /= STEPS
    groups = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    group_first, group_lane = first[groups], key[groups] % lanes
    group_size = np.diff(np.append(group_first, len(place)))
    turns = np.flatnonzero(np.concatenate([[True], np.diff(key[groups] // lanes) > 0, [True]]))
    weights = np.tile(np.array(START_WEIGHTS, np.float32), (lanes, 1))
    odds = np.empty(len(place), np.float32)
    for a, b in zip(turns, turns[1:], strict=False):
        begin, end, own = group_first[a], group_first[b - 1] + group_size[b - 1], group_lane[a:b]
        x, answer, against = logits[begin:end], sign[begin:end], odds[begin:end]
        np.einsum("ij,ij->i", np.repeat(weights[own], group_size[a:b], axis=0), x, out=against)
        against *= -answer
        np.exp(against, out=against)
        against += 1
        # The slope of the logarithm of the chance, summed over the step.
        wrong = (np.float32(RATE) - np.float32(RATE) / against) * answer
        weights[own] += np.add.reduceat(x * wrong[:, None], group_first[a:b] - begin, axis=0)
    chances = np.empty(len(joined))
    chances[order] = -np.add.reduceat(np.log(odds, out=odds), first)
    return chances


#: Weights that a text begins with, by order.
START_WEIGHTS = (0.15, 0.15, 0.35, 0.35)


def fit_predictors(docs: DataFrame) -> np.ndarray:
    """A logit for each order and context slot, in steps of 1/``STEPS``, from the choices of every text; contexts never seen get 0."""
    buckets = bucket_count(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(ORDERS), 2 * CONTEXTS), np.uint32)
        for part in slices(batches, "text", SLICE):
            data, starts = text_bytes(part.column("text"))
            joined, starts = plain_bytes(data, starts, *words(data, starts))
            sizes, place = choices(joined)
            # Each record is a pair of counts, one for either answer.
            nodes = _NODE[place] << np.uint32(1) | _ANSWER[place]
            for total, context in zip(totals, contexts(joined, starts), strict=True):
                np.add.at(total, slots(context << np.uint32(1), sizes, nodes).astype(np.intp), np.uint32(1))
        no, yes = totals.reshape(-1, 2).T
        for at in range(0, len(no), PACKED):  # a part at a time, which needs little memory beside the counts
            slot = np.flatnonzero(no[at : at + PACKED] | yes[at : at + PACKED]) + at
            yield from pack(slot * buckets // len(no), {"slot": slot.astype(np.uint32), "no": no[slot], "yes": yes[slot]})

    def add(table: pa.Table) -> pa.Table:
        slot, no, yes = (unpack(table, n, np.uint32) for n in ("slot", "no", "yes"))
        found, which = np.unique(slot, return_inverse=True)
        logit = np.log((np.bincount(which, yes) + PRIOR) / (np.bincount(which, no) + PRIOR))
        logit = (logit * STEPS).round().clip(-127, 127).astype(np.int8)
        return pa.table({"slot": pa.array([found.tobytes()], pa.binary()), "logit": pa.array([logit.tobytes()], pa.binary())})

    model = np.zeros(len(ORDERS) * CONTEXTS, np.int8)
    for row in docs.select("text").mapInArrow(count, packed_schema(["slot", "no", "yes"])).groupBy("bucket").applyInArrow(add, "slot binary, logit binary").toLocalIterator():
        model[np.frombuffer(row["slot"], np.uint32)] = np.frombuffer(row["logit"], np.int8)
    return model.reshape(len(ORDERS), CONTEXTS)


def _word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return SpanHash(data, FOLDED)(begin, end).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``, over every text; the end of a text is word 0."""
    buckets = bucket_count(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in slices(batches, "text", 8 * SLICE):
            data, starts = text_bytes(part.column("text"))
            found, more = np.unique(_word_hashes(data, *words(data, starts)[:2]), return_counts=True)
            held, which = np.unique(np.concatenate([held, found, [0]]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n, more, [part.num_rows]])).astype(np.int64)
            if len(held) > 1 << 21:
                yield from pack(held % buckets, {"word": held, "n": n})
                held, n = held[:0], n[:0]
        yield from pack(held % buckets, {"word": held, "n": n})

    def add(table: pa.Table) -> pa.Table:
        word, which = np.unique(unpack(table, "word", np.int64), return_inverse=True)
        return pa.table({"word": word, "n": np.bincount(which, unpack(table, "n", np.int64)).astype(np.int64)})

    return docs.select("text").mapInArrow(count, packed_schema(["word", "n"])).groupBy("bucket").applyInArrow(add, "word long, n long")


def score_texts(docs: DataFrame, learned: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each text is, from what the texts of ``learned`` show.

    Returns ``doc``, ``n_tokens`` (words and the end), ``n_known`` (those that
    ``learned`` has), ``train_tokens``, ``base_score`` (single words, one added
    to each count) and ``score`` (the mixing model), both as log10. A null or
    empty text is an end alone. With nothing learned every choice is even.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = learned.select(F.col(text_column).alias("text"))
    place = scratch_path(spark, "word-counts")
    count_words(texts).write.parquet(place)
    counts = spark.read.parquet(place)
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    predictors = spark.sparkContext.broadcast(fit_predictors(texts))

    # The most frequent word of each slot is held by every task; the others are looked up by a join.
    held = counts.groupBy(F.pmod("word", F.lit(HELD_WORDS)).alias("slot")).agg(F.max(F.struct("n", "word")).alias("top")).select("slot", "top.word", "top.n").toPandas()
    table = np.zeros((2, HELD_WORDS), np.int64)
    table[0] = -1
    table[:, held["slot"]] = held["word"], held["n"]
    known = spark.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_of, n_of = known.value
        for part in slices(batches, "text", SLICE):
            data, starts = text_bytes(part.column("text"))
            begin, end, before = words(data, starts)
            word = np.insert(_word_hashes(data, begin, end), before[1:], 0)
            before = before + np.arange(len(before))
            slot = word % HELD_WORDS
            here = word_of[slot] == word
            text = np.repeat(np.arange(len(before) - 1), np.diff(before))
            logs = np.bincount(text[here], np.log10(n_of[slot[here]] + 1.0), len(before) - 1)
            n_here = np.bincount(text[here], minlength=len(before) - 1)
            left = np.concatenate([[0], np.cumsum(~here)])[before].astype(np.int32)
            joined, marks = plain_bytes(data, starts, begin, end, before - np.arange(len(before)))
            token = np.flatnonzero(np.concatenate([[True], joined[:-1] <= SPACE]))
            spelled = np.exp(np.add.reduceat(mix_chances(joined, marks, predictors.value), token))
            share = n_of[slot[here]] / max(total, 1)
            scores = np.stack([np.bincount(text[here], np.log10(np.maximum(p * spelled[here] + (1 - p) * share, LEAST)), len(before) - 1) for p in PARTS], axis=1)
            steps = pa.array(np.arange(len(before), dtype=np.int32) * len(PARTS))
            others = pa.StructArray.from_arrays([pa.array(word[~here]), pa.array(spelled[~here])], names=["word", "spelled"])
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(np.diff(before)), pa.array(n_here), pa.array(logs.astype(float)), pa.ListArray.from_arrays(steps, pa.array(scores.ravel().astype(float))),
                                              pa.ListArray.from_arrays(pa.array(left), others)], names=["doc", "n_tokens", "n_held", "logs", "scores", "others"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    place = scratch_path(spark, "scores")
    rows.mapInArrow(score, "doc long, n_tokens long, n_held long, logs double, scores array<double>, others array<struct<word: long, spelled: double>>").write.parquet(place)
    scored = spark.read.parquet(place)
    chances = [F.col("spelled") * p + F.coalesce("n", F.lit(0)) * ((1 - p) / max(total, 1)) for p in PARTS]
    others = scored.select("doc", F.inline("others")).join(counts, "word", "left").groupBy("doc").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.array(*[F.sum(F.log10(F.greatest(c, F.lit(LEAST)))) for c in chances]).alias("more_scores"))
    all_known = F.col("n_held") + F.coalesce("more", F.lit(0))
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    whole = F.zip_with("scores", F.coalesce("more_scores", F.array(*[F.lit(0.0)] * len(PARTS))), lambda a, b: a + b)
    # The average of the chances that the proportions give the text, which the best ones decide.
    best = F.array_max("whole")
    averaged = best + F.log10(F.aggregate("whole", F.lit(0.0), lambda sum, x: sum + F.pow(F.lit(10.0), x - best)) / len(PARTS))
    return scored.drop("others").join(others, "doc", "left").withColumn("whole", whole).select(
        "doc", "n_tokens", all_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        averaged.alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 chance of each of ``documents``, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).select(
        F.col("doc").alias("doc_id"), (F.crc32(F.col("doc").cast("string")) % 7 == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
