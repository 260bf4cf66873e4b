"""The languages of a text as a mixture, learned from labelled documents.

Each language is a distribution over hashed letter n-grams. Expectation-
maximisation finds the proportions in which languages would produce a text's
n-grams. Languages then leave the mixture one by one for as long as the
likelihood, less a penalty for each language, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.arrays import small_batches
from larkspur.llm.text_arrays import slices, text_bytes
from larkspur.session import unique_name

#: Bytes in an n-gram and hashed n-grams that a language has; the model holds this many numbers for each language.
N, GRAMS = 4, 1 << 16
#: Steps of expectation-maximisation at first and after a language has left.
STEPS, MORE_STEPS = 8, 4

#: Letters as they are, A to Z as a to z, everything else in ASCII as a space.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hashed n-gram and count, by text. At most 2**16 texts."""
    codes = _LETTERS[data]
    n = max(0, len(codes) - N + 1)
    gram = codes[:n].copy()
    for i in range(1, N):
        gram = gram << np.uint32(8) | codes[i : n + i]
    gram = gram * np.uint32(2654435761) >> np.uint32(16)
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint32), np.diff(starts))[:n]
    whole = text == np.repeat(np.arange(len(starts) - 1, dtype=np.uint32), np.diff(starts))[N - 1 :] if n else np.zeros(0, bool)
    keys = np.sort((text << np.uint32(16) | gram)[whole])
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    found = keys[edges]
    return found >> np.uint32(16), found & np.uint32(0xFFFF), np.diff(np.append(edges, len(keys)))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``count`` over every labelled text (``text``, ``lang``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            for at in range(0, part.num_rows, 1 << 16):
                piece = part.slice(at, 1 << 16)
                text, gram, n = _grams(*text_bytes(piece.column("text")))
                langs = piece.column("lang").dictionary_encode()
                own = langs.indices.to_numpy()[text]
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(gram[own == i], n[own == i], GRAMS)
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total[grams].astype(np.int64))], names=["lang", "gram", "count"])

    return labelled.select("text", "lang").mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and, for each n-gram, its chance in each of them."""
    small_batches(labelled.sparkSession)
    counts = gram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((GRAMS, len(langs)), 0.1)
    table[counts["gram"], np.searchsorted(langs, counts["lang"])] += counts["count"]
    return langs, (table / table.sum(axis=0, keepdims=True)).astype(np.float32)


def mixtures(data: np.ndarray, starts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The proportion of every language in each text; all 0 for a text without n-grams."""
    texts, langs = len(starts) - 1, chances.shape[1]
    text, gram, count = _grams(data, starts)
    have, first = np.unique(text, return_index=True)
    out = np.zeros((texts, langs), np.float32)
    if not len(have) or not langs:
        return out
    p, count, own = chances[gram], count.astype(np.float32), np.repeat(np.arange(len(have)), np.diff(np.append(first, len(text))))
    total = np.add.reduceat(count, first)

    def settle(share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            mixed = np.einsum("ij,ij->i", p, share[own])
            share = share * np.add.reduceat(p * (count / mixed)[:, None], first) / total[:, None]
        return share, np.add.reduceat(count * np.log(np.einsum("ij,ij->i", p, share[own])), first)

    share, fitness = settle(np.full((len(have), langs), 1 / langs, np.float32), STEPS)
    penalty = np.log(total)
    for _ in range(langs - 1):
        present = np.where(share > 0, share, np.inf)
        least, several = present.argmin(axis=1), (share > 0).sum(axis=1) > 1
        fewer = share.copy()
        fewer[np.flatnonzero(several), least[several]] = 0
        fewer, then = settle(fewer / fewer.sum(axis=1, keepdims=True), MORE_STEPS)
        better = several & (then + penalty >= fitness)
        if not better.any():
            break
        share[better], fitness[better] = fewer[better], then[better]
    out[have] = share
    return out


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` (the language with the largest part) and ``score`` (that part, 0 to 1).

    A null text, a text without a letter, or any text when nothing was learned
    is ``und`` with score 0; a text too short for an n-gram gets the first
    language with an even score. Columns of these names are replaced.
    """
    langs, chances = model
    docs = docs.drop("lang_pred", "score")
    letters = unique_name("letters")
    rows = docs.withColumn(letters, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            for at in range(0, part.num_rows, 1 << 16):
                piece = part.slice(at, 1 << 16)
                known = piece.column(letters).to_numpy(zero_copy_only=False) & (len(langs) > 0)
                shares = mixtures(*text_bytes(piece.column(text_column)), chances)
                shares[shares.sum(axis=1) == 0] = 1 / max(1, len(langs))
                best = shares.argmax(axis=1) if len(langs) else np.zeros(len(known), int)
                score = np.where(known, shares.max(axis=1, initial=0), 0).clip(0, 1).astype(float)
                names = pa.array([langs[i] if k else "und" for i, k in zip(best.tolist(), known.tolist(), strict=True)], pa.string())
                yield piece.drop_columns([letters]).append_column("lang_pred", names).append_column("score", pa.array(score))

    return rows.mapInArrow(name, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each of ``documents``, learned from four fifths of them and held out from the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit(docs.where("not held_out and lang is not null"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
