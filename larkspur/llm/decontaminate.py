"""Finding benchmark questions in a corpus, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed slots, other
words stay. Windows of template words are joined by their hash. Where windows
of a document line up with those of a question, the slots must agree: what
stands for one value of the question has to be the same value all along.

A capital at the start of a sentence may belong to a name or to any word. Texts
are therefore compared twice, with such words as they are and as names.

Questions that are too short for a window, or have too few plain words in all
of them, are found where a document has all their words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import small_batches
from larkspur.llm.text_arrays import FOLDED, SpanHash, mix, slices, text_bytes, words

#: Template words in a window, and how many of them must be words rather than slots.
WINDOW, LITERAL = 8, 4
#: Share of a question's windows that a document must line up with.
SHARE = 0.5
#: Windows of the benchmark are marked in a map of this many places, whatever the benchmark's size.
PLACES = 1 << 22

UNITS = """percent km m cm mm mi mile miles ft feet foot inch inches yard yards kg g mg lb lbs pound pounds oz ounce ounces l ml litre litres liter liters
gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years mph kmh c f degrees dollar dollars
cent cents euro euros""".split()

_GAPS = np.ones(256, bool)
_GAPS[128:] = False
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[ord(c) for c in ".,"]] = True
#: First bytes of characters of Thai, Lao, Burmese, Khmer, Chinese and Japanese, and of their wide forms.
_UNSPACED = np.zeros(256, bool)
_UNSPACED[[0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:\n\"("]] = True
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _unit_hashes() -> np.ndarray:
    data, starts = text_bytes(pa.array(UNITS))
    return np.sort(SpanHash(data, FOLDED)(starts[:-1], starts[1:]))


def template_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word and how many each text has before it.

    A point or comma between digits is part of the number. In scripts that put
    no spaces between words, every character counts as a word.
    """
    digit = _DIGIT[data]
    inner = np.flatnonzero(digit[:-2] & _SEPARATOR[data[1:-1]] & digit[2:]) + 1
    inner = inner[~np.isin(inner, starts) & ~np.isin(inner + 1, starts)]
    joined = data.copy()
    joined[inner] = ord("0")
    begin, end, before = words(joined, starts, _GAPS)
    lead = np.flatnonzero(_UNSPACED[data])
    lead = lead[lead + 2 < len(data)]
    first, second = data[lead], data[lead + 1]
    wide = first == 0xEF
    lead = lead[(first >= 0xE3) & ~wide | wide & (second >= 0xBC) & (second <= 0xBE) | (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                | (first == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))]
    if not len(lead):
        return begin, end, before
    # Cut before and after each such character, then drop the punctuation among them.
    inside = np.zeros(len(data) + 1, bool)
    inside[lead] = inside[lead + 3] = True
    inside[begin] = inside[end] = False
    cuts = np.flatnonzero(inside)
    cuts = cuts[np.searchsorted(begin, cuts) > np.searchsorted(end, cuts)]
    begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
    first, second, third = (data[np.minimum(begin + i, len(data) - 1)] for i in range(3))
    stop = (first == 0xE3) & (second == 0x80) & (third <= 0xBF) | (first == 0xEF) & (second == 0xBC) & ((third <= 0x8F) | (third >= 0x9A) & (third <= 0xA0))
    begin, end = begin[~stop], end[~stop]
    return begin, end, np.searchsorted(begin, starts)


def templates(data: np.ndarray, starts: np.ndarray, openers: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the values behind them, and how many words come before each text.

    A word that starts with a digit is a number and a unit may follow it; a
    capital inside a sentence makes a name, with ``openers`` also one at its start.
    """
    begin, end, before = template_words(data, starts)
    value = SpanHash(data, FOLDED)(begin, end)
    template = value.copy()
    if not len(begin):
        return template, value, before
    number = _DIGIT[data[begin]]
    after = np.zeros(len(begin), bool)
    after[1:] = number[:-1]
    # The last stop before a word lies after the word before it at a sentence's start.
    stops = np.maximum.accumulate(np.where(_STOP[data], np.arange(len(data)), -1))
    opens = np.ones(len(begin), bool)
    opens[1:] = stops[begin[1:] - 1] >= end[:-1]
    opens[before[:-1][before[:-1] < len(begin)]] = True
    template[_CAPITAL[data[begin]] & (openers | ~opens)] = _NAME
    template[after & np.isin(value, _unit_hashes())] = _UNIT
    template[number] = _NUMBER
    return template, value, before


def template_windows(rows: DataFrame, marked: np.ndarray | None = None) -> DataFrame:
    """Windows of each text (``id``, ``text``): whether words that open a sentence count as names, hash, first word, and the values in its slots.

    With ``marked``, only windows whose place there is set.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = text_bytes(part.column("text"))
            for openers in (False, True):
                template, value, before = templates(data, starts, openers)
                n = max(0, len(template) - WINDOW + 1)
                window, literal = np.full(n, openers, np.uint64), np.zeros(n, np.int8)
                for i in range(WINDOW):
                    window = mix(window * np.uint64(3) + template[i : n + i])
                    literal += template[i : n + i] > _UNIT
                text = np.searchsorted(before, np.arange(n), side="right") - 1
                keep = (np.arange(n) + WINDOW <= before[text + 1]) & (literal >= LITERAL)
                if marked is not None:
                    keep &= marked[window % np.uint64(PLACES)]
                at = np.flatnonzero(keep)
                around = at[:, None] + np.arange(WINDOW)
                slot = template[around] <= _UNIT
                offsets = np.concatenate([[0], np.cumsum(slot.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(text[at])), pa.array(np.full(len(at), openers)), pa.array(window[at].view(np.int64)), pa.array((at - before[text[at]]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[around][slot].view(np.int64)))], names=["id", "openers", "window", "at", "slots"])

    return rows.mapInArrow(find, "id long, openers boolean, window long, at int, slots array<long>")


def whole_texts(rows: DataFrame) -> DataFrame:
    """Each text (``id``, ``text``) with a word: the hash of all its words in a row, and how many there are."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, value, before = templates(*text_bytes(part.column("text")))
            size = np.diff(before)
            some = np.flatnonzero(size)
            hashes = SpanHash(np.arange(len(value)), value)(before[some], before[some + 1])
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(some)), pa.array(hashes.view(np.int64)), pa.array(size[some])], names=["id", "whole", "size"])

    return rows.mapInArrow(find, "id long, whole long, size long")


def word_runs(rows: DataFrame, sizes: list[int], marked: np.ndarray) -> DataFrame:
    """Runs of so many words in each text (``id``, ``text``) whose place in ``marked`` is set: their hash and size."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, value, before = templates(*text_bytes(part.column("text")))
            spans = SpanHash(np.arange(len(value)), value)
            text = np.repeat(np.arange(part.num_rows), np.diff(before))
            for size in sizes:
                run = spans.windows(size)
                at = np.flatnonzero(marked[run % np.uint64(PLACES)])
                at = at[text[at] == text[at + size - 1]]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text[at])), pa.array(run[at].view(np.int64)), pa.array(np.full(len(at), size))], names=["id", "whole", "size"])

    return rows.mapInArrow(find, "id long, whole long, size long")


def _marks(hashes: DataFrame) -> np.ndarray:
    """A map of ``PLACES`` places with those of the only column's hashes set."""
    marked = np.zeros(PLACES, bool)
    # The hashes are unsigned where the map is read; as PLACES divides 2**64, the places are the same.
    marked[hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(PLACES)).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    return marked


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc``, ``item``, ``share`` (of the item's windows) and
    ``changed`` (whether numbers, names or units differ). Null and empty texts
    match nothing; long ones are searched from end to end. A window that a
    document repeats counts once. An item without a usable window has to occur
    word by word.
    Repeated rows count once; either table may be empty.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    items = template_windows(asked)
    marked = _marks(items.select("window"))
    short = whole_texts(asked).join(items.select("id"), "id", "left_anti").withColumnRenamed("id", "item").distinct()
    lengths = [r["size"] for r in short.select("size").distinct().collect()]
    items = items.withColumnsRenamed({"id": "item", "at": "item_at", "slots": "item_slots"})
    sizes = items.groupBy("item", "openers").agg(F.countDistinct("item_at").alias("windows"))
    found = template_windows(texts, marked)
    lined_up = found.join(items, ["openers", "window"]).groupBy(F.col("id").alias("doc"), "item", "openers", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("matched"), F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("slots"))
    agree = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item_slots"])))
    changed = F.exists("slots", lambda s: s["item_slots"] != s["slots"])
    # A window of the item counts once, however many places of the document have it.
    windows = lined_up.where(agree).select("doc", "item", "openers", changed.alias("changed"), F.explode("matched").alias("item_at"))
    pairs = (windows.groupBy("doc", "item", "openers", "item_at").agg(F.max("changed").alias("changed")).groupBy("doc", "item", "openers")
             .agg(F.count("*").alias("matched"), F.max("changed").alias("changed")).join(sizes, ["item", "openers"]))
    share = F.col("matched") / F.col("windows")
    best = pairs.groupBy("doc", "item").agg(F.max(F.struct(share.alias("share"), "changed")).alias("best"))
    leaks = best.select("doc", "item", "best.share", "best.changed").where(F.col("share") >= SHARE)
    if not lengths:
        return leaks
    whole = word_runs(texts, lengths, _marks(short.select("whole"))).join(short, ["whole", "size"]).select(F.col("id").alias("doc"), "item").distinct()
    return leaks.unionByName(whole.select("doc", "item", F.lit(1.0).alias("share"), F.lit(False).alias("changed")))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Which of ``documents`` hold which ``benchmark`` items."""
    leaks = find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return leaks.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "share", "changed")
