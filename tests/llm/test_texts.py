"""Operators on texts against brute force, over small rows built here.

The rows hold copies, near copies, repeated passages, nulls, blanks, a very
long text and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larkspur.llm import decontaminate, languages, mixing, packing, shingle_join, suffixes
from larkspur.llm.tokens import WordTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket int, component string, lot string"


def made_up_texts() -> dict[int, str | None]:
    """Invented words; no text is real."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ta", "ri", "mo", "é", "sul", "ke", "n"]) for _ in range(draw.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(40)
    texts: dict[int, str | None] = {i: prose(draw.randint(5, 150)) for i in range(60)}
    texts |= {60 + i: f"{prose(20)} {shared}\n{prose(10)}" for i in range(12)}
    texts |= {80 + i: texts[1] for i in range(9)}
    base = prose(120).split()
    for i in range(15):
        near = list(base)
        near[draw.randrange(120)] = word()
        texts[100 + i] = " ".join(near)
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "ab " * 400, 204: "x", 205: "12 34 !", 206: prose(9000), 207: "Éa B c 　d"}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "tari", None, len(t or ""), 7, "c", "l") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bucket_bytes", [4000, suffixes.BUCKET_BYTES])
def test_repeated_bytes_go_and_all_others_stay(docs, nothing, monkeypatch, bucket_bytes):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", bucket_bytes)
    got = {r["doc"]: r for r in suffixes.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc in sorted(TEXTS):
        data = (TEXTS[doc] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        row = got[doc]
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(gone))
        assert row["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert suffixes.remove_repeats(nothing).count() == 0


def leading_phrase() -> bytes:
    """40 made-up letters whose hash is so small that they lead nearly every run that holds them."""
    letters = np.random.default_rng(3).integers(97, 123, 400_000, np.uint8)
    return letters[(at := int(np.argmin(suffixes.SpanHash(letters).windows(40)))) : at + 40].tobytes()


def different_around(phrase: bytes, n: int) -> np.ndarray:
    """``n`` texts of 160 bytes that share only the phrase in their middle."""
    texts = np.random.default_rng(4).integers(97, 123, (n, 160), np.uint8)
    texts[:, 60:100] = np.frombuffer(phrase, np.uint8)
    return texts


def test_half_a_million_runs_under_one_string_stay_apart():
    phrase, n = leading_phrase(), 500_000
    texts = different_around(phrase, n)
    token, rest, _, _, _ = suffixes.suffix_runs(texts.ravel(), np.arange(n + 1) * 160, 100, 40)
    under = token == suffixes.SpanHash(np.frombuffer(phrase, np.uint8)).windows(40)[0]
    assert under.sum() > n * 0.9 and len(np.unique(rest[under])) == under.sum()


def test_a_phrase_in_every_text_removes_nothing_and_is_split(spark, monkeypatch):
    texts = [t.tobytes().decode() for t in different_around(leading_phrase(), 3000)]
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 20_000)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    rows = suffixes.remove_repeats(docs).collect()
    assert len(rows) == 3001 and all(r["n_removed"] == 0 and len(r["kept"]) == 160 for r in rows)
    splitters = suffixes._splitters(docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary")), 100, 40, 24)
    assert len(splitters) == 23 and len(np.unique(splitters[:, 0])) < 12


def test_ranges_follow_the_volume(spark):
    texts = [t.tobytes() for t in different_around(b"a" * 40, 4000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc long, text binary")
    for wanted in (10, 4000):
        assert 0.9 * wanted <= len(suffixes._splitters(docs, 100, 40, wanted)) + 1 <= wanted


def test_multikey_sort_orders_like_a_full_sort():
    draw = np.random.default_rng(1)
    keys = [draw.integers(0, n, 500) for n in (3, 4, 50)]
    order, same = suffixes.multikey_sort(keys)
    rows = list(zip(*(k[order].tolist() for k in keys), strict=True))
    assert rows == sorted(zip(*(k.tolist() for k in keys), strict=True))
    shared = [next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), 3) for a, b in zip(rows, rows[1:], strict=False)]
    assert same[1:].tolist() == shared


def test_shares_equal_counting_windows(spark):
    # Made-up questions in small letters without slots, so that windows are plain runs of eight words.
    draw = random.Random(9)
    words = [f"w{''.join(draw.choices('abcdefgh', k=4))}" for _ in range(400)]
    items = {i: draw.sample(words, 25) for i in range(6)}
    docs = {i: draw.sample(words, 60) for i in range(8)}
    docs[0] = docs[0] + items[0][:8] * 12  # one window, twelve times
    docs[1] = docs[1][:30] + items[1][:20] + docs[1][30:] + items[1][10:]  # two overlapping halves
    docs[2] = items[2][5:17] + docs[2]
    docs[3] = items[3] * 40

    def windows(text):
        return {tuple(text[i : i + 8]) for i in range(len(text) - 7)}

    expected = {(d, i): len(windows(items[i]) & windows(docs[d])) / len(windows(items[i])) for d in docs for i in items}
    rows = [spark.createDataFrame([(i, " ".join(t)) for i, t in table.items()], schema) for table, schema in (
        (docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    got = {(r["doc"], r["item"]): r["share"] for r in decontaminate.find_leaks(*rows).collect()}
    assert got == {pair: pytest.approx(share) for pair, share in expected.items() if share >= decontaminate.SHARE} and set(got) == {(1, 1), (3, 3)}


@pytest.mark.parametrize("n,percent", [(5, 80), (4, 85), (1, 50)])
def test_linked_groups_equal_all_pairs(docs, nothing, n, percent):
    sets = {}
    for doc, text in TEXTS.items():
        words = [w.encode().lower().decode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b]) if a < b else 0
                if common and common * 100 >= percent * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {d: new if g == old else g for d, g in group.items()}
    got = {r["doc"]: (r["size"], r["component"]) for r in shingle_join.linked_groups(docs, n=n, percent=percent).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert shingle_join.linked_groups(nothing).count() == 0


def test_packed_pieces_hold_every_id_once(docs, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER, capacity=256).collect()
    pieces: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r["doc"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in TEXTS.items():
        joined = [i for _, ids in sorted(pieces[doc]) for i in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for held in places.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(r["length"] for r in rows) > 0.9 * 256 * len(places)
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_words_keep_their_ids_beside_marks():
    tokenizer, words = Tokenizer.from_file(TOKENIZER), WordTokens(TOKENIZER)

    def ids(text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return words.encode(data, np.array([0, len(data)]))[0].tolist()

    # Odd words made up for the test: special tokens in two cases, letters that change their length, unusual spaces.
    for text in ("It's the dogs' bowl, isn't it? a-b_c 'tis x'sy don'T'll", "<|ENDOFTEXT|> a<|endoftext|>b <|endoftext|", "\u0130stanbul, \u212aelvin e\u0301t\u00e9. \u00c9T\u00c9! \ufb01n",
                 "a\u00a0b\u3000c, \u00d7\u00f7 na\u00efve\u00bb. r2d2; 3,5%", "\u043f\u0440\u0438\u0432\u0435\u0442, \u4e16\u754c! \u0301a, \x1cb"):
        assert ids(text) == tokenizer.encode(text, add_special_tokens=False).ids
    ids("plain words , . !")
    known = words.used
    ids("plain, words. Plain! WORDS")
    assert words.used == known  # nothing was new


def test_first_fit_takes_the_first_bin_with_room():
    lengths = np.array([6, 5, 5, 4, 3, 10, 1])
    bins, offsets = packing.first_fit_decreasing(lengths, 10)
    assert bins.tolist() == [1, 2, 2, 1, 3, 0, 3] and offsets.tolist() == [0, 0, 5, 6, 0, 0, 3]


def test_benchmark_items_are_found_with_other_values(spark, docs, nothing):
    item = "A box of Tom holds 12 kg of red apples and 7 green pears, how many kg are left when Tom eats 12 apples"
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, "")], "item_id int, text string")
    # Questions made up for the test: the same one, other values, values that do not agree, half of the words.
    asked = {1: f"Well. {item}. So?", 2: item.replace("Tom", "Ann").replace("12", "15"), 3: item.replace("12 apples", "4 apples").replace("when Tom", "when Bob"),
             4: "how many kg are left of something else in a box of red apples", 5: None}
    found = decontaminate.find_leaks(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), items).collect()
    assert {(r["doc"], r["item"], r["changed"]) for r in found} == {(1, 1, False), (2, 1, True)}
    assert decontaminate.find_leaks(docs, items).count() == decontaminate.find_leaks(nothing, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_with_names_that_open_sentences_and_split_numbers(spark):
    # Questions made up for the test.
    items = {1: "Tom has 5 apples. Tom buys 3 more.", 2: "a farm sells 950 eggs each morning and 20 in the evening to its neighbours"}
    asked = {1: "Ann has 7 apples. Ann buys 4 more.", 2: items[2].replace("950", "1,250").replace("20", "3.5"), 3: "Ann has 7 apples. Ann eats 4 more.", 4: items[1]}
    found = decontaminate.find_leaks(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert {(r["doc"], r["item"], r["share"], r["changed"]) for r in found.collect()} == {(1, 1, 1.0, True), (2, 2, 1.0, True), (4, 1, 1.0, False)}


def test_benchmark_items_without_a_window_are_found_word_by_word(spark):
    # Questions made up for the test: short, a sum, capitals, and scripts without spaces.
    items = {1: "Who wrote Hamlet?", 2: "12 + 30 + 7 + 1 + 5 + 9 + 8 + 4 + 2", 3: "NAME THE LARGEST CITY OF THE OLD NORTHERN KINGDOM", 4: "盒子里有多少苹果？", 5: "谁写的？", 6: "?!"}
    asked = {i: f"Well, {t} So." for i, t in items.items()} | {4: f"前文。{items[4]}后文", 5: f"他问{items[5]}后文", 7: "Who wrote it? Hamlet", 8: "谁 wrote", 9: "Who wrote", 10: "Hamlet", 11: None}
    found = decontaminate.find_leaks(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert sorted((r["doc"], r["item"], r["share"], r["changed"]) for r in found.collect()) == [(i, i, 1.0, False) for i in range(1, 6)]


def test_languages_of_held_out_texts(spark, tables, docs, nothing):
    rows = languages.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    named = {r["doc_id"]: r for r in languages.identify(docs, languages.fit(docs)).collect()}
    assert {d for d, r in named.items() if r["lang_pred"] == "und"} == {200, 201, 202, 205}
    assert all(0 <= r["score"] <= 1 for r in named.values())
    assert {r["lang_pred"] for r in languages.identify(docs, languages.fit(nothing)).collect()} == {"und"}


def test_a_mixed_text_has_a_mixture(spark):
    one, other = "the thing that they think there with this " * 20, "der und nicht schon auch eine das ist " * 20
    langs, chances = languages.fit(spark.createDataFrame([(one, "a"), (other, "b")], "text string, lang string"))
    data = np.frombuffer((one + other).encode(), np.uint8)
    share = languages.mixtures(data, np.array([0, len(data)]), chances)[0]
    assert langs == ["a", "b"] and 0.4 < share[0] < 0.6
    assert languages.mixtures(data[: len(one)], np.array([0, len(one)]), chances)[0].tolist() == [1, 0]


def test_scores_match_counts_and_beat_even_choices(docs, nothing):
    learned = docs.where("doc_id % 3 != 0")
    words = {d: [*(w.encode().lower().decode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), None] for d, t in TEXTS.items()}
    counts = Counter(w for d, ws in words.items() if d % 3 for w in ws)
    total = sum(counts.values())
    got = {r["doc"]: r for r in mixing.score_texts(docs, learned).collect()}
    for d, ws in words.items():
        r = got[d]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert r["score"] < 0
    even = {r["doc"]: r["score"] for r in mixing.score_texts(docs, nothing).collect()}
    assert all(got[d]["score"] > even[d] for d, t in TEXTS.items() if t and len(t) > 200)


def test_scores_do_not_depend_on_the_words_that_tasks_hold(docs, monkeypatch):
    learned = docs.where("doc_id % 3 != 0")
    all_held = {r["doc"]: r["score"] for r in mixing.score_texts(docs, learned).collect()}
    monkeypatch.setattr(mixing, "HELD_WORDS", 8)
    few_held = {r["doc"]: r["score"] for r in mixing.score_texts(docs, learned).collect()}
    assert few_held == pytest.approx(all_held, rel=1e-9)


def test_chances_of_all_next_bytes_add_up():
    """The code is complete: over every possible byte, the chances after a text sum to one."""
    draw = np.random.default_rng(2)
    predictors = (mixing.STEPS * draw.normal(size=(len(mixing.ORDERS), mixing.CONTEXTS))).astype(np.int8)
    text = np.frombuffer(b"some text and ", np.uint8)
    total = sum(np.exp(mixing.mix_chances(np.append(text, np.uint8(b)), np.array([0, len(text) + 1]), predictors)[-1]) for b in range(256))
    assert math.isclose(total, 1, rel_tol=1e-3)


def test_chances_equal_a_bit_by_bit_reader():
    draw = np.random.default_rng(6)
    predictors = (mixing.STEPS * 2 * draw.normal(size=(len(mixing.ORDERS), mixing.CONTEXTS))).astype(np.int8)
    texts = [b"the thing that the thing thinks of \n", b"\n", b"\xc3\xa9 a b \n", b"one two one two one two one two three \n"]
    joined, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    seen, expected = mixing.contexts(joined, starts), []
    for begin, end in zip(starts, starts[1:]):
        weights = np.tile(np.array(mixing.START_WEIGHTS), (mixing.GATES, 1))
        for step in range(begin, end, mixing.STEP):
            moves = np.zeros_like(weights)
            for at in range(step, min(end, step + mixing.STEP)):
                first, chance = mixing._START[joined[at]], 0.0
                root = [abs(int(predictors[k][seen[k][at] ^ mixing._NODE[0]])) / mixing.STEPS > mixing.SURE for k in (-2, -1)]
                gate = root[0] + 2 * root[1]
                for place in range(first, first + mixing._SIZE[joined[at]]):
                    x = np.array([predictors[k][seen[k][at] ^ mixing._NODE[place]] / mixing.STEPS for k in range(len(predictors))])
                    answer = 1 if mixing._ANSWER[place] else -1
                    right = 1 / (1 + math.exp(-answer * float(weights[gate] @ x)))
                    chance += math.log(right)
                    moves[gate] += mixing.RATE * (1 - right) * answer * x
                expected.append(chance)
            weights += moves
    assert np.allclose(mixing.mix_chances(joined, starts, predictors), expected, rtol=1e-4, atol=1e-5)


def test_a_long_text_keeps_what_the_mixer_learned():
    predictors = (mixing.STEPS * np.random.default_rng(3).normal(size=(len(mixing.ORDERS), mixing.CONTEXTS))).astype(np.int8)
    text = np.frombuffer(b"sixteen letters " * 64, np.uint8)
    parts = mixing.mix_chances(text, np.array([0, len(text)]), predictors).reshape(4, -1).sum(axis=1)
    assert (np.diff(parts) > 0).all()


def test_the_pipeline_keeps_clean_documents(spark, docs, workdir):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{workdir}/documents.parquet")
    leak = TEXTS[3]
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, workdir).select("doc_id").distinct().collect()}
    assert kept.isdisjoint({3, 200, 201, 202, 205, *range(80, 89)})
    assert kept >= {d for d in range(60) if d != 3}


def test_texts_without_any_language_label_stay(spark, docs, workdir):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), workdir)
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == TEXTS.keys() - {200, 201, 202, 205}


def test_every_kept_text_gets_its_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, hidden, tables).join(docs.select("doc_id", F.col("lang").alias("true")), "doc_id").where("true is not null and doc_id % 3 = 0")
    assert kept.agg(F.avg((F.col("lang") == F.col("true")).cast("int"))).first()[0] > 0.9


def test_stages_take_extra_columns_and_empty_tables(spark, docs, nothing, workdir):
    spark.createDataFrame([(1, TEXTS[3])], "item_id int, text string").write.parquet(f"{workdir}/benchmark.parquet")
    odd = docs.where("doc_id < 90 or doc_id > 199").select("*", F.lit(1).alias("rest"), F.lit("x").alias("score"), F.lit("y").alias("letters"), F.struct(F.lit(2).alias("a b")).alias("kept"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, workdir).count() == 0
        result = stage(spark, odd, workdir)
        assert result.count() > 0 and ("sequence_id" in result.columns or result.columns == odd.columns)


def test_digest_query_matches_the_kept_bytes(spark, tables):
    rows = suffixes.repeated_text_removal(spark, tables).join(
        suffixes.remove_repeats(spark.read.parquet(f"{tables}/documents.parquet")).select(F.col("doc").alias("doc_id"), "kept"), "doc_id").collect()
    assert rows and all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in rows)
