"""Whitening, hard negatives and URL rules against brute force, and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import hard_negatives, url_rules, whitening

VECTORS = "id long, label int, vector array<long>"


def table(spark, rows, schema=VECTORS):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("values", [[9.0, 5, 5, 5, 1, 0.5], [4.0, 4, 4, 4], [3.0, 3 - 1e-9, 1, 0, 0], [1e12, 1, 1e-6], [2.0], [5.0, 0]])
def test_eigenpairs_equal_their_construction(values):
    draw = np.random.default_rng(len(values))
    base, _ = np.linalg.qr(draw.standard_normal((len(values),) * 2))
    matrix = base * values @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    true = [v for v in sorted(values, reverse=True) if v > 1e-15 * len(values) * max(values)][:4]
    assert np.allclose(found, true, rtol=1e-12, atol=1e-15 * max(values) * 8)
    assert np.allclose(vectors.T @ vectors, np.eye(len(true)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14 * max(values) * 8)


def test_counts_above_shifts():
    draw = np.random.default_rng(5)
    matrix = draw.standard_normal((40, 40))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    shifts = np.linspace(values[0] - 1, values[-1] + 1, 200)
    assert whitening.count_above(*whitening.tridiagonal(matrix), shifts).tolist() == [(values > s).sum() for s in shifts]


def test_whitened_vectors_equal_a_decomposition(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((400, 12)) * np.arange(12, 0, -1) * 50 + 90_000).astype(int)
    # Shorter vectors, repeated rows, a null id, a vector without entries and a column that clashes with a result.
    rows = table(spark, [(i, 0, v.tolist()) for i, v in enumerate(vectors)] + [(None, 0, [1, 2]), (7, 0, [3, 4]), (7, 0, [3, 4]), (8, 1, [])]).withColumn("n", F.lit("x"))
    learned = whitening.fit(rows, 5)
    got = {(r["id"], len(r["whitened"])): r for r in whitening.whiten(rows, learned).collect()}
    off = vectors - vectors.mean(axis=0)
    covariance = off.T @ off / len(off)
    values, base = np.linalg.eigh(covariance)
    expected = off @ base[:, :-6:-1] / np.sqrt(values[:-6:-1])
    found = np.array([got[i, 5]["whitened"] for i in range(400)])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got[0, 5]["explained"], values[:-6:-1] / values.sum()) and got[0, 5]["identity_error"] < 1e-9
    assert np.abs(found.T @ found / 400 - np.eye(5)).max() < 1e-9
    assert [got[i, 5]["deviation"] for i in range(400)] == ((400 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert len(got) == 402 and got[None, 1]["n"] == got[7, 1]["n"] == 3 and got[7, 1]["deviation"] == 8


def test_whitening_without_variance_or_rows(spark):
    same = table(spark, [(1, 0, [5, 5]), (2, 0, [5, 5])])
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit(same, 3)).collect()] == [[], []]
    assert whitening.fit(same.limit(0), 3) == {} and whitening.whiten(same, {}).count() == 0
    far = table(spark, [(1, 0, [0]), (2, 0, [2**40])])
    assert {r["deviation"] for r in whitening.whiten(far, whitening.fit(far, 1)).collect()} == {None}


def brute_negatives(rows, anchors, n_positives, n_negatives):
    found = set()
    for a, label, v in anchors:
        scored = [(int(np.dot(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v)]
        scored.sort(key=lambda x: (-x[0], x[1]))
        for p, name, _ in [x for x in scored if x[2] == label][:n_positives]:
            fitting = [x for x in scored if x[2] != label and 80 * p <= 100 * x[0] <= 100 * p][:n_negatives]
            found |= {(a, name, rank, i, p, s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "LOT", 10)
    draw = np.random.default_rng(spread)
    centres = draw.integers(-30, 31, (4, 13))
    rows = [(i, int(i % 7 % 3), (centres[i % 4] + draw.integers(-spread, spread + 1, 13)).tolist()) for i in range(500)]
    rows[100:160] = [(i, i % 2, rows[0][2]) for i in range(100, 160)]  # many ties
    anchors = rows[::25]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # groups must meet however they are dealt
    try:
        got = hard_negatives.mine(table(spark, anchors), table(spark, rows), 4, 3).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute_negatives(rows, anchors, 4, 3)


def test_segment_bounds_hold():
    draw = np.random.default_rng(2)
    one, two = draw.integers(-99, 100, (50, 21)).astype(float), draw.integers(-9, 10, (60, 21)).astype(float)
    exact, widths = one @ two.T, []
    for a, b in zip(hard_negatives.summaries(one), hard_negatives.summaries(two), strict=True):
        half = a.shape[1] // 2
        middle, reach = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
        assert (np.abs(exact - middle) <= reach + 1e-6).all()
        widths.append(reach.mean())
    assert len(widths) == 3 and widths == sorted(widths, reverse=True)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(1, 0, [2, 0]), (1, 0, [1, 0]), (2, 0, [5, 0]), (2, 0, [5, 0]), (3, 1, [4, 1]), (4, None, [4, 0]), (5, 1, None), (6, 1, [4, None]), (None, 1, [4, 0]), (7, 1, []), (8, 1, [5])]
    vectors = table(spark, rows).withColumn("width", F.lit(1)).withColumn("lot", F.lit("x"))
    got = hard_negatives.mine(vectors.where("id = 1"), vectors).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 5, 4)]
    assert hard_negatives.mine(vectors.limit(0), vectors).count() == hard_negatives.mine(vectors, vectors.limit(0)).count() == 0


# Made-up URLs: three hosts, a spam word in two domains, and forms that are hard to split.
URLS = [("http://A.Example.COM/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/#top", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://b.www.example.com/en/9", "b.www.example.com", "/en/9", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"), ("http://x.net/ES/1", "x.net", "/ES/1", None, "allow"),
        ("ftp://net/fr/?", "net", "/fr/", "net/fr/", "block"), ("http://É.com", "É.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("://", "", "", None, "allow"),
        ("http://y.org/a\nb://c", "y.org", "/a\nb://c", None, "allow"), ("http://y.org/" + "a/" * 20_000, "y.org", "/" + "a/" * 20_000, None, "allow")]


def test_stated_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "kept", "gone") for i, u in enumerate([*URLS, URLS[0]])], "page_id int, url string, `a b` string, Rule string")
    judged = url_rules.filter_urls(pages, url_rules.RULES, support=0.9)
    got = {r["page_id"]: (r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == dict(enumerate([*URLS, URLS[0]])) and "a b" in judged.columns
    assert url_rules.filter_urls(pages.limit(0), url_rules.RULES).count() == 0
    assert {r["verdict"] for r in url_rules.filter_urls(pages, []).collect()} == {"allow"}


def test_mined_rules_equal_counting(spark):
    draw = np.random.default_rng(4)
    hosts, sections = ["shop", "casino", "news", "blog"], ["win", "read", "about"]
    urls = {(f"{hosts[draw.integers(4)]}{draw.integers(30)}-{hosts[draw.integers(4)]}.{('net', 'org')[draw.integers(2)]}", f"/{sections[draw.integers(3)]}/") for _ in range(400)}

    def verdict(host, path):
        return "block" if "casino" in host and "win" in path and host.endswith("net") else "allow" if host.startswith("news") else None

    labelled = spark.createDataFrame([(h, p, verdict(h, p)) for h, p in urls], "host string, path string, verdict string")
    mined = {tuple(r["words"]): r for r in url_rules.mine_rules(labelled, 0.02, 0.6).collect()}
    words = {u: set(u[0].replace("-", ".").split(".")) | {u[1].strip("/")} for u in urls}
    assert ("host casino", "host net", "path win") in mined
    for rule, r in mined.items():
        fitting = [u for u in urls if {w.split()[1] for w in rule} <= words[u]]
        blocked = sum(verdict(*u) == "block" for u in fitting)
        assert r["confidence"] == pytest.approx(blocked / len(fitting)) and r["support"] == pytest.approx(blocked / len(urls))
        assert r["rarest"] in rule and not any(set(other) < set(rule) for other in mined)


def test_mined_rules_judge_what_no_stated_rule_covers(spark):
    urls = [f"http://casino{i}.net/win/{i}" for i in range(40)] + [f"http://news{i}.org/read/{i}" for i in range(60)] + ["http://casino7.org/win/", "http://casino7.org/read/"]
    judged = url_rules.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [("net", "/win/", "block")], support=0.05, confidence=0.9)
    got = {r["url"]: (r["verdict"], r["rule"], r["words"]) for r in judged.collect()}
    assert got[urls[0]] == ("block", "net/win/", None) and got[urls[50]] == ("allow", None, None)
    assert got["http://casino7.org/win/"] == ("block", None, ["path win"]) and got["http://casino7.org/read/"][0] == "allow"
