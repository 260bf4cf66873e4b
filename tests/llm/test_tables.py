"""Operators on pages, vectors and keys: exact answers, round trips and odd rows."""

from __future__ import annotations

import gzip
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import page_text, shards, vectors, warc

# Made-up pages: marked articles, one without a main element, broken markup, nothing at all.
PAGES = [
    (1, "http://a.example/1", "<nav>Menu</nav><article><h1>T &amp; U</h1><p>one <b>two</b>\n three<br>four<p>five</article><footer>bye</footer>"),
    (2, "http://a.example/2", "<div>All rights of this fine site are kept</div><div>first own words</div><script>x('</p>')</script>"),
    (3, "http://a.example/3", "<div>All rights of this fine site are kept</div><div>other own words</div><form>Name</form>"),
    (4, None, None), (5, "no url", ""), (6, "http://b.example/", "<main>a < b <div class='comments'><div>x</div>y</div>c<!-- d --></main><p"),
    (7, "http://b.example/%0A\n", "é" * 70_000),
]
SCHEMA = "page_id long, url string, html string"


def test_main_text(spark):
    rows = spark.createDataFrame(PAGES, SCHEMA)
    got = {r["id"]: r["text"] for r in page_text.main_text(rows).collect()}
    assert got == {1: "T & U\none two three four\nfive", 2: "first own words", 3: "other own words", 4: "", 5: "", 6: "a < b\nc", 7: "é" * 70_000}
    assert page_text.main_text(rows.limit(0)).count() == 0


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, f"http://d.example/{i}", page) for i, page in enumerate(pages)], SCHEMA)
    return [r["text"] for r in page_text.main_text(rows).orderBy("id").collect()]


def test_copies_of_a_page_and_common_phrases_keep_their_text(spark):
    footer = "All rights of this fine site are kept"
    own = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(20)]
    own[3] += " at the end of the day it"
    own[4] += " at the end of the day it"
    pages = [f"<div>{text}</div><div>{footer}</div>" for text in own]
    assert main_texts(spark, [*pages, pages[0]]) == [*own, own[0]]
    assert main_texts(spark, [pages[0], pages[0]]) == [f"{own[0]}\n{footer}"] * 2


def test_the_body_is_found_beside_and_inside_of_misleading_elements(spark):
    body = "the long body of this page has many more words than the card"
    assert body in main_texts(spark, [f"<div>{body}</div><article>Read on</article>"])[0]
    for page in (f"<div class='layout with-sidebar'><article>{body}</article><p>more</p></div>", f"<p class='notice'>Mind<article>{body}</article>",
                 f"<article>{body}</article><div class='related'><article>Read on</article></div>", f"<ul><li class='promo'>Buy<ul><li>this<li>that</ul><li>{body}</ul>",
                 f"<main><p class='notice'>Mind<p>{body}</main>"):
        assert main_texts(spark, [page]) == [body]


def test_a_notice_that_most_articles_repeat_is_no_text(spark):
    notice, shared = "Get our letter with all the news each week", "As the old saying of this town goes"
    own = ["\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(20)) for k in range(3)) for i in range(8)]
    own[:3] = [f"{text}\n{shared}" for text in own[:3]]
    pages = ["<article><p>" + f"{text}\n{notice}".replace("\n", "<p>") + "</article>" for text in own]
    assert main_texts(spark, pages) == own
    assert main_texts(spark, pages[:4]) == [f"{text}\n{notice}" for text in own[:4]]  # too few to tell
    versions = [f"{own[5]}\nversion {i} of this text" for i in range(8)]
    assert main_texts(spark, ["<article><p>" + text.replace("\n", "<p>") + "</article>" for text in versions]) == versions


def test_sections_with_anchors_stay_in_their_article(spark):
    page = """<div id="sidebar-left">gone</div><article><h2 id="related-work">Related work</h2><section id="social-history"><p>of the town</section><h3 class="share">Shares</h3>
        <div class="related-posts">gone</div><div id="comments">gone</div><p id=notice-board>and its <span id="ad-hoc">board</span></article>"""
    assert main_texts(spark, [page]) == ["Related work\nof the town\nShares\nand its board"]


def test_archives_round_trip(spark, workdir):
    copies = [(10 + i, f"http://c.example/{i}", PAGES[0][2]) for i in range(5)]
    big = np.random.default_rng(1).integers(32, 127, 17 << 20, np.uint8).tobytes().decode()
    rows = [*PAGES, *copies, (99, "http://c.example/big", big)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{workdir}/archives")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{workdir}/archives").collect()}
    last = {html or "": i for i, _, html in rows}
    for i, url, html in rows:
        r, first = got[i], last[html or ""]
        assert r["url"] == url and r["payload_bytes"] == len((html or "").encode())
        assert (r["type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert bytes(got[first]["payload"]).decode() == (html or "")
    for part in Path(f"{workdir}/archives").glob("part-*"):
        assert gzip.decompress(part.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_archives_of_other_writers(spark, workdir):
    def member(kind: str, block: bytes, *more: str) -> bytes:
        head = [f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:12>", f"Content-Length: {len(block)}", *more]
        return gzip.compress("WARC/1.0\r\n{}\r\n\r\n".format("\r\n".join(head)).encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    records = [member("warcinfo", b"software: x"), member("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\na", http, "WARC-Payload-Digest: sha1:X"),
               member("response", b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi", http, "WARC-Block-Digest: md5:1"), member("revisit", b"", "WARC-Refers-To: <urn:uuid:1>")]
    Path(f"{workdir}/foreign").mkdir()
    Path(f"{workdir}/foreign/crawl.warc.gz").write_bytes(b"".join(records))
    got = [(r["type"], r["record_id"], r["payload_bytes"], bytes(r["payload"]), r["urn"]) for r in warc.read_archives(spark, f"{workdir}/foreign").collect()]
    assert got == [(t, None, len(p), p, "<urn:uuid:12>") for t, p in (("warcinfo", b"software: x"), ("response", b"1\r\na"), ("response", b"hi"), ("revisit", b""))]
    empty = spark.createDataFrame([], SCHEMA)
    warc.write_archives(empty, f"{workdir}/none")
    assert warc.read_archives(spark, f"{workdir}/none").count() == 0


def test_large_pages_spread_over_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 10_000)
    warc.write_archives(spark.createDataFrame([(i, None, str(i) * 4000) for i in range(10)], SCHEMA).coalesce(1), f"{workdir}/archives")
    assert len(list(Path(f"{workdir}/archives").glob("part-*"))) == 5 and warc.read_archives(spark, f"{workdir}/archives").count() == 10


def test_altered_archives_are_refused():
    good = warc.record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert next(warc.parse_archive(good))[6] == b"payload"
    altered = gzip.compress(gzip.decompress(good).replace(b"payload\r\n", b"pAyload\r\n"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.parse_archive(altered))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.parse_archive(good[:-20]))


def test_nearest_equals_full_scan():
    draw = np.random.default_rng(3)
    space = draw.integers(-9, 10, (3000, 6))
    space[500:900] = space[0]  # many ties
    ids = np.arange(3000) * 3
    query, found, score = vectors.search_block(ids[::40], space[::40], ids, space, 7)
    for i, q in enumerate(ids[::40]):
        scores = space @ space[i * 40]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:7]
        assert found[query == q].tolist() == ids[best].tolist() and score[query == q].tolist() == scores[best].tolist()


def test_few_vectors_give_all_partners(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, -4]), (3, [5]), (4, [1, 2])], "id long, vector array<long>")
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in vectors.nearest(rows, rows, 5).collect()}
    assert got == {(1, 1, 4, 5), (1, 2, 2, -5), (2, 1, 1, -5), (2, 2, 4, -5), (4, 1, 1, 5), (4, 2, 2, -5)}
    assert vectors.nearest(rows.limit(0), rows, 5).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).withColumn("key", F.col("id").cast("string"))
    placed = shards.shard_of(shards.shard_of(rows, "key", shards.LAYOUT, "before"), "key", shards.grown(shards.LAYOUT), "after").cache()
    assert {r[0] for r in placed.where("before != after").select("after").distinct().collect()} == {40}
    sizes = [r["count"] for r in placed.groupBy("before").count().collect()]
    assert len(sizes) == 40 and min(sizes) > 350 and max(sizes) < 650


def test_a_heavier_shard_only_gains(spark):
    light, heavy = [[[1.0, 1.0], [1.0]], [[1.0]]], [[[3.0, 1.0], [1.0]], [[1.0]]]
    placed = shards.shard_of(shards.shard_of(spark.range(5000), "id", light, "before"), "id", heavy, "after")
    moved = {(r[0], r[1]) for r in placed.where("before != after").select("before", "after").distinct().collect()}
    assert moved and all(after != 3 for _, after in moved)


def test_rows_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_NUMBERED", 50)
    rows = spark.range(1000).select((F.col("id") % 3).alias("shard"), F.when(F.col("id") > 5, F.col("id")).alias("key"))
    numbered = shards.number_rows(rows, "shard", "key", "slot").groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in numbered) and len(numbered) == 3
    assert shards.number_rows(rows.limit(0), "shard", "key", "slot").count() == 0
