"""Verdicts on URLs: stated rules first, then token combinations that blocked URLs have in common.

The URLs that a stated rule blocks are the labelled examples. Frequent
pattern growth finds the combinations of words (``host shop``, ``path win``)
of which most URLs are blocked, and these mined rules judge the URLs that no
stated rule covers. Everything is joins and aggregations on distinct URLs, so
a URL that fills a third of the table is judged once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import scratch_path

ALLOW, BLOCK = "allow", "block"
#: Host, start of the path, verdict.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW), ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]
#: The least share of all URLs that a mined rule fits and a stated one blocks, and the least share of blocked ones among those that it fits.
SUPPORT, CONFIDENCE = 0.001, 0.5

_BLOCKED = "verdict block"
_MINED = "array<string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path as written; both empty without ``://`` or for a null."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def tokens(host: Column, path: Column) -> Column:
    """The distinct words of a URL, each with the part that it stands in."""
    def words(text: Column, part: str) -> Column:
        return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(part), w))

    return F.array_distinct(F.concat(words(host, "host "), words(path, "path ")))


def stated_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of ``urls`` (``host``, ``path``), where one does, with its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the path starts with its own. If rules of one length
    fit, block beats allow.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    stated = rules.select(F.col("host").alias("domain"), F.coalesce("path", F.lit("")).alias("start"), "verdict")
    rule = F.concat("domain", "start")
    return (urls.select("host", "path", F.explode(domains).alias("domain")).join(stated, "domain").where(F.startswith("path", F.col("start")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations that mean a block: ``words``, ``confidence``, ``support`` and ``rarest``, the word to find them by.

    ``labelled`` has ``host``, ``path`` and ``verdict``, a row for each URL.
    Only ``block`` counts as blocked, so URLs without a verdict speak against
    a rule. Of rules that hold all words of another, only the shorter stays.
    """
    own = tokens(F.col("host"), F.col("path"))
    items = labelled.select(F.when(F.col("verdict") == BLOCK, F.array_append(own, _BLOCKED)).otherwise(own).alias("items"))
    if items.isEmpty():
        return items.sparkSession.createDataFrame([], f"words {_MINED}, confidence double, support double, rarest string")
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(F.array_sort("antecedent").alias("words"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), "freq")
    indexed = (rules.select("*", F.explode("words").alias("word")).join(single, "word").groupBy("words", "confidence", "support")
               .agg(F.min_by("word", F.struct("freq", "word")).alias("rarest")))
    place = scratch_path(items.sparkSession, "url-rules")
    indexed.write.parquet(place)
    indexed = items.sparkSession.read.parquet(place)
    longer = _meet(indexed.select(F.col("words").alias("own")), indexed).where(F.size("own") > F.size("words")).select(F.col("own").alias("words"))
    return indexed.join(longer, "words", "left_anti")


def _meet(spelled: DataFrame, mined: DataFrame) -> DataFrame:
    """Rows of ``spelled`` with each rule whose words are all among ``own``.

    Rules stand in an index under their rarest word alone, so a row meets
    only rules of which it has that word.
    """
    met = spelled.select("*", F.explode("own").alias("rarest")).join(mined, "rarest")
    return met.where(F.size(F.array_intersect("words", "own")) == F.size("words"))


def fitting_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The surest mined rule that fits each of ``urls`` (``host``, ``path``), where one does."""
    spelled = urls.select("host", "path", tokens(F.col("host"), F.col("path")).alias("own"))
    return (_meet(spelled, mined).groupBy("host", "path").agg(F.max(F.struct("confidence", "support", "words")).alias("best"))
            .select("host", "path", "best.words", "best.confidence"))


def judge(urls: DataFrame, rules: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """A verdict for each distinct ``host`` and ``path`` of ``urls``.

    Returns ``host``, ``path``, ``verdict`` (``allow`` or ``block``), ``rule``
    (the stated rule, if one decides) and ``words`` (the mined rule, if that
    does). URLs that no rule of either kind fits give no row.
    """
    distinct = urls.select("host", "path").distinct()
    stated = stated_verdicts(distinct, rules)
    labelled = distinct.join(stated, ["host", "path"], "left")
    mined = fitting_rules(labelled.where("verdict is null"), mine_rules(labelled, support, confidence))
    return stated.select("host", "path", "verdict", "rule", F.lit(None).cast(_MINED).alias("words")).unionByName(
        mined.select("host", "path", F.lit(BLOCK).alias("verdict"), F.lit(None).cast("string").alias("rule"), "words"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, url: str = "url",
                support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``words`` and ``verdict`` of the URL in column ``url``.

    Every row stays, repeated ones and null URLs too (these have an empty host
    and path). A URL that no rule fits is allowed. Columns of the table that
    bear one of the five names are replaced.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "words", "verdict"}]
    split = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path"))
    judged = judge(split, rules, support, confidence)
    return split.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path and verdict of every row of ``pages``."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
