"""Approximate queries against brute-force answers over the whole tables."""

from __future__ import annotations

import bisect

from larkspur.plans import taxi, wiki
from larkspur.sources.files import read_parquet, table_path


def test_distinct_editors_within_five_percent(spark, tables):
    est = {r["channel"]: r["editors_estimate"] for r in wiki.wiki_channel_distinct_editors_approx(spark, tables).collect()}
    edits = read_parquet(spark, table_path(tables, "wiki_edits")).collect()
    exact: dict = {}
    for r in edits:
        if r["user"] is not None:
            exact.setdefault(r["channel"], set()).add(r["user"])
    for channel, users in exact.items():
        assert abs(est[channel] - len(users)) <= 0.05 * len(users)


def test_total_quantiles_within_rank_error(spark, tables):
    got = {r["VendorID"]: r for r in taxi.taxi_total_quantiles_approx(spark, tables).collect()}
    trips = read_parquet(spark, table_path(tables, "taxi_trips")).collect()
    by_vendor: dict = {}
    for r in trips:
        by_vendor.setdefault(r["VendorID"], []).append(r["total_amount"])
    for vendor, values in by_vendor.items():
        values.sort()
        n = len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got[vendor][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
