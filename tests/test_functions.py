"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

from larkspur.functions import (
    after,
    before,
    blank_to_null,
    concat_text,
    split_list,
)


def test_before_after_slices(spark):
    rows = [("Bo J Reed",), ("Bo  Reed",), ("Cher",), (" lead",), ("trail ",), (None,), ("",)]
    got = spark.createDataFrame(rows, "s string").select(before("s", " ").alias("b"), after("s", " ").alias("a")).collect()
    assert [tuple(r) for r in got] == [
        ("Bo", "J Reed"), ("Bo", " Reed"), (None, None), (None, "lead"), ("trail", None), (None, None), (None, None)]


def test_blank_to_null_keeps_other_values_untrimmed(spark):
    rows = [("",), ("   ",), (" SGD",), ("INR  ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(blank_to_null("c")).collect()]
    assert got == [None, None, " SGD", "INR  ", None]


def test_split_list_is_literal_and_keeps_empty_pieces(spark):
    got = spark.createDataFrame([("a.b..c.",), (None,)], "s string").select(split_list("s", ".").alias("p")).collect()
    assert got[0]["p"] == ["a", "b", "", "c", ""]
    assert got[1]["p"] is None


def test_concat_text_skips_nulls(spark):
    got = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string") \
        .select(concat_text("x", "y", "z").alias("v")).collect()
    assert [r["v"] for r in got] == ["ac", None]


def test_cast_columns_turns_bad_values_into_null(spark):
    from larkspur.operators.relational import cast_columns
    df = spark.createDataFrame([("12", "2018-01-05", "1.5"), ("x", "31-02-2018", "n/a")], "a string, d string, f string")
    got = cast_columns(df, {"a": "int", "d": "date", "f": "float"}).collect()
    assert got[0]["a"] == 12 and str(got[0]["d"]) == "2018-01-05" and got[0]["f"] == 1.5
    assert (got[1]["a"], got[1]["d"], got[1]["f"]) == (None, None, None)


def test_sql_over_a_view_of_a_view(spark):
    from larkspur.operators.relational import run_sql
    trips = spark.createDataFrame([(1, 3.0, 10.0), (2, 1.0, 5.0), (1, 4.0, 0.5)], "vendor int, riders double, total double")
    run_sql(spark, "SELECT * FROM trips_v WHERE riders > :n", {"n": 2}, as_view="shared_v", trips_v=trips)
    out = run_sql(spark, "SELECT vendor, count(*) AS n FROM shared_v WHERE total > 1 GROUP BY vendor")
    assert [tuple(r) for r in out.collect()] == [(1, 1)]
