"""JSON documents, paths and flattening."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators.nested import element, explode_pairs, flatten, json_rows, parse_json_object

SCHEMA = "colour string, sizes array<string>, reviews array<struct<rating:int, review:string>>"

# Made-up product documents, some deliberately cut off or not objects.
DOCS = [
    (1, '{"colour":"red","sizes":["S","M"],"reviews":[{"rating":4,"review":"ok"},{"rating":2}]}'),
    (2, '{"colour":"blue","sizes":[6,7,8],"reviews":[]}'),
    (3, '{"colour":"green","sizes":[]}'),
    (4, '{"colour":"cut", "sizes": ["S"'),
    (5, '["not", "an", "object"]'),
    (6, None),
]


def test_parse_json_object_nulls_bad_documents(spark):
    df = spark.createDataFrame(DOCS, "id int, doc string").select("id", parse_json_object(F.col("doc"), SCHEMA).alias("d"))
    got = {r["id"]: r["d"] for r in df.collect()}
    assert got[1]["colour"] == "red" and got[2]["sizes"] == ["6", "7", "8"]
    assert got[4] is None and got[5] is None and got[6] is None


def test_element_out_of_range_is_null(spark):
    df = spark.createDataFrame(DOCS, "id int, doc string").select("id", parse_json_object(F.col("doc"), SCHEMA).alias("d"))
    got = {r["id"]: tuple(r)[1:] for r in df.select("id", element(F.col("d.reviews"), 0).getField("rating"),
                                                        element(F.col("d.sizes"), 0)).collect()}
    assert got[1] == (4, "S") and got[2] == (None, "6") and got[3] == (None, None) and got[6] == (None, None)


def test_flatten_crosses_sibling_arrays_and_keeps_empty(spark):
    df = spark.createDataFrame(DOCS, "id int, doc string").select("id", parse_json_object(F.col("doc"), SCHEMA).alias("d"))
    flat = flatten(df.select("id", "d.*"))
    assert flat.columns == ["id", "colour", "sizes", "reviews_rating", "reviews_review"]
    counts = {r["id"]: r["count"] for r in flat.groupBy("id").count().collect()}
    assert counts == {1: 4, 2: 3, 3: 1, 4: 1, 5: 1, 6: 1}


def test_flatten_refuses_to_overwrite_a_column(spark):
    df = spark.createDataFrame([(1, (2, 3), 9)], "id int, a struct<b:int, c:int>, a_b int")
    with pytest.raises(ValueError, match="a_b"):
        flatten(df).collect()


def test_flatten_handles_dotted_names_and_leaves_maps(spark):
    df = spark.sql("SELECT 1 AS id, named_struct('x.y', 1) AS `s`, map('k', 1) AS m")
    assert flatten(df).columns == ["id", "s_x.y", "m"]


def test_json_rows_inner_and_outer(spark):
    df = spark.createDataFrame(DOCS, "id int, doc string").select(
        "id", parse_json_object(F.col("doc"), SCHEMA).getField("reviews").alias("reviews"))
    assert json_rows(df, "reviews", keep=["id"]).count() == 2
    assert json_rows(df, "reviews", keep=["id"], outer=True).count() == 7


def test_explode_pairs_drops_empty(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, xs array<string>")
    assert sorted(tuple(r) for r in explode_pairs(df, "id", "xs").collect()) == [(1, "a"), (1, "b")]


def test_one_value_that_does_not_fit_is_null_alone(spark):
    # Made-up documents, each with one value of another type than declared.
    docs = [(1, '{"colour":"red","sizes":"S","reviews":[{"rating":4.5,"review":"half"},{"rating":"3"},7,null,{"rating":[1],"review":{"a":1}}]}'),
            (2, '{"colour":["a","b"],"sizes":[1,null,{"k":2}],"reviews":{"rating":1}}')]
    rows = spark.createDataFrame(docs, "id int, doc string").select("id", parse_json_object(F.col("doc"), SCHEMA).alias("d")).collect()
    one, two = (r["d"].asDict(recursive=True) for r in rows)
    assert one == {"colour": "red", "sizes": None, "reviews": [
        {"rating": None, "review": "half"}, {"rating": 3, "review": None}, None, None, {"rating": None, "review": '{"a":1}'}]}
    assert two == {"colour": '["a","b"]', "sizes": ["1", None, '{"k":2}'], "reviews": None}


def test_the_whole_text_must_be_one_object(spark):
    bad = ['{"colour":"a"} {"colour":"b"}', '{"colour":"a"},{"colour":"b"}', '{"colour":"a"}]', '{"colour":"a"} x', '{"colour":"a"},', "{'colour':'a'}", '{"colour":"a","colour":"b"}', "", "null"]
    good = ['{"colour":"a"}', ' \n{"colour":"a"}\t']
    df = spark.createDataFrame([(t,) for t in bad + good], "t string").select(parse_json_object(F.col("t"), SCHEMA).alias("d"))
    assert [r["d"] and r["d"]["colour"] for r in df.collect()] == [None] * len(bad) + ["a"] * len(good)


def test_each_product_document_is_parsed_once(spark, tables):
    from larkspur.plans import products
    for query in (products.product_rating_summary, products.product_details_flatten, products.product_first_review):
        plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1
