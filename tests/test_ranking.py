"""Row numbering and identity assignment against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.operators.ranking import assign_identity, number_rows


def test_number_rows_matches_sorted_positions(spark):
    words = ["Zoo", "bar", "Bars", "bars", "ápple", "apple", "", " x", "Ω", "z"] * 3
    df = spark.createDataFrame([(w,) for w in set(words)], "w string").repartition(3)
    got = sorted((r["n"], r["w"]) for r in number_rows(df, [F.col("w")], out="n").collect())
    expected = list(enumerate(sorted(set(words), key=lambda s: s.encode("utf-8")), start=1))
    assert got == expected


def test_assign_identity_gives_distinct_ids_above_max(spark, workdir):
    rows = [(i if i % 3 else None, f"r{i}") for i in range(1, 200)] + [(None, "dup"), (None, "dup")]
    path = f"{workdir}/people"
    spark.createDataFrame(rows, "id bigint, name string").repartition(4).write.parquet(path)
    df = spark.read.parquet(path)
    out = assign_identity(df, "id").collect()
    assert len(out) == len(rows)
    kept = {r["id"] for r in out if r["name"] in {f"r{i}" for i in range(1, 200) if i % 3}}
    new = [r["id"] for r in out if r["name"] == "dup" or int(r["name"][1:] if r["name"] != "dup" else 0) % 3 == 0]
    existing_max = max(i for i in range(1, 200) if i % 3)
    assert len(set(new)) == len(new) and min(new) > existing_max
    assert kept == {i for i in range(1, 200) if i % 3}


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from larkspur.operators.skew import hot_keys, salted_join
    # Made-up facts where key 1 holds half of all rows.
    facts = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(2000)], "k int, v int")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 2000, 7)] + [(1, "one"), (1, "uno")], "k int, name string")
    assert 1 in hot_keys(facts, "k", share=0.2)
    assert len(hot_keys(facts, "k", share=0.2)) <= 5
    for how in ("inner", "left"):
        salted = salted_join(facts, dim, "k", how, hot=[1], buckets=8)
        plain = facts.join(dim, "k", how)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_salted_join_with_a_map_column(spark):
    from pyspark.sql import functions as F

    from larkspur.operators.skew import salted_join
    facts = spark.range(200).select((F.col("id") % 2).alias("k"), F.create_map(F.lit("a"), F.col("id")).alias("m"))
    dim = spark.createDataFrame([(0, "even"), (1, "odd")], "k long, name string")
    assert salted_join(facts, dim, "k", hot=[1], buckets=4).count() == 200
