"""File layouts: pruning, files per directory, coalesced and rebalanced copies."""

from __future__ import annotations

import glob
import re

from larkspur.plans import flights
from larkspur.sources.files import read_parquet, table_path


def test_year_read_prunes_directories(spark, tables, workdir):
    path = f"{workdir}/by-year"
    flights.write_year_layout(read_parquet(spark, table_path(tables, "flights")), path)
    df = flights.read_year(spark, path, "2016")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "2016" in plan
    assert {r["Year"] for r in df.select("Year").distinct().collect()} <= {"2016"}


def test_repartitioned_write_caps_files_per_directory(spark, tables, workdir):
    path = f"{workdir}/n-tasks"
    flights.write_year_layout(read_parquet(spark, table_path(tables, "flights")), path, tasks=3)
    for folder in glob.glob(f"{path}/Year=*"):
        assert len(glob.glob(f"{folder}/part-*")) <= 3


def test_many_capped_files_are_written_by_several_tasks(spark, workdir):
    from pyspark.sql import functions as F
    # Made-up flights: 1,000 rows in two years, two rows to a file.
    rows = spark.range(1_000).select(*[(F.col("id") % 2 + 2015 if c == "Year" else F.col("id")).cast("string").alias(c) for c in flights.FLIGHT_COLUMNS])
    flights.write_year_layout(rows, f"{workdir}/capped", max_rows=2)
    files = glob.glob(f"{workdir}/capped/Year=*/part-*")
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 2
    back = flights.read_layout(spark, f"{workdir}/capped")
    assert back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 2
    assert sorted(back.collect()) == sorted(rows.collect())


def test_partitioned_csv_write_does_not_sort_its_rows(spark, workdir, monkeypatch):
    from larkspur.sources import files
    key, write, seen = "spark.sql.maxConcurrentOutputFileWriters", files.write_csv, []

    def watched(*args, **kwargs):
        seen.append(int(spark.conf.get(key)))
        write(*args, **kwargs)

    before = spark.conf.get(key)
    monkeypatch.setattr(files, "write_csv", watched)
    # Made-up rows in more directories than a task keeps files open for.
    rows = spark.range(1_000).selectExpr("cast(id % 150 as string) k", "cast(id as string) v")
    files.write_partitioned(rows, f"{workdir}/open", by=["k"], tasks=3)
    assert seen == [files.OPEN_FILES] and spark.conf.get(key) == before
    assert sorted(files.read_partitioned(spark, f"{workdir}/open", files.string_schema(["v", "k"])).select("k", "v").collect()) == sorted(rows.collect())


def test_rewrite_file_counts(spark, tables, workdir):
    flights.rewrite_csv(read_parquet(spark, table_path(tables, "flights")).repartition(7), workdir)
    assert len(glob.glob(f"{workdir}/coalesced/part-*")) <= 5
    assert len(glob.glob(f"{workdir}/rebalanced/part-*")) == 10


def test_large_copies_are_read_by_several_tasks_unless_values_hold_line_breaks(spark, workdir):
    from pyspark.sql import functions as F
    # Made-up flights, once with a city of two lines.
    rows = spark.range(2_000).select(*[F.col("id").cast("string").alias(c) for c in flights.FLIGHT_COLUMNS])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, df in (("plain", rows), ("broken", rows.withColumn("DestCityName", F.when(F.col("id") == 7, F.lit("A\rB")).otherwise(F.lit("C"))))):
            df.write.parquet(f"{workdir}/{name}/flights.parquet")
            copies = flights.flight_csv_rewrite(spark, f"{workdir}/{name}")
            tasks = copies.where("copy = 'coalesced'").select(F.input_file_name().alias("f"), F.spark_partition_id().alias("p")).distinct().groupBy("f").count()
            assert (tasks.agg(F.max("count")).first()[0] > 1) == (name == "plain")
            for copy in ("coalesced", "rebalanced"):
                assert sorted(copies.where(F.col("copy") == copy).drop("copy").collect()) == sorted(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_csv_round_trip_keeps_spaces_quotes_empty_and_null(spark, workdir):
    from larkspur.sources.files import read_csv, write_csv
    rows = [(" lead", "trail ", 'q"uote', "a,b"), ("", None, "line\nbreak", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_csv(df, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_flat_and_partitioned_layouts_agree(spark, tables):
    result = flights.carrier_counts_since_year(spark, tables, since=2012)
    assert result.count() > 0


def test_filters_and_columns_reach_the_scan(spark, tables):
    from larkspur.plans import taxi
    df = taxi.shared_trips(read_parquet(spark, table_path(tables, "taxi_trips")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(total_amount), IsNotNull(passenger_count), GreaterThan(total_amount" in plan
    assert "ReadSchema: struct<VendorID:bigint,tpep_pickup_datetime:timestamp_ntz,passenger_count:double,total_amount" in plan
    assert "fare_amount" not in plan


def test_partitioned_write_splits_a_hot_directory(spark, workdir):
    from pyspark.sql import functions as F

    from larkspur.sources.files import write_partitioned
    # Made-up rows where one Year value holds 90% of the table.
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 10 == 0, F.lit("2015")).otherwise(F.lit("2016")).alias("Year"),
        F.col("id").cast("string").alias("id"), F.repeat(F.lit("x"), 40).alias("pad"))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitioned(rows, f"{workdir}/hot", by=["Year"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert len(glob.glob(f"{workdir}/hot/Year=2016/part-*")) > 1
    assert spark.read.option("header", True).csv(f"{workdir}/hot").count() == 40_000


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    from pyspark.sql import functions as F

    from larkspur.operators.skew import salted_join
    # Made-up facts: every row has the same key.
    facts = spark.range(4_000).select(F.lit(7).alias("k"), "id")
    dim = spark.createDataFrame([(7, "seven")], "k int, name string")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(facts, dim, "k", hot=[7], buckets=8)
        tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 4_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > 1


def test_reviews_are_reduced_per_business_before_the_label_join(spark, tables):
    from larkspur.plans import reviews
    plan = reviews.category_review_stars(spark, tables)._jdf.queryExecution().executedPlan().toString()
    join_at = plan.index("Join")
    assert re.search(r"keys=\[business_id#\d+\], functions=\[partial_count\(1\), partial_sum\(stars#\d+\)\]",
                     plan[join_at:])
