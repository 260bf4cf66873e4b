"""Table maintenance: validated inserts, reloads, snapshot swaps, row rewrites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators import tables as tbl
from larkspur.session import unique_name

# Made-up customer rows, several breaking the table's rules.
CUSTOMERS = [
    (1, "a.b@mail", "Al Bee", None, None, 1234567890.5),
    (2, None, "No Mail", None, None, None),
    (3, "x" * 300, "Long Mail", None, None, None),
    (4, "c@d.com", "y" * 256, None, None, 12.0),
    (None, "e.f@g", None, None, None, None),
]
SCHEMA = ("customer_id bigint, email_address string, full_name string, first_name string, last_name string, "
          "contact_number decimal(14,1)")


def _db(spark, workdir):
    return tbl.create_database(spark, unique_name("t"), f"{workdir}/db")


def test_snapshot_swap_keeps_old_table_on_failure(spark, workdir):
    table = unique_name("items")
    tbl.create_table_as(spark.range(10).withColumnRenamed("id", "n"), table, location=f"{workdir}/v1")
    try:
        bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("n"))
        tbl.replace_table_rows(spark, table, bad, f"{workdir}/v2")
    except Exception:
        pass
    assert spark.table(table).count() == 10
    tbl.replace_table_rows(spark, table, spark.table(table).where("n < 4"), f"{workdir}/v3")
    assert spark.table(table).count() == 4


def test_update_and_delete_treat_null_predicate_as_false(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    updated = tbl.update_where(df, F.col("k") > 1, {"v": F.concat(F.col("v"), F.lit("!")), "k": F.col("k") * 10})
    assert sorted(tuple(r) for r in updated.collect() if r["k"] is not None) == [(1, "a"), (30, "c!")]
    assert tbl.delete_where(df, F.col("k") > 1).count() == 2


def test_deletes_and_updates_rewrite_only_matching_partitions(spark, workdir):
    table = f"{_db(spark, workdir)}.items"
    rows = spark.range(40).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("part"), F.lit("old").alias("text"))
    tbl.create_table_as(rows, table, partition_by=["part"])

    def files():
        spark.catalog.refreshTable(table)
        found = {}
        for part, name in spark.table(table).select("part", F.input_file_name()).distinct().collect():
            found.setdefault(part, set()).add(name)
        return found

    before = files()
    assert tbl.delete_rows(spark, table, F.col("id").isin(1, 5)) == 1
    after = files()
    assert after[1] != before.pop(1) and {k: v for k, v in after.items() if k != 1} == before
    assert tbl.update_rows(spark, table, F.col("id") < 4, {"text": F.lit("new")}) == 3  # 1 is gone
    assert files()[1] == after[1]
    assert tbl.delete_rows(spark, table, (F.col("part") == 2) | F.col("part").isNull()) == 2  # whole partitions
    spark.catalog.refreshTable(table)
    assert {tuple(r) for r in spark.table(table).collect()} == {(i, "new" if i < 4 else "old", i % 4) for i in range(40) if i % 4 in (1, 3) and i not in (1, 5)}
    assert tbl.delete_rows(spark, table, F.col("id") > 99) == 0
    with pytest.raises(ValueError, match="partition columns"):
        tbl.update_rows(spark, table, F.col("id") > 0, {"part": F.lit(1)})


def test_an_added_column_is_null_in_old_rows(spark, workdir):
    table = f"{_db(spark, workdir)}.people"
    tbl.create_table_as(spark.createDataFrame([(1, "a")], "id long, name string"), table)
    tbl.add_columns(spark, table, [tbl.ColumnSpec("phone", "decimal(14,1)", comment="It's new")])
    spark.createDataFrame([(2, "b", 7)], "id long, name string, phone int").write.insertInto(table)
    assert sorted((r["id"], r["name"], r["phone"] and int(r["phone"])) for r in spark.table(table).collect()) == [(1, "a", None), (2, "b", 7)]
    assert tbl.describe_columns(spark, table).where("column_name = 'phone'").first()["column_comment"] == "It's new"


def test_bucket_count_follows_the_source(spark, tables, workdir):
    from larkspur.plans import products
    from larkspur.sources.files import folder_bytes, table_path
    source, counts = table_path(tables, "products"), []
    for wanted in (1, 5):
        db = _db(spark, f"{workdir}/{wanted}")
        detail, _ = products.shred_job(spark, source, db, bucket_bytes=folder_bytes(spark, source) // wanted + 1)
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {detail}").where("col_name = 'Num Buckets'").first()["data_type"]
        counts.append(int(found))
    assert counts[0] == 1 and counts[1] == 5


def test_job_reports_match_counts(spark, duck, tables, workdir):
    from larkspur.plans import products, wiki
    from larkspur.sources.files import table_path
    report = wiki.filter_edits_job(spark, table_path(tables, "wiki_edits"), f"{workdir}/kept", fmt="parquet")
    total, kept = duck.sql(
        "SELECT count(*), count(*) FILTER (WHERE isRobot = false AND countryName = 'United States') FROM wiki_edits"
    ).fetchall()[0]
    assert report == {"input_rows": total, "kept_rows": kept}
    name = unique_name("items")
    tbl.create_table_as(spark.read.parquet(table_path(tables, "order_items")), name, location=f"{workdir}/v1")
    report = products.delete_unshipped_job(spark, name, f"{workdir}/v2")
    before, after = duck.sql("SELECT count(*), count(shipment_id) FROM order_items").fetchall()[0]
    assert report == {"rows_before": before, "rows_after": after} and spark.table(name).count() == after
