"""Product catalogue with a JSON document per product, and order lines.

Documents are parsed once per job with an explicit schema; a NULL, cut-off
or non-object document reads as NULL everywhere. Per-product review
statistics use array functions on the parsed document, so they need no
shuffle at all.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators import tables as tbl
from larkspur.operators.nested import element, flatten, json_rows, parse_json_object
from larkspur.session import scratch_path, unique_name
from larkspur.sources.files import folder_bytes, read_json, read_parquet, table_path

log = logging.getLogger(__name__)

# Compressed bytes of products behind each bucket of the saved tables.
BUCKET_BYTES = 32 << 20
REVIEW = T.StructType([T.StructField("rating", T.IntegerType()), T.StructField("review", T.StringType())])
# Sizes hold strings or numbers; as text they keep both (a number as its digits).
DETAILS_SCHEMA = T.StructType([
    T.StructField("colour", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("sizes", T.ArrayType(T.StringType())),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])
# The same document with ``sizes`` kept as compact JSON text.
DETAILS_TEXT_SCHEMA = T.StructType([
    T.StructField("colour", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("sizes", T.StringType()),
])
DETAIL_COLUMNS = ["product_id", "product_name", "unit_price", "colour", "gender", "brand", "description", "sizes"]


def read_products(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "products"))


def documents(products: DataFrame, schema: T.StructType = DETAILS_SCHEMA, keep: Sequence[str] = ("product_id",)) -> DataFrame:
    """The kept columns and the parsed document ``d``; later projections read its fields without parsing again."""
    return products.select(*keep, parse_json_object(F.col("product_details"), schema).alias("d"))


def details(products: DataFrame) -> DataFrame:
    """One row per product: its columns and the document's scalar fields, sizes as JSON text."""
    return documents(products, DETAILS_TEXT_SCHEMA, ["product_id", "product_name", "unit_price"]).select(*DETAIL_COLUMNS[:3], "d.*")


def ratings(products: DataFrame) -> DataFrame:
    """One row per review element of each document; products without reviews give none."""
    return json_rows(documents(products).select("product_id", "d.reviews"), "reviews", keep=["product_id"])


def first_review(products: DataFrame) -> DataFrame:
    """Fixed positions: the first review's rating and text and the first size."""
    first = element(F.col("d.reviews"), 0)
    return documents(products).select(
        "product_id", first.getField("rating").alias("first_rating"), first.getField("review").alias("first_review"),
        element(F.col("d.sizes"), 0).alias("first_size"))


def flatten_details(products: DataFrame) -> DataFrame:
    """Fully flattened documents: sizes x reviews rows per product, NULL for empty arrays."""
    return flatten(documents(products).select("product_id", "d.*"))


def rating_summary(products: DataFrame) -> DataFrame:
    """Review count and mean, lowest and highest rating per product, from the array itself."""
    reviews = F.col("d.reviews")
    rated = documents(products).select(
        "product_id", F.coalesce(F.size(F.when(reviews.isNotNull(), reviews)), F.lit(0)).cast("bigint").alias("review_count"),
        F.filter(F.transform(reviews, lambda r: r.getField("rating")), lambda x: x.isNotNull()).alias("rated"))
    total = F.aggregate("rated", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return rated.select("product_id", "review_count", F.when(F.size("rated") > 0, total / F.size("rated")).alias("avg_rating"),
                        F.array_min("rated").alias("min_rating"), F.array_max("rated").alias("max_rating"))


def shred_job(spark: SparkSession, source: str, database: str, bucket_bytes: int = BUCKET_BYTES) -> tuple[str, str]:
    """Save the detail and rating tables, both bucketed by product id.

    Bucketing lets later per-product aggregations and joins of the two
    tables read them without a shuffle, a task for each bucket. The number of
    buckets follows the size of the source, one for each ``bucket_bytes``.
    """
    buckets = folder_bytes(spark, source) // bucket_bytes + 1
    products = read_parquet(spark, source)
    detail_table, rating_table = f"{database}.product_details", f"{database}.product_ratings"
    tbl.create_table_as(details(products), detail_table, bucket_by=(buckets, "product_id"))
    tbl.create_table_as(ratings(products), rating_table, bucket_by=(buckets, "product_id"))
    return detail_table, rating_table


def ratings_report(detail: DataFrame, rating: DataFrame) -> DataFrame:
    """Every rating with its product's details; products without ratings once, with NULLs.

    This is ``detail LEFT JOIN rating``, computed as two parts that stay
    balanced when one product holds most ratings: ratings joined to their
    product's single detail row (adaptive execution splits hot products), plus
    the products no rating mentions (an anti join on distinct product ids).
    """
    rated = rating.join(detail, "product_id")
    unrated = (detail.join(rating.select("product_id").distinct(), "product_id", "left_anti")
               .withColumns({"rating": F.lit(None).cast("int"), "review": F.lit(None).cast("string")}))
    columns = [*DETAIL_COLUMNS, "rating", "review"]
    return rated.select(*columns).unionByName(unrated.select(*columns))


def _database(spark: SparkSession) -> str:
    name = unique_name("catalogue")
    return tbl.create_database(spark, name, scratch_path(spark, name))


def product_details_table(spark: SparkSession, tables: str) -> DataFrame:
    table = tbl.create_table_as(details(read_products(spark, tables)), f"{_database(spark)}.product_details")
    return spark.table(table).select(*DETAIL_COLUMNS)


def product_ratings_table(spark: SparkSession, tables: str) -> DataFrame:
    table = tbl.create_table_as(ratings(read_products(spark, tables)), f"{_database(spark)}.product_ratings")
    return spark.table(table).select("product_id", "rating", "review")


def product_ratings_report(spark: SparkSession, tables: str) -> DataFrame:
    detail, rating = shred_job(spark, table_path(tables, "products"), _database(spark))
    return ratings_report(spark.table(detail), spark.table(rating))


def product_first_review(spark: SparkSession, tables: str) -> DataFrame:
    return first_review(read_products(spark, tables))


def product_details_flatten(spark: SparkSession, tables: str) -> DataFrame:
    return flatten_details(read_products(spark, tables))


def product_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    return rating_summary(read_products(spark, tables))


# ------------------------------------------------------------- order lines

def read_order_items(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "order_items"))


def delete_unshipped_job(spark: SparkSession, table: str, snapshot: str) -> dict[str, int]:
    """Remove lines without a shipment from a saved table by writing a new snapshot and switching to it.

    The row counts before and after are observed during the rewrite itself.
    """
    counts = Observation("delete_counts")
    current = spark.table(table).observe(
        counts, F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("shipment_id").isNotNull()).alias("rows_after"))
    tbl.replace_table_rows(spark, table, tbl.delete_where(current, F.col("shipment_id").isNull()), snapshot)
    report = {k: int(v) for k, v in counts.get.items()}
    log.info("delete unshipped: %s", report)
    return report


def order_items_delete_unshipped(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "order-items")
    table = unique_name("order_items")
    tbl.create_table_as(read_order_items(spark, tables), table, location=f"{root}/v1")
    delete_unshipped_job(spark, table, f"{root}/v2")
    return spark.table(table)


def products_without_orders(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products on no order line (anti join on the distinct ordered product ids).

    Reducing the lines to distinct ids first collapses a product that holds
    most lines to one row before the shuffle.
    """
    ordered = items.select("product_id").distinct()
    return products.join(ordered, "product_id", "left_anti").select("product_id", "product_name", "unit_price")


def products_without_orders_query(spark: SparkSession, tables: str) -> DataFrame:
    return products_without_orders(read_products(spark, tables), read_order_items(spark, tables))


def lines_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a positive quantity, their product name and the exact line total.

    Adaptive execution broadcasts a small catalogue, and otherwise spreads a
    product that holds many lines over several tasks.
    """
    names = products.select("product_id", "product_name")
    joined = items.where(F.col("quantity") > 0).join(names, "product_id")
    return (joined
            .select("order_id", "line_item_id", "product_id", "product_name", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).alias("line_total")))


def order_lines_with_products(spark: SparkSession, tables: str) -> DataFrame:
    return lines_with_products(read_order_items(spark, tables), read_products(spark, tables))


def brand_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products, units and revenue sold, and mean rating of each brand; copies of an order line count once.

    Lines are reduced to one row for each product before they meet the
    catalogue, so a product that holds most lines costs a row for each task.
    """
    lines = items.groupBy("order_id", "line_item_id").agg(F.min(F.struct("product_id", "quantity", "unit_price")).alias("l")).select("l.*")
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    rated = documents(products).select("product_id", "d.brand", F.filter(F.transform("d.reviews", lambda r: r["rating"]), lambda x: x.isNotNull()).alias("rated"))
    total = F.aggregate("rated", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    each = rated.select("product_id", "brand", F.size("rated").alias("n"), total.alias("total")).join(sold, "product_id", "left")
    return each.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        F.try_divide(F.sum("total"), F.sum(F.when(F.col("n") > 0, F.col("n")))).alias("avg_rating"))


def brand_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    return brand_sales(read_products(spark, tables), read_order_items(spark, tables))


def import_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of multi-line JSON arrays, inferring the schema; absent fields are NULL."""
    df = read_json(spark, path, multiline=True)
    detail_fields = df.schema["details"].dataType.fieldNames() if "details" in df.columns else []
    pick = {f: (F.col("details").getField(f) if f in detail_fields else F.lit(None).cast("string")) for f in ("colour", "brand")}
    return df.select(F.col("product_id").cast("bigint"), F.col("product_name").cast("string"),
                     F.col("unit_price").cast("double"), pick["colour"].alias("colour"), pick["brand"].alias("brand"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the queries return.

_DOCS = """
WITH docs AS (
  SELECT p.* EXCLUDE (t), CASE WHEN json_type(t) = 'OBJECT' THEN t END AS d
  FROM (SELECT *, TRY_CAST(decode(product_details) AS JSON) AS t FROM products) p
)"""
_RATINGS = _DOCS + """,
ratings AS (
  SELECT product_id, CAST(json_extract(r, '$.rating') AS INTEGER) AS rating, json_extract_string(r, '$.review') AS review
  FROM (SELECT product_id, unnest(json_extract(d, '$.reviews[*]')) AS r FROM docs WHERE d IS NOT NULL)
)"""
_DETAIL_FIELDS = """
json_extract_string(d, '$.colour') AS colour, json_extract_string(d, '$.gender') AS gender,
json_extract_string(d, '$.brand') AS brand, json_extract_string(d, '$.description') AS description,
json_extract_string(d, '$.sizes') AS sizes"""

DETAILS_TABLE_SQL = _DOCS + f"""
SELECT product_id, product_name, unit_price, {_DETAIL_FIELDS} FROM docs"""

RATINGS_TABLE_SQL = _RATINGS + "\nSELECT product_id, rating, review FROM ratings"

RATINGS_REPORT_SQL = _RATINGS + f""",
details AS (SELECT product_id, product_name, unit_price, {_DETAIL_FIELDS} FROM docs)
SELECT d.*, r.rating, r.review FROM details d LEFT JOIN ratings r USING (product_id)"""

FIRST_REVIEW_SQL = _DOCS + """
SELECT product_id, CAST(json_extract(d, '$.reviews[0].rating') AS INTEGER) AS first_rating,
       json_extract_string(d, '$.reviews[0].review') AS first_review,
       json_extract_string(d, '$.sizes[0]') AS first_size
FROM docs"""

RATING_SUMMARY_SQL = _RATINGS + """
SELECT p.product_id, count(r.product_id) AS review_count, avg(r.rating) AS avg_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM products p LEFT JOIN ratings r USING (product_id) GROUP BY p.product_id"""

DETAILS_FLATTEN_SQL = _DOCS + """,
parts AS (
  SELECT product_id, d, json_extract_string(d, '$.sizes[*]') AS sizes, json_extract(d, '$.reviews[*]') AS reviews
  FROM docs
)
SELECT product_id, json_extract_string(d, '$.colour') AS colour, json_extract_string(d, '$.gender') AS gender,
       json_extract_string(d, '$.brand') AS brand, json_extract_string(d, '$.description') AS description,
       size AS sizes, CAST(json_extract(review, '$.rating') AS INTEGER) AS reviews_rating,
       json_extract_string(review, '$.review') AS reviews_review
FROM parts,
     unnest(CASE WHEN sizes IS NULL OR len(sizes) = 0 THEN [NULL::VARCHAR] ELSE sizes END) AS s(size),
     unnest(CASE WHEN reviews IS NULL OR len(reviews) = 0 THEN [NULL::JSON] ELSE reviews END) AS v(review)"""

DELETE_UNSHIPPED_SQL = "SELECT * FROM order_items WHERE shipment_id IS NOT NULL"

PRODUCTS_WITHOUT_ORDERS_SQL = """
SELECT product_id, product_name, unit_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items o WHERE o.product_id = p.product_id)"""

ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT o.order_id, o.line_item_id, o.product_id, p.product_name, o.quantity, o.unit_price,
       CAST(o.unit_price * o.quantity AS DECIMAL(21, 2)) AS line_total
FROM order_items o JOIN products p USING (product_id) WHERE o.quantity > 0"""

JSON_ARRAY_IMPORT_SQL = _DOCS + """
SELECT product_id, product_name, CAST(unit_price AS DOUBLE) AS unit_price,
       json_extract_string(d, '$.colour') AS colour, json_extract_string(d, '$.brand') AS brand
FROM docs"""

BRAND_SALES_SQL = _RATINGS + """,
lines AS (SELECT DISTINCT ON (order_id, line_item_id) * FROM order_items),
sold AS (SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) AS revenue FROM lines GROUP BY 1),
rated AS (SELECT product_id, sum(rating) AS total, count(rating) AS n FROM ratings GROUP BY 1)
SELECT json_extract_string(d, '$.brand') AS brand, count(*) AS products, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(31, 2)) AS revenue, CAST(sum(total) AS DOUBLE) / nullif(sum(n), 0) AS avg_rating
FROM docs LEFT JOIN sold USING (product_id) LEFT JOIN rated USING (product_id) GROUP BY 1"""
