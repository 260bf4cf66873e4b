"""Business directory and reviews: the category dictionary and bridge
table, flattened business records, review calendar columns and per-category,
per-month and top-k review statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import date_parts, split_list, trim_space
from larkspur.operators import tables as tbl
from larkspur.operators.nested import flatten
from larkspur.operators.ranking import number_rows
from larkspur.operators.relational import cached, distinct_of, first_n, word_count
from larkspur.session import scratch_path, unique_name
from larkspur.sources.files import read_parquet, table_path

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def read_businesses(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "businesses"))


def read_reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "reviews"))


def category_labels(categories: Column | str = "categories") -> Column:
    """Distinct labels of a comma-separated list: pieces trimmed, empty pieces dropped."""
    c = F.col(categories) if isinstance(categories, str) else categories
    pieces = F.transform(split_list(c, ","), lambda p: trim_space(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def business_labels(businesses: DataFrame) -> DataFrame:
    """One (business_id, category) row per distinct label of each business."""
    return businesses.select("business_id", F.explode(category_labels()).alias("category"))


def category_dictionary(labels: DataFrame) -> DataFrame:
    """Every distinct label numbered 1..n in code-point order (ids are stable for one input)."""
    distinct = distinct_of(labels, F.col("category"), "category")
    numbered = number_rows(distinct, [F.col("category").asc()], out="category_id")
    return numbered.select(F.col("category_id").cast("int"), "category")


def category_bridge(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Business-to-category ids; a label missing from the dictionary fails the job.

    Adaptive execution splits the partition of a label that most businesses share.
    """
    joined = labels.join(dictionary, "category", "left")
    missing = F.raise_error(F.concat(F.lit("label missing from the category dictionary: "), F.col("category")))
    checked = F.when(F.col("category_id").isNull(), missing.cast("int")).otherwise(F.col("category_id"))
    return joined.select("business_id", checked.alias("category_id"))


def category_tables_job(spark: SparkSession, source: str, database: str) -> tuple[str, str]:
    """Save the dictionary and the bridge table (explicit overwrite), from one cached label table."""
    businesses = read_parquet(spark, source)
    with cached(business_labels(businesses)) as labels:
        dictionary_table = tbl.create_table_as(category_dictionary(labels), f"{database}.category_dictionary",
                                               mode="overwrite")
        bridge_table = tbl.create_table_as(category_bridge(labels, spark.table(dictionary_table)),
                                           f"{database}.business_category", mode="overwrite")
    return dictionary_table, bridge_table


def _database(spark: SparkSession) -> str:
    name = unique_name("directory")
    return tbl.create_database(spark, name, scratch_path(spark, name))


def business_category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    dictionary, _ = category_tables_job(spark, table_path(tables, "businesses"), _database(spark))
    return spark.table(dictionary)


def business_category_bridge(spark: SparkSession, tables: str) -> DataFrame:
    _, bridge = category_tables_job(spark, table_path(tables, "businesses"), _database(spark))
    return spark.table(bridge)


def flatten_businesses(businesses: DataFrame) -> DataFrame:
    """Struct fields become parent_child columns in place; a NULL struct gives NULLs."""
    return flatten(businesses)


def business_flatten(spark: SparkSession, tables: str) -> DataFrame:
    return flatten_businesses(read_businesses(spark, tables))


def review_calendar(reviews: DataFrame) -> DataFrame:
    """Year, month, day, month name, weekday and ISO week from the date text's first 10 characters."""
    day = F.try_to_timestamp(F.substring("date", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    parts = date_parts(day)
    return reviews.select(*REVIEW_COLUMNS, *[c.alias(n) for n, c in parts.items()])


def review_calendar_query(spark: SparkSession, tables: str) -> DataFrame:
    table = tbl.create_table_as(review_calendar(read_reviews(spark, tables)),
                                f"{_database(spark)}.review_calendar", mode="overwrite")
    return spark.table(table)


def review_categories(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each review once per distinct label of its business."""
    joined = reviews.select("review_id", "business_id", "stars").join(business_labels(businesses), "business_id")
    return joined.select("review_id", "business_id", "category", "stars")


def review_category_join(spark: SparkSession, tables: str) -> DataFrame:
    return review_categories(read_reviews(spark, tables), read_businesses(spark, tables))


def review_category_ids(reviews: DataFrame, bridge: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Reviews joined to the bridge table, then to the dictionary: one row per review and category.

    Adaptive execution broadcasts a side that is small in bytes and splits the
    partitions of hot keys (a business with many reviews, a label with many
    businesses).
    """
    with_ids = reviews.select("review_id", "business_id", "stars").join(bridge, "business_id")
    named = with_ids.join(dictionary, "category_id")
    return named.select("review_id", "business_id", "category_id", "category", "stars")


def review_category_ids_query(spark: SparkSession, tables: str) -> DataFrame:
    dictionary, bridge = category_tables_job(spark, table_path(tables, "businesses"), _database(spark))
    return review_category_ids(read_reviews(spark, tables), spark.table(bridge), spark.table(dictionary))


def category_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews and mean stars per category.

    Reviews are first reduced to one (count, star sum) row per business, so
    a business holding a large share of all reviews is one row before the
    join; the join then fans each business out to its labels.
    """
    per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    joined = per_business.join(business_labels(businesses), "business_id")
    return (joined.groupBy("category")
            .agg(F.sum("n").alias("review_count"), (F.sum("s") / F.sum("n")).alias("avg_stars")))


def category_review_stars(spark: SparkSession, tables: str) -> DataFrame:
    return category_stars(read_reviews(spark, tables), read_businesses(spark, tables))


def monthly_business_stars(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per business and yyyy-MM month."""
    return (reviews.groupBy("business_id", F.substring("date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def review_monthly_business_stars(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_business_stars(read_reviews(spark, tables))


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most review rows (ties by id)."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    return first_n(counts, k, [F.col("reviews").desc(), F.col("business_id").asc()])


def review_top_businesses(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return top_businesses(read_reviews(spark, tables), k)


def review_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return word_count(read_reviews(spark, tables), "text")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the queries return.

_LABELS = """
WITH labels AS (
  SELECT DISTINCT business_id, trim(piece) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM businesses)
  WHERE trim(piece) <> ''
)"""

CATEGORY_DICTIONARY_SQL = _LABELS + """
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_id, category
FROM (SELECT DISTINCT category FROM labels)"""

CATEGORY_BRIDGE_SQL = _LABELS + """,
dictionary AS (SELECT row_number() OVER (ORDER BY category) AS category_id, category
               FROM (SELECT DISTINCT category FROM labels))
SELECT l.business_id, CAST(d.category_id AS INTEGER) AS category_id FROM labels l JOIN dictionary d USING (category)"""

REVIEW_CALENDAR_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       monthname(d) AS month_name, dayname(d) AS weekday, CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT *, CAST(TRY_STRPTIME(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM reviews)"""

BUSINESS_FLATTEN_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
       attributes.BusinessAcceptsCreditCards AS attributes_BusinessAcceptsCreditCards,
       attributes.WiFi AS attributes_WiFi,
       attributes.RestaurantsPriceRange2 AS attributes_RestaurantsPriceRange2,
       attributes.Ambience AS attributes_Ambience,
       categories,
       hours.Monday AS hours_Monday, hours.Tuesday AS hours_Tuesday, hours.Wednesday AS hours_Wednesday,
       hours.Thursday AS hours_Thursday, hours.Friday AS hours_Friday, hours.Saturday AS hours_Saturday,
       hours.Sunday AS hours_Sunday
FROM businesses"""

REVIEW_CATEGORY_JOIN_SQL = _LABELS + """
SELECT r.review_id, r.business_id, l.category, r.stars FROM reviews r JOIN labels l USING (business_id)"""

CATEGORY_REVIEW_STARS_SQL = _LABELS + """
SELECT l.category, count(*) AS review_count, avg(r.stars) AS avg_stars
FROM reviews r JOIN labels l USING (business_id) GROUP BY l.category"""

MONTHLY_BUSINESS_STARS_SQL = """
SELECT business_id, substr(date, 1, 7) AS month, count(*) AS reviews, avg(stars) AS avg_stars
FROM reviews GROUP BY ALL"""

TOP_BUSINESSES_SQL = """
SELECT business_id, count(*) AS reviews FROM reviews GROUP BY business_id
ORDER BY reviews DESC, business_id ASC LIMIT 10"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM reviews WHERE text IS NOT NULL)
GROUP BY word"""

REVIEW_CATEGORY_IDS_SQL = _LABELS + """,
dictionary AS (SELECT row_number() OVER (ORDER BY category) AS category_id, category
               FROM (SELECT DISTINCT category FROM labels))
SELECT r.review_id, r.business_id, CAST(d.category_id AS INTEGER) AS category_id, d.category, r.stars
FROM reviews r JOIN labels l USING (business_id) JOIN dictionary d USING (category)"""
