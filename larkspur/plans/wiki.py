"""Wiki edit events (JSON lines): filtered extracts, totals, per-channel and
per-hour activity, and approximate distinct editors."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions import floor_time
from larkspur.operators.relational import count_by
from larkspur.session import scratch_path
from larkspur.sources.files import read_json, read_parquet, table_path, write_parquet

log = logging.getLogger(__name__)

# Field order and types of an edit event.
EDIT_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("cityName", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("countryIsoCode", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("isAnonymous", T.BooleanType()),
    T.StructField("isMinor", T.BooleanType()),
    T.StructField("isNew", T.BooleanType()),
    T.StructField("isRobot", T.BooleanType()),
    T.StructField("isUnpatrolled", T.BooleanType()),
    T.StructField("metroCode", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("regionIsoCode", T.StringType()),
    T.StructField("regionName", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("added", T.LongType()),
    T.StructField("deleted", T.LongType()),
])
DEFAULT_COUNTRY = "United States"


def read_edits(spark: SparkSession, path: str, fmt: str = "json", schema: T.StructType | None = None) -> DataFrame:
    """Edit events in their usual field order.

    JSON lines are read with the schema inferred (types come from the data;
    inference is a full extra pass, which ``schema=EDIT_SCHEMA`` skips); a
    field absent from every line is added as NULL of its usual type.
    """
    df = read_json(spark, path, schema=schema) if fmt == "json" else read_parquet(spark, path)
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in EDIT_SCHEMA.fields]
    extra = [c for c in df.columns if c not in EDIT_SCHEMA.fieldNames()]
    return df.select(*cols, *extra)


def kept_edit(country: str) -> Column:
    """Non-robot (NULL is not false) edits from ``country``, compared exactly."""
    return F.coalesce((F.col("isRobot") == F.lit(False)) & (F.col("countryName") == F.lit(country)), F.lit(False))


def filter_edits_job(spark: SparkSession, source: str, target: str, country: str = DEFAULT_COUNTRY,
                     fmt: str = "json", schema: T.StructType | None = None) -> dict[str, int]:
    """Write the kept edits of ``country`` as Parquet, overwriting ``target``; report counts.

    Both counts are observed while the write runs, so reporting them costs no
    extra pass over the input.
    """
    edits = read_edits(spark, source, fmt, schema)
    counts = Observation("edit_counts")
    observed = edits.observe(counts, F.count(F.lit(1)).alias("input_rows"),
                             F.count_if(kept_edit(country)).alias("kept_rows"))
    write_parquet(observed.where(kept_edit(country)), target)
    report = {k: int(v) for k, v in counts.get.items()}
    log.info("filtered edits: %s", report)
    return report


def edit_totals(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """All edits and the kept edits of ``country``, counted in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_edits"),
                  F.count_if(kept_edit(country)).alias("kept_edits"))


def wiki_edit_totals(spark: SparkSession, tables: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return edit_totals(read_parquet(spark, table_path(tables, "wiki_edits")), country)


def channel_counts(df: DataFrame) -> DataFrame:
    """Edits per channel; a NULL channel forms its own group."""
    return count_by(df, "channel")


def channel_counts_job(spark: SparkSession, source: str, target: str, fmt: str = "json") -> dict[str, int]:
    """Write edits per channel as Parquet, overwriting ``target``; report the group count."""
    write_parquet(channel_counts(read_edits(spark, source, fmt)), target)
    report = {"groups": spark.read.parquet(target).count()}
    log.info("channel counts: %s", report)
    return report


def wiki_channel_counts(spark: SparkSession, tables: str) -> DataFrame:
    target = scratch_path(spark, "wiki-channel-counts")
    channel_counts_job(spark, table_path(tables, "wiki_edits"), target, fmt="parquet")
    return spark.read.parquet(target)


def editing_sessions(df: DataFrame, max_break_seconds: int = 1800) -> DataFrame:
    """Each user's edits in sessions that end after ``max_break_seconds`` without an edit.

    Edits in one slot of that length belong together, so sessions are built
    from one row for each user and slot, however many edits that holds.
    """
    width = max_break_seconds * 1_000_000
    time = F.try_to_timestamp("time", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    timed = df.select("user", "page", "delta", time.alias("at")).where("at is not null").withColumn("slot", F.floor(F.unix_micros("at") / width))
    slots = timed.groupBy("user", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("delta").alias("change"))
    order = Window.partitionBy("user").orderBy("slot")
    begins = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > width, F.lit(True))
    slots = slots.withColumn("begins", begins).withColumn("session", F.sum(F.col("begins").cast("int")).over(order))
    pages = (timed.select("user", "slot", "page").distinct().join(slots.select("user", "slot", "session"), ["user", "slot"])
             .groupBy("user", "session").agg(F.count_distinct("page").alias("pages")))
    sessions = slots.groupBy("user", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                                                    F.sum("n").alias("edits"), F.sum("change").alias("delta"))
    return sessions.join(pages, ["user", "session"]).select("user", "session_start", "session_end", "edits", "pages", "delta")


def wiki_editing_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return editing_sessions(read_parquet(spark, table_path(tables, "wiki_edits")))


def hourly_channel_edits(df: DataFrame) -> DataFrame:
    """Edits, characters added and deleted per channel and UTC hour of the event time."""
    ts = F.col("time").try_cast("timestamp")
    return (df.where(ts.isNotNull())
            .groupBy("channel", floor_time(ts, 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("edits"), F.sum("added").alias("added"),
                 F.sum("deleted").alias("deleted")))


def wiki_hourly_channel_edits(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_channel_edits(read_parquet(spark, table_path(tables, "wiki_edits")))


def distinct_editors(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per channel (HyperLogLog++, relative std. error ``rsd``).

    Sketches merge map-side, so a channel holding most edits costs no more
    than the others; at rsd 0.01 a 5% error is five standard errors away.
    """
    return df.groupBy("channel").agg(F.approx_count_distinct("user", rsd).cast("bigint").alias("editors_estimate"))


def wiki_channel_distinct_editors_approx(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_editors(read_parquet(spark, table_path(tables, "wiki_edits")))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the queries return.

FILTERED_EDITS_SQL = "SELECT * FROM wiki_edits WHERE isRobot = false AND countryName = 'United States'"

EDIT_TOTALS_SQL = """
SELECT count(*) AS total_edits,
       count(*) FILTER (WHERE isRobot = false AND countryName = 'United States') AS kept_edits
FROM wiki_edits"""

CHANNEL_COUNTS_SQL = "SELECT channel, count(*) AS count FROM wiki_edits GROUP BY channel"

HOURLY_CHANNEL_EDITS_SQL = """
SELECT channel, date_trunc('hour', timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ))) AS hour,
       count(*) AS edits, sum(added) AS added, sum(deleted) AS deleted
FROM wiki_edits WHERE TRY_CAST(time AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL"""

EDITING_SESSIONS_SQL = """
WITH timed AS (
  SELECT "user", page, delta, timezone('UTC', TRY_CAST(time AS TIMESTAMPTZ)) AS moment FROM wiki_edits WHERE TRY_CAST(time AS TIMESTAMPTZ) IS NOT NULL
), marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY "user" ORDER BY moment) > INTERVAL 30 MINUTE, true) AS begins FROM timed
), numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY "user" ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT "user", min(moment) AS session_start, max(moment) AS session_end, count(*) AS edits, count(DISTINCT page) AS pages, CAST(sum(delta) AS BIGINT) AS delta
FROM numbered GROUP BY "user", session"""
