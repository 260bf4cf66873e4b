"""Taxi trip records: shared trips via SQL over a view, zone-hour activity
and approximate fare quantiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators.relational import run_sql
from larkspur.session import scratch_path, unique_name
from larkspur.sources.files import read_parquet, table_path, write_parquet

log = logging.getLogger(__name__)

SHARED_TRIPS_QUERY = """
SELECT VendorID, tpep_pickup_datetime, passenger_count
FROM {view}
WHERE total_amount > :min_total AND passenger_count > :min_riders
"""


def shared_trips(df: DataFrame, min_total: float = 1, min_riders: int = 2) -> DataFrame:
    """Trips above ``min_total`` dollars with more than ``min_riders`` passengers (SQL)."""
    view = unique_name("trips")
    trips = run_sql(df.sparkSession, SHARED_TRIPS_QUERY.format(view=view),
                    {"min_total": min_total, "min_riders": min_riders}, **{view: df})
    # The result is already analysed, so the one-off view can go.
    df.sparkSession.catalog.dropTempView(view)
    return trips


def shared_trips_job(spark: SparkSession, source: str, target: str,
                     min_total: float = 1, min_riders: int = 2) -> dict[str, object]:
    """Write shared trips as Parquet, then read the output back and report it."""
    write_parquet(shared_trips(read_parquet(spark, source), min_total, min_riders), target)
    out = spark.read.parquet(target)
    report = {"schema": out.schema.simpleString(), "rows": out.count()}
    log.info("shared trips: %s", report)
    return report


def taxi_shared_trips(spark: SparkSession, tables: str) -> DataFrame:
    target = scratch_path(spark, "taxi-shared-trips")
    shared_trips_job(spark, table_path(tables, "taxi_trips"), target)
    return spark.read.parquet(target)


def daily_peaks(df: DataFrame) -> DataFrame:
    """The largest number of trips that each vendor had under way at once on each day, and when it was first reached.

    A trip counts from its pickup up to its dropoff. It is cut at midnight,
    so a day is added up by itself, from one row for each moment at which the
    number changes.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    last = (dropoff - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    parts = df.where(dropoff > pickup).select("VendorID", pickup.alias("pickup"), dropoff.alias("dropoff"), F.explode(F.sequence(pickup.cast("date"), last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup", midnight).alias("moment"), F.lit(1).alias("change"))
    ends = F.struct(F.when(F.col("dropoff").cast("date") == F.col("day"), F.col("dropoff")).alias("moment"), F.lit(-1).alias("change"))
    changes = (parts.select("VendorID", "day", F.inline(F.array(begins, ends))).where("moment is not null")
               .groupBy("VendorID", "day", "moment").agg(F.sum("change").alias("change")))
    under_way = F.sum("change").over(Window.partitionBy("VendorID", "day").orderBy("moment"))
    best = changes.withColumn("trips", under_way).groupBy("VendorID", "day").agg(F.min(F.struct((-F.col("trips")).alias("least"), "moment")).alias("best"))
    return best.select("VendorID", "day", (-F.col("best.least")).alias("peak_trips"), F.col("best.moment").alias("peak_at"))


def taxi_vendor_daily_peak(spark: SparkSession, tables: str) -> DataFrame:
    return daily_peaks(read_parquet(spark, table_path(tables, "taxi_trips")))


def zone_hourly_trips(df: DataFrame) -> DataFrame:
    """Trips, revenue and mean passengers per pickup zone and pickup hour."""
    ts = F.col("tpep_pickup_datetime")
    # Field arithmetic on the zone-less timestamp keeps the result zone-less.
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return (df.groupBy("PULocationID", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("passenger_count").alias("mean_passengers")))


def taxi_zone_hourly_trips(spark: SparkSession, tables: str) -> DataFrame:
    return zone_hourly_trips(read_parquet(spark, table_path(tables, "taxi_trips")))


def total_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``total_amount`` per vendor.

    The rank error is at most ``1 / accuracy`` of the group size, and values
    come from the data (no interpolation); sketches merge map-side.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return df.groupBy("VendorID").agg(q.alias("q")).select(
        "VendorID", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def taxi_total_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return total_quantiles(read_parquet(spark, table_path(tables, "taxi_trips")))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the queries return.

SHARED_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime, passenger_count FROM taxi_trips
WHERE total_amount > 1 AND passenger_count > 2"""

ZONE_HOURLY_TRIPS_SQL = """
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips,
       sum(total_amount) AS revenue, avg(passenger_count) AS mean_passengers
FROM taxi_trips GROUP BY ALL"""

VENDOR_DAILY_PEAK_SQL = """
WITH parts AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
         unnest(generate_series(date_trunc('day', tpep_pickup_datetime)::TIMESTAMP, tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), changes AS (
  SELECT VendorID, day, greatest(pickup, day) AS moment, 1 AS change FROM parts
  UNION ALL SELECT VendorID, day, dropoff, -1 FROM parts WHERE dropoff < day + INTERVAL 1 DAY
), counts AS (
  SELECT VendorID, day, moment, sum(sum(change)) OVER (PARTITION BY VendorID, day ORDER BY moment) AS trips FROM changes GROUP BY VendorID, day, moment
)
SELECT DISTINCT ON (VendorID, day) VendorID, CAST(day AS DATE) AS day, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at
FROM counts ORDER BY VendorID, day, trips DESC, moment"""
