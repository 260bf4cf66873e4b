"""Airline on-time rows landed from CSV (every column text).

Jobs: carrier counts from flat and Year-partitioned layouts, partitioned
CSV layouts (by year, by year and carrier, capped files, a fixed number of
write tasks), partition-pruned reads, CSV rewrites, route delay statistics,
month names, cancellation labels, top delays, and the message topic that
carries flight rows (publish, relay, per-carrier counts, reconciliation).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import decimal_number, month_name, whole_number
from larkspur.operators.layout import profile, resize
from larkspur.operators.relational import count_by
from larkspur.operators.tables import create_database, create_table_as, delete_rows, update_rows
from larkspur.session import scratch_path, unique_name
from larkspur.sources import messages as msg
from larkspur.sources.files import (
    read_csv,
    read_parquet,
    read_partitioned,
    string_schema,
    table_path,
    watch_line_breaks,
    write_csv,
    write_parquet,
    write_partitioned,
)
from larkspur.sources.jdbc import read_jdbc, read_jdbc_query, write_jdbc

log = logging.getLogger(__name__)

FLIGHT_COLUMNS = [
    "id", "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline",
    "Origin", "OriginCityName", "OriginState", "Dest", "DestCityName", "DestState",
    "CRSDepTime", "DepTime", "DepDelay", "ArrTime", "ArrDelay",
    "Cancelled", "CancellationCode", "Diverted", "Distance",
]
FLIGHT_SCHEMA = string_schema(FLIGHT_COLUMNS)
MESSAGE_FIELDS = ["id", "Year", "Reporting_Airline"]
FLIGHT_TOPIC = "airline-flights"

# Cancellation codes and their labels.
CANCELLATION_CODES = [
    ("A", "Carrier"),
    ("B", "Weather"),
    ("C", "National Air System"),
    ("D", "Security"),
]


def read_flights(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, "flights"))


def flight_year(col: str = "Year") -> Column:
    """The year as an int when the text, trimmed, is a whole number; else NULL."""
    return whole_number(col, "int")


# ---------------------------------------------------------------- counting

def carrier_counts(df: DataFrame, since: int) -> DataFrame:
    """Flights per carrier (taken as is) from year ``since`` on, sorted by carrier."""
    return (df.where(flight_year() >= since)
            .groupBy("Reporting_Airline").agg(F.count(F.lit(1)).alias("total_flights"))
            .orderBy("Reporting_Airline"))


def assert_same_rows(left: DataFrame, right: DataFrame, what: str) -> None:
    """Fail unless two small results hold the same rows (as bags)."""
    diff = left.exceptAll(right).unionByName(right.exceptAll(left)).limit(1).count()
    if diff:
        raise AssertionError(f"{what}: results differ")


def carrier_counts_since_year(spark: SparkSession, tables: str, since: int = 2005) -> DataFrame:
    """Carrier counts from the flat table and from a Year-partitioned CSV copy; they must agree."""
    flights = read_flights(spark, tables)
    layout = scratch_path(spark, "flights-by-year")
    write_year_layout(flights, layout)
    flat = carrier_counts(flights, since)
    partitioned = carrier_counts(read_layout(spark, layout), since)
    assert_same_rows(flat, partitioned, "flat and Year-partitioned carrier counts")
    return flat


def route_delay_stats(df: DataFrame) -> DataFrame:
    """Yearly flights, cancellations and delay statistics per (Origin, Dest)."""
    dep, arr = decimal_number("DepDelay"), decimal_number("ArrDelay")
    return (df.where(flight_year().isNotNull())
            .groupBy("Origin", "Dest", flight_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("Cancelled") == "1.00").alias("cancelled"),
                 F.avg(dep).alias("avg_dep_delay"),
                 F.avg(arr).alias("avg_arr_delay"),
                 F.max(dep).alias("max_dep_delay")))


def flight_route_delay_stats(spark: SparkSession, tables: str) -> DataFrame:
    return route_delay_stats(read_flights(spark, tables))


def month_names(df: DataFrame) -> DataFrame:
    """Flights per raw Month value with its full month name (others -> 'January')."""
    counts = count_by(df, "Month", name="flights")
    return counts.select("Month", month_name(whole_number("Month")).alias("month_name"), "flights")


def flight_month_names(spark: SparkSession, tables: str) -> DataFrame:
    return month_names(read_flights(spark, tables))


def cancellation_labels(df: DataFrame) -> DataFrame:
    """Cancelled flights per code, labelled from the small inline code table."""
    spark = df.sparkSession
    codes = spark.createDataFrame(CANCELLATION_CODES, "CancellationCode string, label string")
    counts = (df.where(F.col("Cancelled") == "1.00")
              .groupBy("CancellationCode").agg(F.count(F.lit(1)).alias("cancelled_flights")))
    # The code table has a fixed four rows, so broadcasting it is always safe.
    return counts.join(F.broadcast(codes), "CancellationCode").select(
        "CancellationCode", "label", "cancelled_flights")


def flight_cancellation_labels(spark: SparkSession, tables: str) -> DataFrame:
    return cancellation_labels(read_flights(spark, tables))


def top_departure_delays(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the longest parsable departure delay (ties: id, then all columns)."""
    dep = decimal_number("DepDelay")
    others = [c for c in FLIGHT_COLUMNS if c != "id"]
    ranked = df.withColumn("dep_delay", dep).where(F.col("dep_delay").isNotNull())
    order = [F.col("dep_delay").desc(), whole_number("id").asc(), F.col("id").asc()] + [F.col(c).asc() for c in others]
    return ranked.orderBy(*order).limit(k).select(*FLIGHT_COLUMNS, "dep_delay")


def flight_top_departure_delays(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return top_departure_delays(read_flights(spark, tables), k)


# ------------------------------------------------------------- clean table

CLEAN_SCHEMA = ("id string, flight_date date, carrier string, origin string, dest string, dep_delay double, arr_delay double, "
                "distance double, cancelled boolean, year int")


def plain_number(name: str) -> Column:
    """Digits with an optional minus and decimal part, between spaces, as a double; else NULL."""
    text = F.trim(name)
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))


def flight_date() -> Column:
    """The date of a row, where it is a real one written yyyy-MM-dd."""
    return F.when(F.col("FlightDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("FlightDate").try_cast("date"))


def clean_flights(df: DataFrame) -> DataFrame:
    """One typed row for each id among the rows with a real date; copies of a flight fall together map-side."""
    code = plain_number("Cancelled")
    typed = df.where(flight_date().isNotNull()).select(
        "id", flight_date().alias("flight_date"), *[F.trim(c).alias(n) for c, n in (("Reporting_Airline", "carrier"), ("Origin", "origin"), ("Dest", "dest"))],
        *[plain_number(c).alias(n) for c, n in (("DepDelay", "dep_delay"), ("ArrDelay", "arr_delay"), ("Distance", "distance"))],
        F.when(code == 1, F.lit(True)).when(code == 0, F.lit(False)).alias("cancelled"), F.year(flight_date()).alias("year"))
    return typed.groupBy("id").agg(F.min(F.struct(*[c for c in typed.columns if c != "id"])).alias("f")).select("id", "f.*")


def clean_load_job(spark: SparkSession, source: str, target: str, rejected: str) -> None:
    """Write the clean table, a folder for each year, and set rows without a real date aside unchanged; a rerun replaces both."""
    flights = read_parquet(spark, source)
    write_parquet(clean_flights(flights), target, partition_by=["year"], layout="balanced")
    write_parquet(flights.where(flight_date().isNull()), rejected)


def _clean_table(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "clean-flights")
    clean_load_job(spark, table_path(tables, "flights"), f"{root}/flights", f"{root}/rejected")
    return read_partitioned(spark, f"{root}/flights", CLEAN_SCHEMA, fmt="parquet")


def flight_clean_load(spark: SparkSession, tables: str) -> DataFrame:
    return _clean_table(spark, tables).select("id", "flight_date", "year", "carrier", "origin", "dest", "dep_delay", "arr_delay", "distance", "cancelled")


def punctuality(clean: DataFrame, max_delay: float = 15) -> DataFrame:
    """Each carrier's share of flights on time by month, its place that month, and its share a year before."""
    monthly = (clean.groupBy("carrier", F.trunc("flight_date", "month").alias("start"))
               .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_delay") < max_delay).alias("on_time"))
               .withColumn("on_time_share", F.col("on_time") / F.col("flights")))
    before = monthly.select("carrier", F.add_months("start", 12).alias("start"), F.col("on_time_share").alias("share_year_before"))
    # A month has one row for each carrier.
    place = F.rank().over(Window.partitionBy("start").orderBy(F.desc("on_time_share")))
    return (monthly.withColumn("place", place).join(before, ["carrier", "start"], "left")
            .select("carrier", F.date_format("start", "yyyy-MM").alias("month"), "flights", "on_time", "on_time_share", "place", "share_year_before"))


def carrier_punctuality_report(spark: SparkSession, tables: str) -> DataFrame:
    return punctuality(_clean_table(spark, tables))


# ----------------------------------------------------------------- layouts

def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Row and column counts of headered CSV read with every column as text."""
    return profile(read_csv(spark, path))


def write_year_layout(df: DataFrame, path: str, by: tuple[str, ...] = ("Year",),
                      max_rows: int | None = None, tasks: int | None = None) -> None:
    """Headered CSV in ``col=value`` directories, overwriting ``path``."""
    write_partitioned(df.select(*FLIGHT_COLUMNS), path, by=by, fmt="csv",
                      max_rows=max_rows, tasks=tasks)


def read_layout(spark: SparkSession, path: str, where: Column | None = None, multiline: bool = True) -> DataFrame:
    """Read a partitioned flight layout back; partition values stay text."""
    return read_partitioned(spark, path, FLIGHT_SCHEMA, fmt="csv", where=where, multiline=multiline).select(*FLIGHT_COLUMNS)


def _layout_round_trip(spark: SparkSession, tables: str, name: str, **kwargs) -> DataFrame:
    path = scratch_path(spark, name)
    write_year_layout(read_flights(spark, tables), path, **kwargs)
    return read_layout(spark, path)


def flight_year_partitions(spark: SparkSession, tables: str) -> DataFrame:
    return _layout_round_trip(spark, tables, "flights-by-year")


def flight_year_carrier_partitions(spark: SparkSession, tables: str) -> DataFrame:
    return _layout_round_trip(spark, tables, "flights-by-year-carrier", by=("Year", "Reporting_Airline"))


def flight_capped_files(spark: SparkSession, tables: str, max_rows: int = 2) -> DataFrame:
    return _layout_round_trip(spark, tables, "flights-capped", max_rows=max_rows)


def flight_repartitioned_write(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    path = scratch_path(spark, "flights-n-tasks")
    watched, line_breaks = watch_line_breaks(read_flights(spark, tables))
    write_year_layout(watched, path, tasks=n)
    # A year's files grow with the year, as there are n at most.
    return read_layout(spark, path, multiline=line_breaks())


def read_year(spark: SparkSession, path: str, year: str) -> DataFrame:
    """Rows of one Year directory only: the filter prunes every other directory."""
    return read_layout(spark, path, where=F.col("Year") == F.lit(year))


def flight_year_partition_read(spark: SparkSession, tables: str, year: str = "2016") -> DataFrame:
    path = scratch_path(spark, "flights-by-year")
    write_year_layout(read_flights(spark, tables), path)
    return read_year(spark, path, year)


def correct_saved_flights(spark: SparkSession, table: str) -> dict[str, int]:
    """Repair a saved table that is partitioned by Year; each step writes only the years it concerns.

    Header lines that were loaded as rows are deleted, and carriers lose the
    spaces around them. Reports the partitions that each step rewrote.
    """
    report = {"header_lines": delete_rows(spark, table, F.col("FlightDate") == "FlightDate"),
              "carriers": update_rows(spark, table, F.col("Reporting_Airline") != F.trim("Reporting_Airline"),
                                      {"Reporting_Airline": F.trim("Reporting_Airline")})}
    log.info("flight corrections, partitions rewritten: %s", report)
    return report


def flight_table_corrections(spark: SparkSession, tables: str) -> DataFrame:
    name = unique_name("flights")
    table = f"{create_database(spark, name, scratch_path(spark, name))}.flights"
    create_table_as(read_flights(spark, tables), table, partition_by=["Year"])
    correct_saved_flights(spark, table)
    return spark.table(table).select(*FLIGHT_COLUMNS)


def rewrite_csv(df: DataFrame, target: str, merged: int = 5, balanced: int = 10) -> bool:
    """Two headered CSV copies: ``coalesced`` (at most ``merged`` files, no shuffle)
    and ``rebalanced`` (exactly ``balanced`` files of near-equal size).

    Returns whether a value holds a line break. Only then must each file be
    read by a single task."""
    watched, line_breaks = watch_line_breaks(df)
    write_csv(resize(watched, merged, shuffle=False), f"{target}/coalesced")
    write_csv(resize(df, balanced, shuffle=True), f"{target}/rebalanced")
    return line_breaks()


def flight_csv_rewrite(spark: SparkSession, tables: str) -> DataFrame:
    target = scratch_path(spark, "flights-rewrite")
    line_breaks = rewrite_csv(read_flights(spark, tables).select(*FLIGHT_COLUMNS), target)
    copies = [read_csv(spark, f"{target}/{name}", schema=FLIGHT_SCHEMA, multiline=line_breaks)
              .select(F.lit(name).alias("copy"), *FLIGHT_COLUMNS) for name in ("coalesced", "rebalanced")]
    return copies[0].unionByName(copies[1])


# ------------------------------------------------------------ message topic

def publish_messages(df: DataFrame) -> DataFrame:
    """Flight rows as messages keyed by id, valued by the JSON of id, Year and carrier."""
    return msg.encode_json(df, "id", MESSAGE_FIELDS)


def publish_job(spark: SparkSession, source: str, servers: str, topic: str) -> None:
    """Publish every flight row of a Parquet folder to a topic."""
    msg.write_topic(publish_messages(read_parquet(spark, source)), servers, topic)


def flight_topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """The messages the publish job sends (the transport needs a broker)."""
    return publish_messages(read_flights(spark, tables))


def decode_flight_messages(messages: DataFrame, topic: str = FLIGHT_TOPIC) -> DataFrame:
    """Messages of the flight topic with id, Year and carrier decoded as text."""
    fields = msg.decode_json_fields(F.col("value").cast("string"), MESSAGE_FIELDS)
    return (messages.where(F.col("topic") == topic)
            .select("topic", "partition", "offset", fields.alias("f"))
            .select("topic", "partition", "offset", *[F.col("f").getField(c).alias(c) for c in MESSAGE_FIELDS]))


def relay(decoded: DataFrame, since: int = 2015) -> DataFrame:
    """Keep flights from year ``since`` on, keyed again by id."""
    return (decoded.where(flight_year() >= since)
            .select(*MESSAGE_FIELDS, F.col("id").alias("out_key")))


def relay_job(spark: SparkSession, servers: str, source_topic: str, target_topic: str,
              since: int = 2015) -> None:
    """Read a topic from the earliest to the latest offset, filter, publish again."""
    kept = relay(decode_flight_messages(msg.read_topic(spark, servers, source_topic), source_topic), since)
    msg.write_topic(msg.encode_json(kept, "out_key", MESSAGE_FIELDS), servers, target_topic)


def _message_log(spark: SparkSession, tables: str) -> DataFrame:
    return msg.read_log(spark, table_path(tables, "messages"))


def flight_topic_relay(spark: SparkSession, tables: str, since: int = 2015) -> DataFrame:
    return relay(decode_flight_messages(_message_log(spark, tables)), since)


def flight_message_carrier_counts(spark: SparkSession, tables: str) -> DataFrame:
    return count_by(decode_flight_messages(_message_log(spark, tables)), "Reporting_Airline", name="message_count")


def reconcile(decoded: DataFrame, flights: DataFrame) -> DataFrame:
    """Per message: does its id exist among the flight rows, and do year and carrier agree?

    Flight rows are first cut to the ids the messages mention (a semi join
    against the distinct message ids), then
    reduced to one row per id holding its distinct (Year, carrier) pairs
    (copies collapse map-side), so the final join has one match per message.
    """
    keyed = decoded.where(F.col("id").isNotNull())
    ids = keyed.select("id").distinct()
    relevant = flights.select("id", "Year", "Reporting_Airline").join(ids, "id", "left_semi")
    by_id = relevant.groupBy("id").agg(F.collect_set(F.struct("Year", "Reporting_Airline")).alias("pairs"))
    joined = keyed.join(by_id, "id", "left")
    matches = F.exists("pairs", lambda p: (p["Year"] == F.col("Year")) & (p["Reporting_Airline"] == F.col("Reporting_Airline")))
    return joined.select("topic", "partition", "offset", "id",
                         F.col("pairs").isNotNull().alias("found"),
                         F.coalesce(matches, F.lit(False)).alias("matches"))


def flight_message_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    return reconcile(decode_flight_messages(_message_log(spark, tables)), read_flights(spark, tables))


# --------------------------------------------------------------- warehouse

def load_warehouse(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create a database table of every row's Year and carrier; fail if it exists."""
    write_jdbc(df.select("Year", "Reporting_Airline"), url, table, mode="errorifexists",
               properties=properties, column_types="Year VARCHAR(64), Reporting_Airline VARCHAR(64)")


def read_warehouse(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return read_jdbc(spark, url, table, properties)


def warehouse_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Row count evaluated by the database itself."""
    return read_jdbc_query(spark, url, f"SELECT COUNT(*) AS row_count FROM {table}", properties).select(
        F.col("row_count").cast("bigint").alias("row_count"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what the queries above return; tests compare the two.

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"
_NUMBER = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_YEAR = _WHOLE.format(c="Year", t="INTEGER")
_ALL_COLUMNS = ", ".join(FLIGHT_COLUMNS)
_DECODED_MESSAGES = """
WITH m AS (
  SELECT topic, "partition", "offset", TRY_CAST(decode(value) AS JSON) AS j
  FROM messages WHERE topic = 'airline-flights'
), o AS (
  SELECT topic, "partition", "offset", CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v FROM m
), d AS (
  SELECT topic, "partition", "offset", json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.Year') AS Year,
         json_extract_string(v, '$.Reporting_Airline') AS Reporting_Airline
  FROM o
)"""

_CLEAN = """
WITH clean AS (
  SELECT DISTINCT ON (id) id, d AS flight_date, CAST(year(d) AS INTEGER) AS year, trim(Reporting_Airline) AS carrier, trim(Origin) AS origin, trim(Dest) AS dest,
         {dep} AS dep_delay, {arr} AS arr_delay, {dist} AS distance, CASE {cancelled} WHEN 1 THEN true WHEN 0 THEN false END AS cancelled
  FROM (SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(FlightDate AS DATE) END AS d FROM flights)
  WHERE d IS NOT NULL
)""".format(**{name: f"CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"
               for name, c in (("dep", "DepDelay"), ("arr", "ArrDelay"), ("dist", "Distance"), ("cancelled", "Cancelled"))})

CLEAN_LOAD_SQL = _CLEAN + "\nSELECT * FROM clean"

PUNCTUALITY_SQL = _CLEAN + """, monthly AS (
  SELECT carrier, date_trunc('month', flight_date) AS start, count(*) AS flights, count(*) FILTER (WHERE arr_delay < 15) AS on_time FROM clean GROUP BY ALL
)
SELECT m.carrier, strftime(m.start, '%Y-%m') AS month, m.flights, m.on_time, m.on_time / m.flights AS on_time_share,
       CAST(rank() OVER (PARTITION BY m.start ORDER BY m.on_time / m.flights DESC) AS INTEGER) AS place, b.on_time / b.flights AS share_year_before
FROM monthly m LEFT JOIN monthly b ON b.carrier = m.carrier AND b.start = m.start - INTERVAL 1 YEAR"""

CARRIER_COUNTS_SQL = f"""
SELECT Reporting_Airline, count(*) AS total_flights FROM flights
WHERE {_YEAR} >= 2005 GROUP BY Reporting_Airline ORDER BY Reporting_Airline"""

ROUTE_DELAY_STATS_SQL = f"""
SELECT Origin, Dest, {_YEAR} AS year, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = '1.00') AS cancelled,
       avg({_NUMBER.format(c="DepDelay")}) AS avg_dep_delay,
       avg({_NUMBER.format(c="ArrDelay")}) AS avg_arr_delay,
       max({_NUMBER.format(c="DepDelay")}) AS max_dep_delay
FROM flights WHERE {_YEAR} IS NOT NULL GROUP BY ALL"""

MONTH_NAMES_SQL = f"""
SELECT Month,
       CASE WHEN m IS NULL THEN NULL WHEN m BETWEEN 1 AND 12 THEN monthname(make_date(2000, m::INTEGER, 1))
            ELSE 'January' END AS month_name,
       count(*) AS flights
FROM (SELECT Month, {_WHOLE.format(c="Month", t="BIGINT")} AS m FROM flights) GROUP BY Month, m"""

CANCELLATION_LABELS_SQL = """
SELECT f.CancellationCode, c.label, count(*) AS cancelled_flights
FROM flights f
JOIN (VALUES ('A', 'Carrier'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security')) c(code, label)
  ON f.CancellationCode = c.code
WHERE f.Cancelled = '1.00' GROUP BY 1, 2"""

TOP_DEPARTURE_DELAYS_SQL = f"""
SELECT {_ALL_COLUMNS}, {_NUMBER.format(c="DepDelay")} AS dep_delay FROM flights
WHERE {_NUMBER.format(c="DepDelay")} IS NOT NULL
ORDER BY dep_delay DESC, {_WHOLE.format(c="id", t="BIGINT")} ASC NULLS FIRST,
         {", ".join(c + " ASC NULLS FIRST" for c in FLIGHT_COLUMNS)}
LIMIT 10"""

FLIGHT_ROWS_SQL = f"SELECT {_ALL_COLUMNS} FROM flights"
YEAR_LAYOUT_SQL = "SELECT " + ", ".join("nullif(Year, '') AS Year" if c == "Year" else c for c in FLIGHT_COLUMNS) + " FROM flights"
YEAR_CARRIER_LAYOUT_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in ("Year", "Reporting_Airline") else c for c in FLIGHT_COLUMNS) + " FROM flights"
TABLE_CORRECTIONS_SQL = "SELECT " + ", ".join(
    {"Year": "nullif(Year, '') AS Year", "Reporting_Airline": "trim(Reporting_Airline) AS Reporting_Airline"}.get(c, c)
    for c in FLIGHT_COLUMNS) + " FROM flights WHERE FlightDate IS DISTINCT FROM 'FlightDate'"
CSV_REWRITE_SQL = f"""
SELECT 'coalesced' AS copy, {_ALL_COLUMNS} FROM flights
UNION ALL SELECT 'rebalanced' AS copy, {_ALL_COLUMNS} FROM flights"""
YEAR_PARTITION_READ_SQL = f"SELECT {_ALL_COLUMNS} FROM flights WHERE Year = '2016'"
CSV_PROFILE_SQL = "SELECT count(*) AS row_count, CAST(25 AS INTEGER) AS column_count FROM flights"

TOPIC_PUBLISH_SQL = """
SELECT id AS key,
       CAST(CASE WHEN Year IS NULL THEN json_object('id', id, 'Reporting_Airline', Reporting_Airline)
                 ELSE json_object('id', id, 'Year', Year, 'Reporting_Airline', Reporting_Airline) END AS VARCHAR) AS value
FROM flights"""

TOPIC_RELAY_SQL = _DECODED_MESSAGES + f"""
SELECT id, Year, Reporting_Airline, id AS out_key FROM d WHERE {_YEAR} >= 2015"""

MESSAGE_CARRIER_COUNTS_SQL = _DECODED_MESSAGES + """
SELECT Reporting_Airline, count(*) AS message_count FROM d GROUP BY Reporting_Airline"""

MESSAGE_RECONCILE_SQL = _DECODED_MESSAGES + """
SELECT topic, "partition", "offset", id,
       EXISTS (SELECT 1 FROM flights f WHERE f.id = d.id) AS found,
       EXISTS (SELECT 1 FROM flights f WHERE f.id = d.id AND f.Year = d.Year
               AND f.Reporting_Airline = d.Reporting_Airline) AS matches
FROM d WHERE id IS NOT NULL"""
