"""Relational databases over JDBC: whole tables, pushed-down queries and writes.

Connection settings (URL, user, password, driver) are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    return spark.read.format("jdbc").option("url", url).options(**(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read runs in parallel."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Let the database evaluate ``query`` and read only its answer."""
    return _reader(spark, url, properties).option("query", query).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
               properties: dict[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Create (``errorifexists``, failing if present) or ``append`` to a table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode(mode).save()


def _connect(spark: SparkSession, url: str, properties: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, str(v))
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    """True if the database has ``table`` (as written, or upper-cased as unquoted names are stored)."""
    conn = _connect(spark, url, properties)
    try:
        meta = conn.getMetaData()
        schema, _, name = table.rpartition(".")
        for candidate in {name, name.upper(), name.lower()}:
            if meta.getTables(None, schema.upper() or None, candidate, None).next():
                return True
        return False
    finally:
        conn.close()


def execute_statement(spark: SparkSession, url: str, sql: str, params: list | tuple = (),
                      properties: dict[str, str] | None = None) -> int:
    """Run one DML statement on the driver (e.g. a ``DELETE`` before a replayed batch)."""
    conn = _connect(spark, url, properties)
    try:
        stmt = conn.prepareStatement(sql)
        for i, p in enumerate(params, start=1):
            stmt.setObject(i, p)
        return stmt.executeUpdate()
    finally:
        conn.close()
