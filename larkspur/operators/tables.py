"""Table maintenance on file tables: typed tables with comments, validated
inserts, truncate-and-reload, create-as-select, and row rewrites.

File tables have no UPDATE or DELETE, so changes are rewrites. In a
partitioned table, ``delete_rows`` and ``update_rows`` write only the
partitions that hold a matching row. Other tables get a new snapshot folder
and are then pointed at it in one catalog operation, so a failed rewrite
leaves the old table readable.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.session import child_session, scratch_path, unique_name
from larkspur.sources.files import cluster_by, remove_folder


@dataclasses.dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None
    comment: str | None = None


@dataclasses.dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    comment: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_ddl(column: ColumnSpec) -> str:
    kind = f"VARCHAR({column.max_length})" if column.max_length else column.type
    return f"`{column.name}` {kind}" + (f" COMMENT {_sql_text(column.comment)}" if column.comment else "")


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database (optionally at a given folder) if it does not exist."""
    loc = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
    return name


def create_table(spark: SparkSession, spec: TableSpec, database: str | None = None,
                 location: str | None = None, fmt: str = "parquet") -> str:
    """Create an empty typed table with table and column comments.

    Length limits are declared as ``VARCHAR(n)``; NOT NULL and lengths are
    also enforced by ``insert_validated`` before any row is written.
    """
    qualified = f"{database}.{spec.name}" if database else spec.name
    ddl = f"CREATE TABLE {qualified} ({', '.join(map(_column_ddl, spec.columns))}) USING {fmt}"
    if spec.comment:
        ddl += f" COMMENT {_sql_text(spec.comment)}"
    if location:
        ddl += f" LOCATION {_sql_text(location)}"
    spark.sql(ddl)
    return qualified


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Column definitions of a table: name, type, nullability and comment."""
    cols = spark.catalog.listColumns(table)
    rows = [(c.name, c.dataType, c.nullable, c.description) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean, column_comment string")


def table_comment(spark: SparkSession, table: str) -> str | None:
    """The table comment stored in the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Comment").collect()
    return rows[0]["data_type"] if rows else None


def violations(df: DataFrame, spec: TableSpec) -> Column:
    """Array of the rules a row breaks ('email_address: not null', 'x: longer than 255')."""
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            if not c.nullable:
                checks.append(F.lit(f"{c.name}: not null"))
            continue
        if not c.nullable:
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"{c.name}: not null")))
        if c.max_length:
            checks.append(F.when(F.length(F.col(c.name)) > c.max_length,
                                 F.lit(f"{c.name}: longer than {c.max_length}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match columns by name in table order; columns the input lacks are NULL."""
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) if c.name in df.columns
                       else F.lit(None).cast(c.type).alias(c.name) for c in spec.columns])


def insert_validated(df: DataFrame, table: str, spec: TableSpec, quarantine: str) -> None:
    """Append the rows that satisfy the spec to ``table``; set the others aside.

    Rejected rows go as Parquet to a folder ``load=...`` of their own under
    ``quarantine``, with a ``violations`` column naming every rule they break.

    One pass over the input stages both halves. The table's part is published
    last, and in one step; if it fails, the load's rejected rows are removed
    again, so that neither half of a failed load is left behind.
    """
    spark = df.sparkSession
    staged, rejected = scratch_path(spark, "load"), f"{quarantine}/load={unique_name('load')}"
    df.withColumn("violations", violations(df, spec)).withColumn("_accepted", F.size("violations") == 0).write.partitionBy("_accepted").parquet(staged)
    extra = [T.StructField("violations", T.ArrayType(T.StringType())), T.StructField("_accepted", T.BooleanType())]
    rows = spark.read.schema(T.StructType([*df.schema.fields, *extra])).parquet(staged)
    rows.where("not _accepted").drop("_accepted").write.parquet(rejected)
    try:
        conform(rows.where("_accepted"), spec).write.insertInto(table)
    except Exception:
        remove_folder(spark, rejected)
        raise


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row while keeping the table's definition."""
    spark.sql(f"TRUNCATE TABLE {table}")


def reload_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Empty a table, then load it again; only the new load remains."""
    truncate_table(spark, table)
    df.select(*spark.table(table).columns).write.insertInto(table)


def create_table_as(df: DataFrame, table: str, location: str | None = None, mode: str = "overwrite",
                    bucket_by: tuple[int, str] | None = None, partition_by: Sequence[str] = ()) -> str:
    """Save a query result as a table (CREATE TABLE ... AS SELECT) with an explicit mode.

    ``bucket_by=(n, col)`` hash-buckets the files on ``col`` so later joins
    and aggregations on it need no shuffle. ``partition_by`` gives each value
    a folder, which ``delete_rows`` and ``update_rows`` rewrite by itself.
    """
    writer = (cluster_by(df, partition_by) if partition_by else df).write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    writer.saveAsTable(table)
    return table


def replace_table_rows(spark: SparkSession, table: str, df: DataFrame, snapshot: str) -> None:
    """Write ``df`` to a new snapshot folder, then point ``table`` at it.

    The old files stay untouched until the switch, so a failure while writing
    leaves the old table readable.
    """
    df.write.mode("errorifexists").parquet(snapshot)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_text(snapshot)}")
    spark.sql(f"REFRESH TABLE {table}")


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true; every right-hand side sees the old row.

    Where the predicate is NULL the row is left as it was.
    """
    cond = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _rewrite_partitions(spark: SparkSession, table: str, predicate: Column, change: Callable[[DataFrame], DataFrame]) -> int:
    """Replace the partitions that hold a row matching ``predicate`` by their changed rows; returns how many."""
    # In this mode a write replaces only partitions that it has rows for, once it has read everything.
    spark = child_session(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    columns, keys = spark.table(table).columns, _partition_columns(spark, table)
    if not keys:
        raise ValueError(f"{table} is not partitioned; write a new snapshot with replace_table_rows instead")
    hit = spark.table(table).where(predicate).select(*keys).distinct()
    place = scratch_path(spark, "partitions")
    hit.write.parquet(place)  # the rewrite must not look for them again while it changes the table
    hit = spark.read.schema(hit.schema).parquet(place)
    same = [F.col(f"t.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys]
    changed = change(spark.table(table).alias("t").join(hit.alias("h"), same, "left_semi")).select(*columns)
    emptied = hit.alias("t").join(changed.select(*keys).distinct().alias("h"), same, "left_anti").collect()
    cluster_by(changed, keys).write.insertInto(table, overwrite=True)
    for values in emptied:
        part = ", ".join(f"`{k}` = {'NULL' if v is None else _sql_text(str(v))}" for k, v in zip(keys, values, strict=True))
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({part})")
    return hit.count()


def delete_rows(spark: SparkSession, table: str, predicate: Column) -> int:
    """Delete the matching rows of a saved, partitioned table; returns how many partitions were rewritten.

    Only partitions that hold a matching row are written again; the files of
    all others stay. Rows for which the predicate is NULL stay.
    """
    return _rewrite_partitions(spark, table, predicate, lambda rows: delete_where(rows, predicate))


def update_rows(spark: SparkSession, table: str, predicate: Column, assignments: Mapping[str, Column]) -> int:
    """Update the matching rows of a saved, partitioned table in place, as :func:`delete_rows` deletes.

    A partition column can't be assigned: its rows would belong elsewhere.
    """
    moved = set(assignments) & set(_partition_columns(spark, table))
    if moved:
        raise ValueError(f"partition columns can't be updated: {sorted(moved)}")
    return _rewrite_partitions(spark, table, predicate, lambda rows: update_where(rows, predicate, assignments))


def add_columns(spark: SparkSession, table: str, columns: Sequence[ColumnSpec]) -> None:
    """Add columns at the end of a saved table, in the catalog alone: rows already stored read as NULL there."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(map(_column_ddl, columns))})")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns (a rewrite: file tables cannot drop a column in place)."""
    return df.drop(*names)
