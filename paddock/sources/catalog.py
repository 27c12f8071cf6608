"""Tables and views in the session catalog, and readers for files in place.

Covers the ways a team exposes data to SQL users: raw files declared as
tables where they lie, tables created from a query, managed and external
tables, tables registered over files written elsewhere, appends by column
position into a declared table, and session, application-wide and stored
views. Every database is created at a caller-given location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import partition_column_last
from paddock.sources.feeds import FEEDS, feed_path


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with no schema and no header option: columns ``_c0``… as text,
    a header line staying a data row."""
    return spark.read.csv(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines, letting the reader infer the schema (fields sorted by
    name, whole numbers as BIGINT, dates left as text)."""
    return spark.read.json(path)


def declare_raw_table(spark: SparkSession, table: str, feed: str, path: str) -> str:
    """Declare a table over a feed's file or folder in place, with the feed's
    schema and reader options; no data is copied."""
    spec = FEEDS[feed]
    options = {"path": path}
    if spec.fmt == "csv":
        options["header"] = str(spec.header).lower()
    elif spec.multi_line:
        options["multiLine"] = "true"
    opts = ", ".join(f"{k} '{v}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({spec.schema}) USING {spec.fmt} "
              f"OPTIONS ({opts})")
    return table


def raw_feed_counts(spark: SparkSession, raw_root: str, file_dates: list[str],
                    database: str) -> DataFrame:
    """Declare one table per feed and batch over the raw files and count
    each table's rows: (feed, file_date, rows)."""
    frames = []
    for file_date in file_dates:
        for feed in FEEDS:
            table = f"`{database}`.`{feed}_{file_date.replace('-', '_')}`"
            declare_raw_table(spark, table, feed, feed_path(raw_root, file_date, feed))
            frames.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(feed).alias("feed"), F.lit(file_date).alias("file_date"),
                                  "rows"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def create_table_as_select(spark: SparkSession, table: str, query: str, **frames) -> DataFrame:
    """Materialise a query as a new Parquet table in one statement; fails
    when the table exists."""
    spark.sql(f"CREATE TABLE {table} USING parquet AS {query}", **frames)
    return spark.table(table)


def write_managed_table(df: DataFrame, table: str) -> DataFrame:
    """Create a managed table (location owned by the catalog; dropping it
    removes the data). Fails when it exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def write_external_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Create an external table at ``path``; dropping it leaves the files."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def write_path(df: DataFrame, path: str, partition_by: str | None = None,
               mode: str = "errorifexists") -> None:
    """Write Parquet files with no catalog entry."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def register_location(spark: SparkSession, table: str, path: str,
                      partitioned: bool = True) -> DataFrame:
    """Expose written Parquet files as a table, taking their schema, and
    discover their partitions."""
    spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def declare_table(spark: SparkSession, table: str, schema: str,
                  partition_by: str | None = None) -> None:
    """Declare an empty Parquet table with a fixed schema."""
    layout = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet{layout}")


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append rows to a declared table matching columns by position; nothing
    is deduplicated. Each call is one committed append."""
    df.write.insertInto(table, overwrite=False)


def define_views(spark: SparkSession, session_view: str, global_view: str, stored_view: str,
                 query: str) -> DataFrame:
    """Define a session view, an application-wide view and a view stored in
    the catalog, all from the text of a query over catalog tables, so each
    reads the tables as they stand when it is queried. Returns the stored
    view's rows."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {session_view} AS {query}")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {global_view} AS {query}")
    spark.sql(f"CREATE OR REPLACE VIEW {stored_view} AS {query}")
    return spark.table(stored_view)


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("a NULL partition value cannot be dropped by value")
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions_append(spark: SparkSession, table: str, rows: DataFrame,
                           partition_by: str, touched: DataFrame | None = None) -> None:
    """Replace the partitions of a partitioned catalog table that ``touched``
    (by default ``rows``) names: drop them, then append ``rows`` by position
    with the partition column last. All other partitions keep their data. Name
    ``touched`` where a partition may be left without rows.

    The touched partition values are read to the driver to name them in the
    DDL; they are the partitions of one change, not the data.
    """
    source = rows if touched is None else touched
    values = [r[0] for r in source.select(partition_by).distinct().collect()]
    if values:
        named = ", ".join(f"PARTITION ({partition_by} = {_sql_literal(v)})" for v in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {named}")
    insert_by_position(partition_column_last(rows, partition_by), table)
