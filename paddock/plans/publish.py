"""Publishing derived data to SQL users, and stored in-place changes.

Each job works in a fresh database (or folder) under the session's shared
work folder, so reruns never collide with an earlier run's tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.changes import delete_where, update_where
from paddock.operators.history import VersionedTable
from paddock.operators.storage import TableStore
from paddock.plans.derive import RACE_RESULTS_COLUMNS, RACE_RESULTS_KEY, race_results_state
from paddock.plans.load import changed_seasons, enriched_batch
from paddock.plans.tables import RACE_BLOCK, RawFeeds, batch_dates, batch_tables, fact_state, race_block
from paddock.session import checkpoint_dir, scratch_path
from paddock.sources import catalog

RESULT_VIEW_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "position",
                       "points", "file_date"]
CHANGED_RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def _database(spark: SparkSession, purpose: str) -> str:
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    return catalog.create_database(spark, name, scratch_path(spark, purpose))


def _race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_results_state(RawFeeds.from_parquet_folder(spark, tables_dir))


def season_results_table(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """A new table holding one season's race results, created from a query
    in one statement; later changes to race_results do not reach it."""
    db = _database(spark, "season_results")
    return catalog.create_table_as_select(
        spark, f"{db}.race_results_{race_year}",
        "SELECT * FROM {rows} WHERE race_year = :season",
        rows=_race_results(spark, tables_dir), args={"season": race_year})


def race_results_external_table(spark: SparkSession, tables_dir: str,
                                path: str | None = None) -> DataFrame:
    """race_results stored once as a managed table and once as an external
    table at ``path``; returns the external table's rows."""
    db = _database(spark, "race_results_tables")
    rows = _race_results(spark, tables_dir)
    catalog.write_managed_table(rows, f"{db}.race_results_managed")
    target = path or scratch_path(spark, "race-results-external")
    return catalog.write_external_table(rows, f"{db}.race_results_external", target)


def register_results_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed results as files laid out by race block with no
    catalog entry, then register the location as a table, discovering its
    partitions and taking its schema from the files."""
    results = fact_state(RawFeeds.from_parquet_folder(spark, tables_dir), "results") \
        .withColumn(RACE_BLOCK, race_block(F.col("race_id")))
    where = scratch_path(spark, "results-files")
    catalog.write_path(results, where, partition_by=RACE_BLOCK)
    db = _database(spark, "registered")
    return catalog.register_location(spark, f"{db}.results", where).select(*RESULT_VIEW_COLUMNS)


def season_results_views(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """Session, application-wide and stored views of one season's race
    results; returns the stored view's rows."""
    db = _database(spark, "season_views")
    rows = _race_results(spark, tables_dir)
    catalog.write_managed_table(rows, f"{db}.race_results")
    suffix = db.split("_")[-1]
    return catalog.define_views(
        spark, f"v_race_results_{suffix}", f"gv_race_results_{suffix}",
        f"{db}.pv_race_results",
        f"SELECT * FROM {db}.race_results WHERE race_year = {int(race_year)}")


def append_driver_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A declared driver table receiving every snapshot by column position,
    one committed append per snapshot, duplicates kept."""
    db = _database(spark, "driver_appends")
    table = f"{db}.drivers"
    catalog.declare_table(spark, table,
                          "driver_id BIGINT, dob DATE, forename STRING, surname STRING")
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/drivers.parquet")
    dates = [r[0] for r in raw.select("file_date").distinct().orderBy("file_date").collect()]
    for file_date in dates:
        snapshot = raw.filter(F.col("file_date") == F.lit(file_date)).select(
            "driverId", "dob", "name.forename", "name.surname")
        catalog.insert_by_position(snapshot, table)
    return spark.table(table)


def versioned_results(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The processed results as version 0 of a table that keeps its history."""
    results = fact_state(RawFeeds.from_parquet_folder(spark, tables_dir), "results")
    table = VersionedTable(TableStore(spark, scratch_path(spark, "results-store")), "results",
                           results.schema)
    table.adopt(results, _now())
    return table


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def rescore(table: VersionedTable) -> None:
    """Give top-ten finishes 11 - position points, as a new version of ``table``."""
    table.commit(update_where(table.current(), F.col("position") <= 10,
                              {"points": position_score(F.col("position"))}), "UPDATE", _now())


def drop_low_finishes(table: VersionedTable) -> None:
    """Delete finishes worse than tenth, as a new version of ``table``."""
    table.commit(delete_where(table.current(), F.col("position") > 10), "DELETE", _now())


def rescore_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results after an update: top-ten finishes get 11 - position
    points, all other rows keep theirs. The state before stays readable as
    the version before."""
    table = versioned_results(spark, tables_dir)
    rescore(table)
    return table.current().select(*CHANGED_RESULT_COLUMNS)


def delete_low_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results without finishes worse than tenth (unclassified rows
    stay). The state before stays readable as the version before."""
    table = versioned_results(spark, tables_dir)
    drop_low_finishes(table)
    return table.current().select(*CHANGED_RESULT_COLUMNS)


def season_partitions_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """race_results as a catalog table with a folder for each season, kept up
    to date for SQL users: each batch drops the seasons it changes and appends
    them anew from their stored rows and its own. All other seasons' files stay as
    they are. Results of races without a season are left out."""
    checkpoint_dir(spark)
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    table = f"{_database(spark, 'season_partitions')}.race_results"
    for file_date in batch_dates(feeds):
        rows = enriched_batch(batch_tables(feeds, file_date), file_date, _dt.datetime.fromisoformat(file_date)).checkpoint()
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
            catalog.declare_table(spark, table, columns, "race_year")
        stored = spark.table(table)
        seasons = changed_seasons(rows, stored)
        kept = stored.join(seasons, "race_year", "left_semi").join(rows.select(*RACE_RESULTS_KEY), RACE_RESULTS_KEY, "left_anti")
        changed = kept.unionByName(rows.filter("race_year IS NOT NULL")).select(rows.columns).checkpoint()
        catalog.drop_partitions_append(spark, table, changed.hint("rebalance", "race_year"), "race_year",
                                       seasons.filter("race_year IS NOT NULL"))
    return spark.table(table).select(*RACE_RESULTS_COLUMNS)


# The same results stated in SQL (DuckDB over the raw feed tables), for tests.
APPEND_DRIVER_SNAPSHOTS_SQL = ("SELECT driverId AS driver_id, dob, name.forename AS forename, "
                               "name.surname AS surname FROM drivers")
