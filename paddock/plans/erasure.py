"""Erasing one person from the stored tables and their history.

Every row stays, so races and standings remain complete; only what identifies the
person becomes NULL. The id is recorded first: from then on, loads and rebuilds leave
the person's data out, and an erasure that was stopped is completed by running it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import blank_columns
from paddock.operators.history import VersionedTable
from paddock.operators.storage import TableStore
from paddock.plans import load
from paddock.plans.derive import calculated_results_state, race_results_state
from paddock.plans.explore import batch_snapshot
from paddock.plans.tables import RACE_BLOCK, RawFeeds, race_block
from paddock.plans.versions import build_drivers_merge
from paddock.session import scratch_path

SCORES = "calculated_race_results"


def _blank_partitions(store: TableStore, table: str, ids: DataFrame, columns: list[str], partition_by: str) -> DataFrame:
    """Blank ``columns`` of the people in ``ids``, rewriting only partitions that name them; returns those partitions."""
    touched = store.read(table).join(ids, "driver_id", "left_semi").select(partition_by).distinct().checkpoint()
    rows = store.read_partitions(table, touched, partition_by)
    store.replace_partitions(blank_columns(rows, ids, "driver_id", columns), table, partition_by, touched=touched)
    return touched


def erase(wh: load.Warehouse, merged: VersionedTable, driver_id: int) -> None:
    """Erase a driver from the warehouse and from all versions of ``merged``.

    Tables that their jobs write replace old files with new ones, so none of the old
    files stay. An unknown id changes nothing. Namesakes keep their data. Raw feed
    files, publications and Spark's own checkpoint files are not touched.
    """
    results, store = wh.presentation.read("race_results"), wh.presentation
    ids = wh.spark.createDataFrame([(driver_id,)], "driver_id BIGINT")
    if all(rows.join(ids, "driver_id", "left_semi").isEmpty()
           for rows in (wh.processed.read("drivers"), merged.history(), results, store.read(SCORES))):
        return
    wh.processed.overwrite(wh.erased_drivers().union(ids).distinct(), load.ERASED_DRIVERS)
    wh.processed.overwrite(blank_columns(wh.processed.read("drivers"), ids, "driver_id", load.DRIVER_DATA), "drivers")
    merged.blank(ids, "driver_id", ["dob", "forename", "surname"])
    _blank_partitions(store, SCORES, ids, ["driver_name"], "race_year")
    seasons = results.join(ids, "driver_id", "left_semi").select("race_year").distinct().checkpoint()
    _blank_partitions(store, "race_results", ids, ["driver_number", "driver_name", "driver_nationality"], RACE_BLOCK)
    load.store_standings(store, "driver_standings", store.read("race_results"), seasons)


def named_rows(wh: load.Warehouse, merged: VersionedTable) -> DataFrame:
    """``table_name, rows, unnamed``: the rows of each table that names drivers, and how many lack the name."""
    tables = {"drivers": (wh.processed.read("drivers"), "name"), "drivers_merge": (merged.history(), "surname"),
              "race_results": (wh.presentation.read("race_results"), "driver_name"),
              "driver_standings": (wh.presentation.read("driver_standings"), "driver_name"),
              "calculated_results": (wh.presentation.read(SCORES), "driver_name")}
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(name).isNull(), 1)).alias("unnamed"))
        .select(F.lit(table).alias("table_name"), "rows", "unnamed") for table, (rows, name) in tables.items()])


def erase_driver(spark: SparkSession, tables_dir: str, driver_id: int = 1) -> DataFrame:
    """Store all tables that name drivers, erase one driver, and count the rows left with and without a name."""
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    wh = load.Warehouse(spark, scratch_path(spark, "erasure"))
    wh.processed.overwrite(batch_snapshot(spark, tables_dir, "drivers"), "drivers")
    results = race_results_state(feeds).withColumn(RACE_BLOCK, race_block(F.col("race_id")))
    wh.presentation.overwrite(results, "race_results", RACE_BLOCK)
    wh.presentation.overwrite(calculated_results_state(feeds), SCORES, "race_year")
    load.store_standings(wh.presentation, "driver_standings", wh.presentation.read("race_results"))
    merged = build_drivers_merge(spark, feeds["drivers"], scratch_path(spark, "drivers-merge"))
    erase(wh, merged, driver_id)
    return named_rows(wh, merged)
