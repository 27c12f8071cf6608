"""The presentation tables stored batch by batch from an archive of raw feeds.

Each job keeps its table in a new warehouse under the session's work folder
and returns the stored rows. Change stamps are batch dates, so a rerun stores
the same rows. Reports that only read these tables derive them in one pass
instead (see :mod:`paddock.plans.results`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import load
from paddock.plans.derive import CALCULATED_SCHEMA, RACE_RESULTS_COLUMNS, touched_seasons
from paddock.plans.results import STANDING_COLUMNS, TEAM_STANDING_COLUMNS, race_results
from paddock.plans.tables import RawFeeds, batch_dates, batch_tables
from paddock.session import scratch_path


def _warehouse(spark: SparkSession) -> load.Warehouse:
    return load.Warehouse(spark, scratch_path(spark, "presentation"))


def store_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """race_results after every batch upserted its results, enriched with race,
    circuit, driver and team, by race and driver."""
    feeds, wh = RawFeeds.from_parquet_folder(spark, tables_dir), _warehouse(spark)
    for file_date in batch_dates(feeds):
        load.update_race_results(wh, batch_tables(feeds, file_date), file_date,
                                 _dt.datetime.fromisoformat(file_date))
    return wh.presentation.read("race_results").select(*RACE_RESULTS_COLUMNS)


def store_calculated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored top-ten finishes after every batch was merged with audit stamps."""
    feeds, wh = RawFeeds.from_parquet_folder(spark, tables_dir), _warehouse(spark)
    for file_date in batch_dates(feeds):
        load.update_calculated_results(wh, batch_tables(feeds, file_date),
                                       _dt.datetime.fromisoformat(file_date))
    columns = spark.createDataFrame([], CALCULATED_SCHEMA).columns
    return wh.presentation.read("calculated_race_results").select(*columns)


def store_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings over the final race results, stored by season."""
    store = _warehouse(spark).presentation
    load.store_standings(store, "driver_standings", race_results(spark, tables_dir))
    return store.read("driver_standings").select(*STANDING_COLUMNS)


def store_constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season team standings over the final race results, stored by season."""
    store = _warehouse(spark).presentation
    load.store_standings(store, "constructor_standings", race_results(spark, tables_dir))
    return store.read("constructor_standings").select(*TEAM_STANDING_COLUMNS)


def refresh_batches(wh: load.Warehouse, feeds: RawFeeds, file_dates: list[str]) -> None:
    """Upsert each batch into race_results and replace the driver and team
    standings of the seasons it touched; other seasons keep their rows."""
    for file_date in file_dates:
        load.refresh_standings(wh, load.update_race_results(
            wh, batch_tables(feeds, file_date), file_date, _dt.datetime.fromisoformat(file_date)))


def refresh_affected_seasons(spark: SparkSession, tables_dir: str,
                             file_date: str | None = None) -> DataFrame:
    """Stored driver standings of the seasons that batch ``file_date`` (default:
    the latest) touched, after every batch up to it refreshed its seasons."""
    feeds, wh = RawFeeds.from_parquet_folder(spark, tables_dir), _warehouse(spark)
    dates = batch_dates(feeds)
    last = file_date or dates[-1]
    refresh_batches(wh, feeds, [d for d in dates if d <= last])
    seasons = touched_seasons(wh.presentation.read("race_results"), last)
    return wh.presentation.read_partitions("driver_standings", seasons, "race_year") \
        .select(*STANDING_COLUMNS)
