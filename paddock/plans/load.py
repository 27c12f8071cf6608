"""Incremental jobs: load one dated batch, then derive the presentation layer.

A warehouse has two layers under one root: ``processed`` (one table per
feed) and ``presentation`` (race_results, driver_standings,
constructor_standings, calculated_race_results). Snapshot feeds replace their
table whole; fact feeds are upserted by key into partitions of consecutive
race ids. Presentation jobs read the processed tables right after the batch
is loaded, upsert what the batch changed, and recompute standings only for
the seasons the batch touched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import add_ingestion_time, add_lineage, load_time
from paddock.operators.changes import blank_columns, delete_where, upsert_audited
from paddock.operators.storage import TableStore
from paddock.plans.derive import (CALCULATED_KEY, CALCULATED_SCHEMA, RACE_RESULTS_COLUMNS,
                                  RACE_RESULTS_KEY, enrich_results, in_top_places,
                                  refresh_seasons, scored_results, season_standings)
from paddock.plans.tables import PROCESSED, RACE_BLOCK, race_block, shape_batch
from paddock.session import checkpoint_dir
from paddock.sources.feeds import FEED_ORDER, read_feed

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")
ERASED_DRIVERS = "erased_drivers"  # ids of drivers whose personal data may not be stored again
DRIVER_DATA = ["driver_ref", "number", "code", "name", "dob", "nationality"]


@dataclass
class Warehouse:
    """The processed and presentation layers under one root folder."""

    spark: SparkSession
    root: str

    @property
    def processed(self) -> TableStore:
        return TableStore(self.spark, f"{self.root.rstrip('/')}/processed")

    @property
    def presentation(self) -> TableStore:
        return TableStore(self.spark, f"{self.root.rstrip('/')}/presentation")

    def erased_drivers(self) -> DataFrame:
        """``driver_id`` of everyone whose data was erased; no load or rebuild clears it."""
        if self.processed.exists(ERASED_DRIVERS):
            return self.processed.read(ERASED_DRIVERS)
        return self.spark.createDataFrame([], "driver_id BIGINT")

    def table_counts(self, tables: list[tuple[TableStore, str]]) -> DataFrame:
        frames = [store.row_count(name) for store, name in tables]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def stamped_rows(feed: str, raw: DataFrame, file_date: str, data_source: str,
                 clock: _dt.datetime | None = None) -> DataFrame:
    """One batch's raw rows, cleaned and stamped as they are stored.

    Where only rows of one race can conflict, they are dealt out by storage
    partition first: cleaning them and writing them then needs no further shuffle.
    """
    spec = PROCESSED[feed]
    if spec.by_race:
        dealt = raw.withColumn(RACE_BLOCK, race_block(F.col("raceId"))).repartition(RACE_BLOCK)
        rows = shape_batch(feed, dealt, (RACE_BLOCK,))
    else:
        rows = shape_batch(feed, raw)
        if spec.partition_by == RACE_BLOCK:
            rows = rows.withColumn(RACE_BLOCK, race_block(F.col("race_id")))
    return add_ingestion_time(add_lineage(rows, data_source, file_date), clock)


def processed_rows(spark: SparkSession, raw_root: str, feed: str, file_date: str,
                   data_source: str, clock: _dt.datetime | None = None) -> DataFrame:
    """One batch of one feed, read, cleaned and stamped as it is stored."""
    return stamped_rows(feed, read_feed(spark, raw_root, file_date, feed), file_date, data_source, clock)


def load_feed(wh: Warehouse, raw_root: str, feed: str, file_date: str, data_source: str,
              clock: _dt.datetime | None = None) -> None:
    """Load one feed's batch: replace a snapshot table, or upsert a fact table.

    A batch with two different rows for one key fails while it is staged,
    before the stored table is touched. Drivers who were erased come in without
    their personal data.
    """
    spec = PROCESSED[feed]
    rows = processed_rows(wh.spark, raw_root, feed, file_date, data_source, clock)
    if feed == "drivers":
        rows = blank_columns(rows, wh.erased_drivers(), "driver_id", DRIVER_DATA)
    if spec.write == "overwrite":
        wh.processed.overwrite(rows, feed, spec.partition_by)
    else:
        wh.processed.upsert(rows, feed, spec.store_key, RACE_BLOCK, gathered=spec.by_race)


def ingest_batch(wh: Warehouse, raw_root: str, file_date: str, data_source: str,
                 clock: _dt.datetime | None = None, concurrent_loads: int = 4) -> DataFrame:
    """Load all eight feeds of one batch; returns each table's row count.

    The feeds are independent, so up to ``concurrent_loads`` of them run as
    concurrent Spark jobs: small snapshot loads do not wait behind the large
    fact upserts. A failing feed fails the run; feeds already loaded stay
    loaded.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent_loads)) as pool:
        pending = [pool.submit(load_feed, wh, raw_root, feed, file_date, data_source, clock)
                   for feed in FEED_ORDER]
        errors = [f.exception() for f in pending if f.exception() is not None]
    if errors:
        raise errors[0]
    return wh.table_counts([(wh.processed, feed) for feed in FEED_ORDER])


def loaded_batch(wh: Warehouse, file_date: str) -> dict[str, DataFrame]:
    """The results that a batch wrote and the current snapshots, by feed name."""
    p = wh.processed
    return {"results": p.read("results").filter(F.col("file_date") == F.lit(file_date)),
            **{feed: p.read(feed) for feed in ("races", "circuits", "drivers", "constructors")}}


def enriched_batch(batch: Mapping[str, DataFrame], file_date: str, clock: _dt.datetime | None = None) -> DataFrame:
    """A batch's results as race_results rows, enriched with its own snapshots."""
    enriched = enrich_results(batch["results"], batch["races"], batch["circuits"],
                              batch["drivers"], batch["constructors"])
    return (enriched.withColumns({"file_date": F.lit(file_date), "created_date": load_time(clock)})
            .select(*RACE_RESULTS_COLUMNS))


def changed_seasons(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Seasons that new race results belong to, and those in which the rows they replace
    were ``stored``: a race that moves to another season changes both."""
    seasons = rows.select("race_year")
    if stored is not None:
        seasons = seasons.union(stored.join(rows.select(*RACE_RESULTS_KEY), RACE_RESULTS_KEY, "left_semi").select("race_year"))
    return seasons.distinct().checkpoint()


def update_race_results(wh: Warehouse, batch: Mapping[str, DataFrame], file_date: str,
                        clock: _dt.datetime | None = None) -> DataFrame:
    """Enrich a batch's results with its snapshots and upsert them into
    race_results by (race, driver). Returns the seasons this changed."""
    checkpoint_dir(wh.spark)
    store = wh.presentation
    rows = enriched_batch(batch, file_date, clock).withColumn(RACE_BLOCK, race_block(F.col("race_id"))).checkpoint()
    stored = store.read_partitions("race_results", rows, RACE_BLOCK) if store.exists("race_results") else None
    seasons = changed_seasons(rows, stored)
    store.upsert(rows, "race_results", RACE_RESULTS_KEY, RACE_BLOCK, computed=True)
    return seasons


STANDING_ENTITIES = {"driver_standings": ["driver_name", "driver_nationality"],
                     "constructor_standings": ["team"]}


def store_standings(store: TableStore, table: str, results: DataFrame,
                    seasons: DataFrame | None = None) -> None:
    """Replace whole seasons of stored standings, computed from all of their
    rows in ``results``: the given seasons, or every season."""
    entity = STANDING_ENTITIES[table]
    fresh = season_standings(results, entity) if seasons is None \
        else refresh_seasons(results, seasons, entity)
    store.replace_partitions(fresh.select("race_year", *entity, "total_points", "wins", "rank"),
                             table, "race_year", touched=seasons)


def refresh_standings(wh: Warehouse, seasons: DataFrame) -> None:
    """Recompute driver and constructor standings for ``seasons`` (``race_year``),
    from all of those seasons' rows; other seasons stay as stored."""
    results = wh.presentation.read("race_results").drop(RACE_BLOCK)

    with ThreadPoolExecutor(max_workers=2) as pool:
        pending = [pool.submit(store_standings, wh.presentation, table, results, seasons)
                   for table in STANDING_ENTITIES]
        errors = [f.exception() for f in pending if f.exception() is not None]
    if errors:
        raise errors[0]


def merged_scores(target: DataFrame | None, scored: DataFrame, stamp: Column) -> DataFrame:
    """Stored scores after merging a batch's ``scored`` finishes, changes marked with ``stamp``.

    A matched key takes the new position, points and score and an update
    stamp, and keeps its season even if the race has moved to another; a new key
    is inserted with a creation stamp; a key whose new result is outside the top
    ten (or unclassified) is deleted.
    """
    schema = scored.sparkSession.createDataFrame([], CALCULATED_SCHEMA).schema
    merged = upsert_audited(
        target.select(*schema.names) if target is not None else None,
        scored.filter(in_top_places()), CALCULATED_KEY,
        update_cols=["position", "points", "calculated_points"],
        insert_cols=["race_year", "team_name", "driver_name", "position", "points",
                     "calculated_points"],
        created_col="created_date", updated_col="updated_date", stamp=stamp,
        target_schema=schema)
    dropped = scored.filter(~in_top_places()).select(*CALCULATED_KEY)
    return merged.join(dropped, on=CALCULATED_KEY, how="left_anti").select(*schema.names)


def update_calculated_results(wh: Warehouse, batch: Mapping[str, DataFrame],
                              clock: _dt.datetime | None = None) -> None:
    """Score a batch's finishes and merge them into the stored scores (see :func:`merged_scores`)."""
    checkpoint_dir(wh.spark)
    scored = scored_results(batch["results"], batch["races"], batch["drivers"],
                            batch["constructors"]).checkpoint()
    table, store = "calculated_race_results", wh.presentation
    stored = store.read(table) if store.exists(table) else None
    seasons = changed_seasons(scored, stored)
    target = None if stored is None else store.read_partitions(table, seasons, "race_year")
    store.replace_partitions(merged_scores(target, scored, load_time(clock)), table, "race_year", touched=seasons)


def derive_batch(wh: Warehouse, file_date: str, clock: _dt.datetime | None = None) -> None:
    """All presentation jobs for one loaded batch.

    The scored results read only the processed tables, so they are merged
    while race_results is upserted and the touched seasons' standings are
    recomputed from it.
    """
    def results_then_standings() -> None:
        refresh_standings(wh, update_race_results(wh, loaded_batch(wh, file_date), file_date, clock))

    with ThreadPoolExecutor(max_workers=2) as pool:
        pending = [pool.submit(results_then_standings),
                   pool.submit(update_calculated_results, wh, loaded_batch(wh, file_date), clock)]
        errors = [f.exception() for f in pending if f.exception() is not None]
    if errors:
        raise errors[0]


def rebuild_layers(spark: SparkSession, raw_root: str, warehouse_root: str,
                   file_dates: list[str], data_source: str,
                   clock: _dt.datetime | None = None) -> DataFrame:
    """Empty both layers under ``warehouse_root``, then replay every batch in
    date order: load, then derive. Whatever an earlier or stopped run left
    there, the tables end in the same state. Returns the row count of each of
    the twelve tables."""
    wh = Warehouse(spark, warehouse_root)
    for feed in FEED_ORDER:
        wh.processed.clear(feed)
    for table in PRESENTATION_TABLES:
        wh.presentation.clear(table)
    for file_date in sorted(file_dates):
        ingest_batch(wh, raw_root, file_date, data_source, clock)
        derive_batch(wh, file_date, clock)
    return wh.table_counts([(wh.processed, f) for f in FEED_ORDER]
                           + [(wh.presentation, t) for t in PRESENTATION_TABLES])


def delete_rows(store: TableStore, table: str, predicate, partition_by: str | None) -> None:
    """Delete rows matching ``predicate`` (NULL keeps the row); partitions left
    empty disappear because the table is rewritten whole."""
    store.rewrite(delete_where(store.read(table), predicate), table, partition_by)


def replace_race_partitions(store: TableStore, raw_root: str, file_date: str, data_source: str,
                            clock: _dt.datetime | None = None, table: str = "results") -> None:
    """Store a batch of results by replacing whole races instead of rows.

    Every stored row of a race the batch names is replaced by the batch's
    rows for it; races the batch does not name keep their rows. Races are
    grouped into storage partitions (race blocks), so the touched blocks are
    rewritten without the replaced races' old rows. Creates the table when
    absent.
    """
    rows = processed_rows(store.spark, raw_root, "results", file_date, data_source, clock)
    if not store.exists(table):
        store.overwrite(rows, table, RACE_BLOCK)
        return
    blocks = rows.select(RACE_BLOCK).distinct()
    kept = (store.read(table).join(blocks, RACE_BLOCK, "left_semi")
            .join(rows.select("race_id").distinct(), "race_id", "left_anti"))
    store.replace_partitions(kept.unionByName(rows.select(*kept.columns)), table, RACE_BLOCK)
