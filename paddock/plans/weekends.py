"""Race weekends from all four fact feeds: one wide row per race and driver, kept
up to date season by season, and each race split at the pit stops."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.plans.tables import RawFeeds, batch_dates, fact_state, latest_values
from paddock.session import checkpoint_dir, scratch_path
from paddock.sources import catalog

FACT_FEEDS = ("results", "qualifying", "pit_stops", "lap_times")
WEEKEND_COLUMNS = (
    "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, position INT, points FLOAT, "
    "qualifying_position INT, qualifying_ms INT, stops BIGINT, pit_ms BIGINT, laps BIGINT, best_lap_ms INT, race_year INT")


def weekends(feeds: RawFeeds) -> DataFrame:
    """Results, qualifying, pit stops and laps of each race and driver as one row.

    Each feed is reduced to the pair first, so several stops and laps never
    multiply each other. What a feed lacks stays NULL. The four are put together
    by adding their rows and grouping once, which combines in part before it
    shuffles and needs no chain of full joins.
    """
    pair = ["race_id", "driver_id"]
    best = F.least(*[lap_time_ms(F.col(session)) for session in ("q1", "q2", "q3")])
    milliseconds = F.col("milliseconds")
    parts = [
        fact_state(feeds, "results").select(*pair, "constructor_id", "grid", "position", "points"),
        latest_values(feeds, "qualifying", driver_id=F.col("driver_id"), position=F.col("position"), best_ms=best)
        .groupBy(*pair).agg(F.min("position").alias("qualifying_position"), F.min("best_ms").alias("qualifying_ms")),
        latest_values(feeds, "pit_stops", milliseconds=milliseconds)
        .groupBy(*pair).agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").alias("pit_ms")),
        latest_values(feeds, "lap_times", milliseconds=milliseconds)
        .groupBy(*pair).agg(F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_lap_ms"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*pair).agg(*[F.max(c).alias(c) for c in rows.columns if c not in pair])


def _calendar(feeds: RawFeeds, file_date: str | None) -> DataFrame:
    races = feeds["races"].where(F.col("file_date") == F.lit(file_date))
    return races.groupBy(F.col("raceId").alias("race_id")).agg(F.max("year").alias("race_year"))


def changed_races(feeds: RawFeeds, file_date: str, before: str | None) -> DataFrame:
    """``race_id, race_year, old_year`` of the races whose facts or season a batch changed: those
    that it has facts of, and those that joined, left or moved since the batch ``before``."""
    new, old = _calendar(feeds, file_date), _calendar(feeds, before).withColumnRenamed("race_year", "old_year")
    years = new.join(old, "race_id", "full")
    named = reduce(DataFrame.unionByName, [
        feeds[f].where(F.col("file_date") == F.lit(file_date)).select(F.col("raceId").alias("race_id")).distinct() for f in FACT_FEEDS])
    return years.join(named.distinct(), "race_id", "left_semi").unionByName(
        years.where(~F.col("race_year").eqNullSafe(F.col("old_year")))).distinct()


def _seasons(races: DataFrame) -> DataFrame:
    return races.select(F.explode(F.array("race_year", "old_year")).alias("race_year")).where("race_year IS NOT NULL").distinct()


def touched_seasons(feeds: RawFeeds, file_date: str, before: str | None) -> DataFrame:
    """Seasons that a batch changed: those that its changed races belong to or have left."""
    return _seasons(changed_races(feeds, file_date, before))


def refresh_weekends(spark: SparkSession, table: str, feeds: RawFeeds, file_date: str, before: str | None) -> None:
    """Replace the seasons of ``table`` that a batch touched; all others keep their files.

    ``before`` is the batch that the table holds already, None for an empty table.
    Only the facts of changed races are read; the other races of those seasons
    keep the rows that are stored.
    """
    changed = changed_races(feeds, file_date, before).checkpoint()
    seasons, races = _seasons(changed), changed.where("race_year IS NOT NULL").select("race_id", "race_year")
    wanted = races.select(F.col("race_id").alias("raceId"))
    facts = RawFeeds({feed: (lambda f=feed: feeds[f].where(F.col("file_date") <= F.lit(file_date))
                             .join(wanted, "raceId", "left_semi")) for feed in FACT_FEEDS})
    rows = weekends(facts).join(races, "race_id")
    if before is not None:
        kept = spark.table(table).join(seasons, "race_year", "left_semi").join(changed, "race_id", "left_anti")
        rows = rows.unionByName(kept.checkpoint())  # read before its files are dropped
    catalog.drop_partitions_append(spark, table, rows.hint("rebalance", "race_year"), "race_year", seasons)


def race_weekends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per race and driver found in any fact feed, as a catalog table laid
    out by season and refreshed batch by batch. Races that the latest calendar lacks
    are left out; drivers unknown to the driver list stay."""
    checkpoint_dir(spark)
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    database = catalog.create_database(spark, f"race_weekends_{uuid.uuid4().hex[:10]}", scratch_path(spark, "race-weekends"))
    table = f"{database}.race_weekends"
    catalog.declare_table(spark, table, WEEKEND_COLUMNS, "race_year")
    dates = batch_dates(feeds, "races")
    for before, file_date in zip([None, *dates], dates):
        refresh_weekends(spark, table, feeds, file_date, before)
    return spark.table(table)


def stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Laps of ``race_id, driver_id, lap, milliseconds`` split at the laps in ``stops``.

    A stop's lap belongs to the stint that it ends, and several stops on one lap end
    one stint. Races without any stop are left out: their stops are unknown. Laps
    and stops are put in one order and the stops counted along it, within the laps
    that one driver can do in one race.
    """
    pair = ["race_id", "driver_id"]
    ends = stops.where("lap IS NOT NULL").select(*pair, "lap").distinct().withColumn("stopped", F.lit(1))
    known = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
    earlier = Window.partitionBy(*pair).orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    events = known.select(*pair, "lap", "milliseconds", F.lit(True).alias("driven")).unionByName(ends, allowMissingColumns=True)
    stint = F.coalesce(F.sum("stopped").over(earlier), F.lit(0)) + 1
    return (events.withColumn("stint", stint.cast("int")).where("driven").groupBy(*pair, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("mean_ms")))


def race_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's race split at the pit stops, with the pace of each stint."""
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    return stints(latest_values(feeds, "lap_times", milliseconds=F.col("milliseconds")),
                  latest_values(feeds, "pit_stops", lap=F.col("lap")))
