"""Processed tables: how a raw feed batch becomes a processed table's rows.

Every feed is declared as data: its projection (renames, drops, derived
columns), the key that must be unique within a batch, the key it is stored
by, how it is written (replace whole, or upsert), and its layout. The same
declarations drive the incremental loaders (one batch at a time) and the
set-based rebuild (all batches in one pass), so both give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, timestamp_from_parts, whole_number
from paddock.operators.changes import keep_first_by, keep_last_by, unique_by_key
from paddock.sources.feeds import FEED_ORDER, read_feed

# Races per storage partition of the fact tables. One folder per race would
# mean millions of tiny folders at scale; a block of consecutive race ids
# keeps a race's rows together and a batch's rewrites narrow.
RACES_PER_BLOCK = 500
RACE_BLOCK = "race_block"


def race_block(race_id: Column, width: int = RACES_PER_BLOCK) -> Column:
    """Storage partition of a race: consecutive race ids share a block."""
    return F.floor(race_id / F.lit(width)).cast("bigint")


@dataclass(frozen=True)
class ProcessedTable:
    """Declaration of one processed table."""

    name: str
    columns: list[tuple[str, str | Callable[[], Column]]]
    write: str                          # "overwrite" (snapshot) or "upsert"
    unique_raw_key: list[str] = field(default_factory=list)
    store_key: list[str] = field(default_factory=list)
    partition_by: str | None = None

    def project(self, raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        exprs = [(F.col(expr) if isinstance(expr, str) else expr()).alias(name)
                 for name, expr in self.columns]
        return raw.select(*exprs, *extra)

    @property
    def by_race(self) -> bool:
        """Whether rows that must be compared with each other always share their race."""
        return self.partition_by == RACE_BLOCK and "raceId" in self.unique_raw_key

    @property
    def business_columns(self) -> list[str]:
        return [name for name, _ in self.columns]


PROCESSED: dict[str, ProcessedTable] = {
    "circuits": ProcessedTable(
        "circuits",
        [("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
         ("location", "location"), ("country", "country"), ("latitude", "lat"),
         ("longitude", "lng"), ("altitude", "alt")],
        "overwrite", store_key=["circuit_id"]),
    "races": ProcessedTable(
        "races",
        [("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
         ("circuit_id", "circuitId"), ("name", "name"),
         ("race_timestamp", lambda: timestamp_from_parts(F.col("date"), F.col("time")))],
        "overwrite", store_key=["race_id"], partition_by="race_year"),
    "constructors": ProcessedTable(
        "constructors",
        [("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
         ("name", "name"), ("nationality", "nationality")],
        "overwrite", store_key=["constructor_id"]),
    "drivers": ProcessedTable(
        "drivers",
        [("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
         ("code", "code"), ("name", lambda: full_name(F.col("name.forename"), F.col("name.surname"))),
         ("dob", "dob"), ("nationality", "nationality")],
        "overwrite", store_key=["driver_id"]),
    "results": ProcessedTable(
        "results",
        [("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
         ("position", "position"), ("position_text", "positionText"),
         ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
         ("time", "time"), ("milliseconds", "milliseconds"),
         ("fastest_lap", "fastestLap"), ("rank", "rank"),
         ("fastest_lap_time", "fastestLapTime"), ("fastest_lap_speed", "fastestLapSpeed")],
        "upsert", unique_raw_key=["resultId"], store_key=["race_id", "driver_id"],
        partition_by=RACE_BLOCK),
    "pit_stops": ProcessedTable(
        "pit_stops",
        [("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"),
         ("lap", "lap"), ("time", "time"), ("duration", "duration"),
         ("milliseconds", "milliseconds")],
        "upsert", unique_raw_key=["raceId", "driverId", "stop"],
        store_key=["race_id", "driver_id", "stop"], partition_by=RACE_BLOCK),
    "lap_times": ProcessedTable(
        "lap_times",
        [("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
         ("position", "position"), ("time", "time"),
         ("milliseconds", lambda: whole_number(F.col("milliseconds")))],
        "upsert", unique_raw_key=["raceId", "driverId", "lap"],
        store_key=["race_id", "driver_id", "lap"], partition_by=RACE_BLOCK),
    "qualifying": ProcessedTable(
        "qualifying",
        [("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), ("number", "number"),
         ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3")],
        "upsert", unique_raw_key=["qualifyId", "raceId"],
        store_key=["qualify_id", "race_id"], partition_by=RACE_BLOCK),
}


def clean_batch(feed: str, raw: DataFrame, batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """Apply a fact feed's within-batch rules to raw rows.

    Exact repeats count once; two different rows with one key fail the run.
    For results, of rows sharing (race, driver) only the lowest resultId is
    kept. ``batch_cols`` (the batch date) joins every key when several
    batches are cleaned in one pass. Snapshot feeds pass through.
    """
    spec = PROCESSED[feed]
    if spec.write != "upsert":
        return raw
    keys = list(batch_cols) + spec.unique_raw_key
    unique = unique_by_key(raw, keys, what=feed)
    if feed == "results":
        unique = keep_first_by(unique, list(batch_cols) + ["raceId", "driverId"], ["resultId"])
    return unique


def shape_batch(feed: str, raw: DataFrame, batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean then project one feed's raw rows into processed columns."""
    return PROCESSED[feed].project(clean_batch(feed, raw, batch_cols), batch_cols)


class RawFeeds:
    """The raw feeds of every batch, each a DataFrame with a ``file_date`` column.

    Built either from an archive folder holding one Parquet table per feed
    (``<folder>/<feed>.parquet``), or from dated batch folders of raw files.
    """

    def __init__(self, frames: Mapping[str, Callable[[], DataFrame]]):
        self._frames = dict(frames)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._frames[feed]()

    @classmethod
    def from_parquet_folder(cls, spark: SparkSession, folder: str) -> "RawFeeds":
        base = folder.rstrip("/")
        return cls({feed: (lambda f=feed: spark.read.parquet(f"{base}/{f}.parquet"))
                    for feed in FEED_ORDER})

    @classmethod
    def from_batch_folders(cls, spark: SparkSession, raw_root: str,
                           file_dates: list[str]) -> "RawFeeds":
        def all_batches(feed: str) -> DataFrame:
            frames = [read_feed(spark, raw_root, d, feed).withColumn("file_date", F.lit(d))
                      for d in file_dates]
            out = frames[0]
            for frame in frames[1:]:
                out = out.unionByName(frame)
            return out
        return cls({feed: (lambda f=feed: all_batches(f)) for feed in FEED_ORDER})


def all_snapshots(feeds: RawFeeds, feed: str) -> DataFrame:
    """Every batch's snapshot of a dimension feed, keyed by ``file_date``."""
    return PROCESSED[feed].project(feeds[feed], ("file_date",))


def fact_batches(feeds: RawFeeds, feed: str, up_to: str | None = None) -> DataFrame:
    """Every batch of a fact feed, cleaned per batch, with ``file_date``."""
    raw = feeds[feed]
    if up_to is not None:
        raw = raw.filter(F.col("file_date") <= F.lit(up_to))
    return shape_batch(feed, raw, ("file_date",))


def fact_state(feeds: RawFeeds, feed: str, up_to: str | None = None) -> DataFrame:
    """A fact table as stored after loading every batch up to ``up_to`` in
    date order: per key, the row of the latest batch holding it."""
    # Both reductions combine partially before their shuffle, so repeated
    # copies of a row collapse on the map side however many there are.
    batches = fact_batches(feeds, feed, up_to)
    return keep_last_by(batches, PROCESSED[feed].store_key, ["file_date"])


def latest_values(feeds: RawFeeds, feed: str, **values: Column) -> DataFrame:
    """Chosen ``values`` of each key of a fact table, from the latest batch holding it.

    Reads only the columns named and reduces once, for reports. Rows of one key
    and batch are taken to be copies, which loading checks.
    """
    spec = PROCESSED[feed]
    batch = F.to_date("file_date")
    rows = spec.project(feeds[feed], ("file_date",)).select(
        *spec.store_key, batch.alias("_batch"), *[value.alias(name) for name, value in values.items()])
    return rows.groupBy(*spec.store_key).agg(*[F.max_by(name, "_batch").alias(name) for name in values])


def batch_dates(feeds: RawFeeds, feed: str = "results") -> list[str]:
    """The dates of a feed's batches, in order (one value for each batch)."""
    return [r[0] for r in feeds[feed].select("file_date").distinct()
            .filter("file_date IS NOT NULL").orderBy("file_date").collect()]


def batch_tables(feeds: RawFeeds, file_date: str) -> dict[str, DataFrame]:
    """One batch's results and snapshots as processed tables, by feed name."""
    return {feed: shape_batch(feed, feeds[feed].filter(F.col("file_date") == F.lit(file_date)))
            for feed in ("results", "races", "circuits", "drivers", "constructors")}


def last_batch(feeds: RawFeeds, feed: str = "circuits") -> str:
    """The latest batch date present (a single-row aggregate)."""
    return feeds[feed].agg(F.max("file_date")).first()[0]
