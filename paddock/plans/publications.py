"""Results, scores and standings published together, batch by batch.

Each batch adds one publication. It stores only the seasons that the batch changed,
for all four tables, in new folders that nobody reads yet. One line for each such
season is then added to the log, all of them in one file: from then on readers find
the publication complete. For every season they take the newest publication that
holds it, up to the one they ask for, so earlier publications stay readable.

A run that stops before the log is written leaves folders that no reader looks at,
and publishing the batch again writes new ones.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import load_time
from paddock.operators.storage import path_exists
from paddock.plans.derive import (CALCULATED_SCHEMA, RACE_RESULTS_COLUMNS, RACE_RESULTS_KEY, scored_results,
                                  season_standings)
from paddock.plans.load import STANDING_ENTITIES, changed_seasons, enriched_batch, merged_scores
from paddock.plans.tables import RawFeeds, batch_dates, batch_tables
from paddock.session import checkpoint_dir, scratch_path

LOG = "file_date STRING, publication STRING, race_year INT"
SCHEMAS = {
    "race_results": "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
                    "driver_id BIGINT, driver_number INT, driver_name STRING, driver_nationality STRING, team STRING, grid INT, "
                    "fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, created_date TIMESTAMP",
    "driver_standings": "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT",
    "constructor_standings": "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    "calculated_results": CALCULATED_SCHEMA,
}
POINTS = {"race_results": "points", "driver_standings": "total_points", "constructor_standings": "total_points",
          "calculated_results": "calculated_points"}


class Publications:
    """The publications under ``root``, written by one process at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """``file_date, publication, race_year``: the seasons that each complete publication stored."""
        if not path_exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.root}/log")

    def dates(self) -> list[str]:
        """The complete publications, in order."""
        return [r[0] for r in self.log().select("file_date").distinct().orderBy("file_date").collect()]

    def stored(self, table: str) -> DataFrame:
        """All stored rows of ``table``, with the publication that each belongs to."""
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], f"{SCHEMAS[table]}, publication STRING")
        return self.spark.read.schema(f"{SCHEMAS[table]}, publication STRING").parquet(f"{self.root}/{table}")

    def seasons(self, file_date: str | None = None) -> DataFrame:
        """For each season, the publication that holds it as of ``file_date``."""
        log = self.log() if file_date is None else self.log().where(F.col("file_date") <= F.lit(file_date))
        return log.where("race_year IS NOT NULL").groupBy("race_year").agg(F.max_by("publication", "file_date").alias("publication"))

    def read(self, table: str, file_date: str | None = None) -> DataFrame:
        """``table`` in the publication ``file_date``, by default the latest complete one."""
        if file_date is not None and file_date not in self.dates():
            raise ValueError(f"nothing was published for {file_date}")
        return self.stored(table).join(self.seasons(file_date), ["race_year", "publication"], "left_semi") \
            .select(*[f.name for f in self.spark.createDataFrame([], SCHEMAS[table]).schema])

    def publish(self, tables: dict[str, DataFrame], seasons: DataFrame, file_date: str) -> None:
        """Publish ``seasons`` of all four ``tables``; every other season stays as it was.

        A batch without any season is published too: its log line names none.
        """
        publication = f"{file_date}-{uuid.uuid4().hex[:12]}"
        for name in SCHEMAS:
            tables[name].hint("rebalance", "race_year").write.partitionBy("race_year").parquet(
                f"{self.root}/{name}/publication={publication}")
        none = self.spark.createDataFrame([(None,)], "race_year INT")
        (seasons.select("race_year").unionByName(none).select(F.lit(file_date).alias("file_date"),
                                                             F.lit(publication).alias("publication"), "race_year")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/log"))

    def totals(self) -> DataFrame:
        """Rows and points of each table in each publication: ``file_date, table_name, rows, points``.

        Every table is read once, however many publications there are.
        """
        counts = reduce(DataFrame.unionByName, [
            self.stored(name).groupBy("publication", "race_year").agg(
                F.count(F.lit(1)).alias("rows"), F.sum(F.col(points).cast("double")).alias("points"))
            .withColumn("table_name", F.lit(name)) for name, points in POINTS.items()]).checkpoint()
        names = self.spark.createDataFrame([(name,) for name in POINTS], "table_name STRING")
        found = [names.join(counts.join(self.seasons(date), ["race_year", "publication"], "left_semi"), "table_name", "left")
                 .groupBy("table_name").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                                            F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
                 .select(F.lit(date).alias("file_date"), "table_name", "rows", "points") for date in self.dates()]
        empty = self.spark.createDataFrame([], "file_date STRING, table_name STRING, rows BIGINT, points DOUBLE")
        return reduce(DataFrame.unionByName, found, empty)


def publish_batch(published: Publications, feeds: RawFeeds, file_date: str) -> None:
    """Bring all four tables from the latest publication to their state after batch ``file_date``.

    Batches are published in date order; one that is published already stays as it is.
    """
    dates = published.dates()
    if file_date in dates:
        return
    if dates and file_date < dates[-1]:
        raise ValueError(f"{file_date} comes before the latest publication, {dates[-1]}")
    batch, clock = batch_tables(feeds, file_date), _dt.datetime.fromisoformat(file_date)
    rows = enriched_batch(batch, file_date, clock).where("race_year IS NOT NULL").checkpoint()
    scored = scored_results(*[batch[feed] for feed in ("results", "races", "drivers", "constructors")]) \
        .where("race_year IS NOT NULL").checkpoint()
    results, scores = published.read("race_results"), published.read("calculated_results")
    seasons = changed_seasons(rows, results).union(changed_seasons(scored, scores)).distinct().checkpoint()

    kept = results.join(seasons, "race_year", "left_semi").join(rows.select(*RACE_RESULTS_KEY), RACE_RESULTS_KEY, "left_anti")
    changed = kept.select(*RACE_RESULTS_COLUMNS).unionByName(rows.select(*RACE_RESULTS_COLUMNS)).checkpoint()
    standings = {name: season_standings(changed, entity) for name, entity in STANDING_ENTITIES.items()}
    published.publish({"race_results": changed, **standings,
                       "calculated_results": merged_scores(scores.join(seasons, "race_year", "left_semi"), scored, load_time(clock))},
                      seasons, file_date)


def publish_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every batch in date order; the rows and points of each table in each publication."""
    checkpoint_dir(spark)
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    published = Publications(spark, scratch_path(spark, "publications"))
    for file_date in batch_dates(feeds):
        publish_batch(published, feeds, file_date)
    return published.totals()
