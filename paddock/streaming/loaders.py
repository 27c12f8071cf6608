"""Continuous loading: batch folders arriving in a landing area are picked up
by Structured Streaming file sources and applied with ``foreachBatch``.

Landing layout is the raw layout: ``<landing>/<file_date>/<feed file or
folder>``. The batch date of every row comes from its file's path. Progress
(which files were applied) lives in the query's checkpoint, so a stopped job
resumes where it left off; each arrival is applied as a keyed upsert, which
is idempotent, so a micro-batch replayed after a failure changes nothing.
Within a micro-batch, batch dates are applied in date order.

Jobs run with ``availableNow``: they process what has arrived and stop, which
suits a scheduler; the same functions run continuously with a processing-time
trigger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import load
from paddock.plans.laps import lap_summary
from paddock.plans.tables import PROCESSED, RACE_BLOCK, race_block
from paddock.sources.feeds import FEEDS

DATE_IN_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def batch_date_from_path() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1)


def feed_stream(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """A streaming DataFrame of one feed's rows from every arriving batch
    folder, with the batch date as ``file_date``."""
    spec = FEEDS[feed]
    reader = spark.readStream.schema(spec.schema)
    path = f"{landing_root.rstrip('/')}/*/{spec.location}"
    if spec.fmt == "csv":
        stream = reader.csv(path, header=spec.header, ignoreLeadingWhiteSpace=False,
                            ignoreTrailingWhiteSpace=False)
    else:
        stream = reader.json(path, multiLine=spec.multi_line)
    return stream.withColumn("file_date", batch_date_from_path())


def _arrival_dates(batch: DataFrame) -> list[str]:
    """Batch dates in one micro-batch (one value per arrived folder)."""
    return [r[0] for r in batch.select("file_date").distinct().orderBy("file_date").collect()]


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _each_arrival(apply_one):
    def handler(batch: DataFrame, epoch_id: int) -> None:
        dates = _arrival_dates(batch)
        if len(dates) == 1:  # reading the files again costs less than keeping all their rows
            apply_one(batch.drop("file_date"), dates[0])
            return
        batch.persist()
        try:
            for file_date in dates:
                apply_one(batch.filter(F.col("file_date") == F.lit(file_date)).drop("file_date"),
                          file_date)
        finally:
            batch.unpersist()
    return handler


def stream_feed_upserts(wh: load.Warehouse, landing_root: str, feed: str, checkpoint: str,
                        data_source: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Upsert every arrived batch of a fact feed into its processed table, as
    the batch loader does; returns the stored table."""
    spec = PROCESSED[feed]

    def apply_one(raw: DataFrame, file_date: str) -> None:
        rows = load.stamped_rows(feed, raw, file_date, data_source, clock)
        wh.processed.upsert(rows, feed, spec.store_key, RACE_BLOCK, gathered=spec.by_race)

    _run(feed_stream(wh.spark, landing_root, feed), _each_arrival(apply_one), checkpoint)
    return wh.processed.read(feed)


def stream_race_progress(wh: load.Warehouse, landing_root: str, checkpoint: str,
                         data_source: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Keep per (race, driver) lap figures current as lap batches arrive.

    Each arrival is upserted into the lap table (a resent lap replaces its
    earlier value); the figures of the (race, driver) pairs it touched are
    then recomputed from the stored laps of their partitions and upserted into
    ``race_progress``.
    """
    spec = PROCESSED["lap_times"]

    def apply_one(raw: DataFrame, file_date: str) -> None:
        rows = load.stamped_rows("lap_times", raw, file_date, data_source, clock)
        wh.processed.upsert(rows, "lap_times", spec.store_key, RACE_BLOCK, gathered=spec.by_race)
        stored = wh.processed.read("lap_times")
        touched = stored.where(F.col("file_date") == F.lit(file_date)).select(RACE_BLOCK, "race_id", "driver_id").distinct()
        laps = wh.processed.read_partitions("lap_times", touched, RACE_BLOCK)
        figures = lap_summary(laps).join(touched, ["race_id", "driver_id"], "left_semi")
        wh.presentation.upsert(figures.withColumn(RACE_BLOCK, race_block(F.col("race_id"))), "race_progress",
                               ["race_id", "driver_id"], RACE_BLOCK)

    _run(feed_stream(wh.spark, landing_root, "lap_times"), _each_arrival(apply_one), checkpoint)
    return wh.presentation.read("race_progress").drop(RACE_BLOCK)


def stream_season_standings(wh: load.Warehouse, landing_root: str, checkpoint: str,
                            data_source: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Keep season standings current as result batches arrive.

    For each arrival: load that batch's dimension snapshots from its folder,
    upsert its results, enrich them into race_results, and recompute the
    standings of the seasons it touched (a correction moves points between
    standings rows).
    """
    spec = PROCESSED["results"]

    def apply_one(raw: DataFrame, file_date: str) -> None:
        for feed in ("circuits", "races", "constructors", "drivers"):
            load.load_feed(wh, landing_root, feed, file_date, data_source, clock)
        rows = load.stamped_rows("results", raw, file_date, data_source, clock)
        wh.processed.upsert(rows, "results", spec.store_key, RACE_BLOCK)
        load.refresh_standings(wh, load.update_race_results(wh, load.loaded_batch(wh, file_date), file_date, clock))

    _run(feed_stream(wh.spark, landing_root, "results"), _each_arrival(apply_one), checkpoint)
    return wh.presentation.read("driver_standings")
