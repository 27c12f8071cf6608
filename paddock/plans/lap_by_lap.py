"""How each race unfolded: gaps on every lap, and who passed whom where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.tables import RawFeeds, latest_values

PAIR = ("race_id", "driver_id")
LAPS_PER_TASK = 500_000  # whose fields are gathered by one task; a race is never split


def gaps(laps: DataFrame) -> DataFrame:
    """Elapsed time and gaps for ``race_id, driver_id, lap, milliseconds``.

    The elapsed time is known as long as every lap from the first on has a time.
    Cars are compared at the end of the same lap, lapped ones included; those
    without an elapsed time have no gaps and count for nobody else's. Cars level on
    time have equal gaps, and the leader has none ahead. Laps numbered below 1 are
    left out. No window holds more than one driver's race or one lap's field.
    """
    so_far = Window.partitionBy(*PAIR).orderBy("lap")
    field = Window.partitionBy("race_id", "lap")
    elapsed = F.when(F.count("milliseconds").over(so_far) == F.col("lap"), F.sum("milliseconds").over(so_far))
    ahead = F.max("elapsed_ms").over(field.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1))
    return laps.where("lap >= 1").withColumn("elapsed_ms", elapsed).select(
        *PAIR, "lap", "elapsed_ms", (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - ahead).alias("gap_ahead_ms"))


def race_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's elapsed time, gap to the leader and gap to the car ahead, lap by lap."""
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    return gaps(latest_values(feeds, "lap_times", milliseconds=F.col("milliseconds")))


def passes(laps: DataFrame, stops: DataFrame, tasks: int | None = None) -> DataFrame:
    """Passes made and suffered, from ``race_id, driver_id, lap, position`` and stops.

    A driver passes another on a lap that begins behind the other and ends ahead.
    If either stopped on that lap or the one before, it is a pit pass. Both need a
    position on both laps. Races without any stop are left out: their stops are
    unknown. Each lap's field is gathered into one array, as long as the grid, and
    searched there, so no pairs of drivers become rows. Whole races are dealt out once, to
    ``tasks`` if given, and all steps follow there; more tasks need less memory each.
    """
    stopped = stops.select(*PAIR, "lap").distinct().withColumn("stopped", F.lit(True))
    known = laps.join(stops.select("race_id").distinct(), "race_id", "left_semi").join(stopped, [*PAIR, "lap"], "left")
    own = Window.partitionBy(*PAIR).orderBy("lap")
    dealt = known.repartition(tasks, "race_id") if tasks else known.repartition("race_id")
    moves = dealt.select(*PAIR, "lap", F.col("position").alias("now"), F.max("position").over(own.rangeBetween(-1, -1)).alias("was"),
                         F.coalesce(F.max("stopped").over(own.rangeBetween(-1, 0)), F.lit(False)).alias("pitted"))
    placed = F.when(F.col("was").isNotNull() & F.col("now").isNotNull(), F.struct("was", "now", "pitted"))
    fields = moves.groupBy("race_id", "lap").agg(
        F.collect_list(placed).alias("field"), F.collect_list(F.struct("driver_id", "was", "now", "pitted")).alias("cars"))
    cars = fields.select("race_id", "field", F.explode("cars").alias("car"))

    def number(made: bool, in_pits: bool) -> Column:
        def counts(other: Column) -> Column:
            behind, ahead = (F.col("car"), other) if made else (other, F.col("car"))
            passed = (behind["was"] > ahead["was"]) & (behind["now"] < ahead["now"])
            return passed & ((behind["pitted"] | ahead["pitted"]) == F.lit(in_pits))
        return F.sum(F.size(F.filter("field", counts)))

    return cars.groupBy("race_id", F.col("car.driver_id").alias("driver_id")).agg(
        number(True, False).alias("track_passes"), number(False, False).alias("track_losses"),
        number(True, True).alias("pit_passes"), number(False, True).alias("pit_losses"))


def on_track_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes that each driver made and suffered in each race, on the track and through stops."""
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    return passes(latest_values(feeds, "lap_times", position=F.col("position")),
                  latest_values(feeds, "pit_stops", lap=F.col("lap")), 1 + feeds["lap_times"].count() // LAPS_PER_TASK)
