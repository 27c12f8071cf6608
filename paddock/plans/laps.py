"""Race-pace figures from the processed fact tables: fastest laps, per-driver
lap and pit-stop summaries, best qualifying times, lap-time quantiles,
orphaned results and enriched lap rows.

Inputs are the fact tables as stored after every batch (latest batch's row
per key), derived set-based from the raw feed tables. Per-driver figures are
plain grouped aggregates: Spark combines partial aggregates on the map side,
so a driver holding a large share of all laps costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.plans.explore import batch_snapshot
from paddock.plans.tables import RawFeeds, fact_state, latest_values


def processed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A fact table as stored after loading every batch in date order."""
    return fact_state(RawFeeds.from_parquet_folder(spark, tables_dir), feed)


def times(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The key and ``milliseconds`` of every current lap or pit stop."""
    return latest_values(RawFeeds.from_parquet_folder(spark, tables_dir), feed, milliseconds=F.col("milliseconds"))


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race, every lap whose time equals the race's fastest (ties kept).

    The fastest time per race is a grouped minimum (combined on the map
    side); laps then meet it on (race, time), so even a race holding a large
    share of all laps is spread over tasks by lap time.
    """
    laps = times(spark, tables_dir, "lap_times").filter(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"], "left_semi") \
        .select("race_id", "driver_id", "lap", "milliseconds")


def driver_race_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (race, driver): laps recorded and best, total and mean lap time."""
    return lap_summary(times(spark, tables_dir, "lap_times"))


def lap_summary(laps: DataFrame) -> DataFrame:
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.avg("milliseconds").alias("mean_ms"))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (race, driver): stops, and total and longest stop time."""
    stops = times(spark, tables_dir, "pit_stops")
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"))


def qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per qualifying entry, the best of the three session times in ms;
    texts of another form are ignored."""
    best = F.least(*[lap_time_ms(F.col(session)) for session in ("q1", "q2", "q3")])
    return latest_values(RawFeeds.from_parquet_folder(spark, tables_dir), "qualifying",
                         driver_id=F.col("driver_id"), best_ms=best)


def lap_time_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per race: exact lap count and approximate median and 90th percentile
    lap time (values that occur; rank error at most n / accuracy)."""
    laps = times(spark, tables_dir, "lap_times").filter(F.col("milliseconds").isNotNull())
    return laps.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).alias("median_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).alias("p90_ms"))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose race, driver or team the latest snapshots lack,
    with a flag per missing match."""
    results = processed(spark, tables_dir, "results") \
        .select("result_id", "race_id", "driver_id", "constructor_id")

    def present(feed: str, key: str, flag: str) -> DataFrame:
        return batch_snapshot(spark, tables_dir, feed).select(key).distinct() \
            .withColumn(flag, F.lit(True))
    flagged = (results
               .join(present("races", "race_id", "_race"), "race_id", "left")
               .join(present("drivers", "driver_id", "_driver"), "driver_id", "left")
               .join(present("constructors", "constructor_id", "_team"), "constructor_id", "left"))
    out = flagged.select(
        "result_id", "race_id", "driver_id", "constructor_id",
        F.col("_race").isNull().alias("missing_race"),
        F.col("_driver").isNull().alias("missing_driver"),
        F.col("_team").isNull().alias("missing_team"))
    return out.filter(F.col("missing_race") | F.col("missing_driver") | F.col("missing_team"))


def lap_times_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current lap row whose race and driver exist, with season, race
    name and driver name attached."""
    laps = times(spark, tables_dir, "lap_times") \
        .select("race_id", "driver_id", "lap", "milliseconds")
    races = batch_snapshot(spark, tables_dir, "races") \
        .select("race_id", "race_year", F.col("name").alias("race_name"))
    drivers = batch_snapshot(spark, tables_dir, "drivers") \
        .select("driver_id", F.col("name").alias("driver_name"))
    return laps.join(races, "race_id", "inner").join(drivers, "driver_id", "inner") \
        .select("race_id", "driver_id", "lap", "milliseconds", "race_year", "race_name",
                "driver_name")


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per race in the processed results, newest race id first."""
    results = processed(spark, tables_dir, "results")
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy(F.col("race_id").desc())


# The same results stated in SQL (DuckDB over the raw feed tables), for tests.
def _state_sql(table: str, key: str) -> str:
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM {table}) "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date DESC) = 1)")


_LAPS = ("(SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, "
         "TRY_CAST(regexp_extract(milliseconds, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) "
         f"AS milliseconds FROM {_state_sql('lap_times', 'raceId, driverId, lap')})")
_STOPS = ("(SELECT raceId AS race_id, driverId AS driver_id, stop, milliseconds "
          f"FROM {_state_sql('pit_stops', 'raceId, driverId, stop')})")

DRIVER_RACE_LAPS_SQL = (f"SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms, "
                        f"sum(milliseconds)::BIGINT AS total_ms, avg(milliseconds) AS mean_ms "
                        f"FROM {_LAPS} l GROUP BY race_id, driver_id")
FASTEST_LAP_PER_RACE_SQL = (f"SELECT race_id, driver_id, lap, milliseconds FROM {_LAPS} l "
                            f"WHERE milliseconds IS NOT NULL QUALIFY milliseconds = "
                            f"min(milliseconds) OVER (PARTITION BY race_id)")
PIT_STOP_SUMMARY_SQL = (f"SELECT race_id, driver_id, count(*) AS stops, "
                        f"sum(milliseconds)::BIGINT AS total_ms, max(milliseconds) AS longest_ms "
                        f"FROM {_STOPS} s GROUP BY race_id, driver_id")

def _results_state_sql() -> str:
    return ("(SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM results) QUALIFY row_number() "
            "OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1) "
            "QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC) = 1)")


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE file_date = (SELECT max(file_date) FROM {table}))"


QUALIFYING_BEST_TIMES_SQL = (
    "SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
    "CAST(least(" + ", ".join(
        f"CASE WHEN regexp_matches({q}, '^[0-9]+:[0-9]{{2}}[.][0-9]{{3}}$') THEN "
        f"CAST(split_part({q}, ':', 1) AS BIGINT) * 60000 + "
        f"CAST(split_part(split_part({q}, ':', 2), '.', 1) AS BIGINT) * 1000 + "
        f"CAST(split_part({q}, '.', 2) AS BIGINT) END" for q in ("q1", "q2", "q3"))
    + f") AS INTEGER) AS best_ms FROM {_state_sql('qualifying', 'qualifyId, raceId')}")

ORPHAN_RESULTS_SQL = (
    "SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, "
    "r.constructorId AS constructor_id, "
    f"r.raceId NOT IN (SELECT raceId FROM {_latest('races')}) AS missing_race, "
    f"r.driverId NOT IN (SELECT driverId FROM {_latest('drivers')}) AS missing_driver, "
    f"r.constructorId NOT IN (SELECT constructorId FROM {_latest('constructors')}) AS missing_team "
    f"FROM {_results_state_sql()} r WHERE missing_race OR missing_driver OR missing_team")

LAP_TIMES_ENRICHED_SQL = (
    "SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, ra.year AS race_year, "
    "ra.name AS race_name, d.name.forename || ' ' || d.name.surname AS driver_name "
    f"FROM {_LAPS} l JOIN {_latest('races')} ra ON ra.raceId = l.race_id "
    f"JOIN {_latest('drivers')} d ON d.driverId = l.driver_id")

PARTITION_PROFILE_SQL = (f"SELECT raceId AS race_id, count(*) AS rows FROM {_results_state_sql()} r "
                         "GROUP BY raceId ORDER BY raceId DESC")

RESCORE_TOP_TEN_SQL = (
    "SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, "
    "CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points "
    f"FROM {_results_state_sql()} r")

DELETE_LOW_FINISHES_SQL = (
    "SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points "
    f"FROM {_results_state_sql()} r WHERE position IS NULL OR position <= 10")

RESULTS_LOCATION_SQL = (
    "SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, position, points, file_date "
    f"FROM {_results_state_sql()} r")


def pit_stop_times_by_circuit(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Per circuit and season: stops, and the approximate median and the mean
    stop time, to compare pit lanes. Circuits and seasons come from the
    latest race calendar; stops of unknown races are left out."""
    stops = times(spark, tables_dir, "pit_stops").filter(F.col("milliseconds").isNotNull())
    races = batch_snapshot(spark, tables_dir, "races").select("race_id", "race_year", "circuit_id")
    return stops.join(races, "race_id", "inner").groupBy("circuit_id", "race_year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile_approx("milliseconds", 0.5, accuracy).alias("median_ms"),
        F.avg("milliseconds").alias("mean_ms"))


def fastest_lap_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and driver: races in which the driver set the race's
    fastest recorded lap (a shared fastest time counts for each holder)."""
    fastest = fastest_lap_per_race(spark, tables_dir).select("race_id", "driver_id").distinct()
    races = batch_snapshot(spark, tables_dir, "races").select("race_id", "race_year")
    drivers = batch_snapshot(spark, tables_dir, "drivers") \
        .select("driver_id", F.col("name").alias("driver_name"))
    return (fastest.join(races, "race_id", "inner").join(drivers, "driver_id", "inner")
            .groupBy("race_year", "driver_id", "driver_name")
            .agg(F.count(F.lit(1)).alias("fastest_laps")))


def qualifying_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per qualifying entry with a session time: the best time, the race's
    fastest best time (pole) and the gap to it in ms and percent."""
    best = qualifying_best_times(spark, tables_dir).filter(F.col("best_ms").isNotNull())
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id", "inner").select(
        "qualify_id", "race_id", "driver_id", "best_ms", "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        ((F.col("best_ms") - F.col("pole_ms")) * 100.0 / F.col("pole_ms")).alias("gap_pct"))


_QUALI_BEST = QUALIFYING_BEST_TIMES_SQL

FASTEST_LAP_HOLDERS_SQL = (
    f"WITH fastest AS ({FASTEST_LAP_PER_RACE_SQL}) "
    "SELECT ra.year AS race_year, f.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name, "
    "count(DISTINCT f.race_id) AS fastest_laps "
    f"FROM (SELECT DISTINCT race_id, driver_id FROM fastest) f "
    f"JOIN {_latest('races')} ra ON ra.raceId = f.race_id "
    f"JOIN {_latest('drivers')} d ON d.driverId = f.driver_id "
    "GROUP BY ra.year, f.driver_id, driver_name")

QUALIFYING_GAP_TO_POLE_SQL = (
    f"WITH best AS (SELECT * FROM ({_QUALI_BEST}) WHERE best_ms IS NOT NULL) "
    "SELECT b.qualify_id, b.race_id, b.driver_id, b.best_ms, p.pole_ms, "
    "b.best_ms - p.pole_ms AS gap_ms, (b.best_ms - p.pole_ms) * 100.0 / p.pole_ms AS gap_pct "
    "FROM best b JOIN (SELECT race_id, min(best_ms) AS pole_ms FROM best GROUP BY race_id) p "
    "ON p.race_id = b.race_id")


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per circuit and season, every lap that equals the fastest recorded there, and
    whether it beat all earlier seasons. Equalling an earlier time is no record.

    Laps without a time or of unknown races don't count. Names are as given, NULL
    where the circuit or driver is unknown. The window runs over one row per season
    of a circuit; laps then meet their season's best on the time itself, which
    spreads the laps of a busy circuit.
    """
    def names(feed: str, key: str, name: str) -> DataFrame:
        return batch_snapshot(spark, tables_dir, feed).groupBy(key).agg(F.max("name").alias(name))

    laps = times(spark, tables_dir, "lap_times").filter(F.col("milliseconds").isNotNull())
    races = batch_snapshot(spark, tables_dir, "races").select("race_id", "race_year", "circuit_id").distinct()
    driven = laps.join(races, "race_id")
    earlier = Window.partitionBy("circuit_id").orderBy("race_year") \
        .rowsBetween(Window.unboundedPreceding, -1)
    best = (driven.groupBy("circuit_id", "race_year").agg(F.min("milliseconds").alias("milliseconds"))
            .withColumn("earlier_best_ms", F.min("milliseconds").over(earlier)))
    return (driven.join(best, ["circuit_id", "race_year", "milliseconds"])
            .join(names("circuits", "circuit_id", "circuit_name"), "circuit_id", "left")
            .join(names("drivers", "driver_id", "driver_name"), "driver_id", "left")
            .select("circuit_id", "circuit_name", "race_year", "race_id", "driver_id", "driver_name", "lap",
                    "milliseconds", "earlier_best_ms",
                    F.coalesce(F.col("milliseconds") < F.col("earlier_best_ms"), F.lit(True)).alias("is_record")))


CIRCUIT_LAP_RECORDS_SQL = f"""
WITH driven AS (
    SELECT DISTINCT ra.circuitId AS circuit_id, ra.year AS race_year, l.race_id, l.driver_id, l.lap, l.milliseconds
    FROM {_LAPS} l JOIN {_latest('races')} ra ON ra.raceId = l.race_id WHERE l.milliseconds IS NOT NULL)
SELECT d.circuit_id, (SELECT max(name) FROM {_latest('circuits')} c WHERE c.circuitId = d.circuit_id) AS circuit_name,
       d.race_year, d.race_id, d.driver_id,
       (SELECT max(n.name.forename || ' ' || n.name.surname) FROM {_latest('drivers')} n
        WHERE n.driverId = d.driver_id) AS driver_name, d.lap, d.milliseconds,
       (SELECT min(e.milliseconds) FROM driven e
        WHERE e.circuit_id = d.circuit_id AND e.race_year < d.race_year) AS earlier_best_ms,
       NOT EXISTS (SELECT 1 FROM driven e WHERE e.circuit_id = d.circuit_id
                   AND e.race_year < d.race_year AND e.milliseconds <= d.milliseconds) AS is_record
FROM driven d
WHERE NOT EXISTS (SELECT 1 FROM driven o WHERE o.circuit_id = d.circuit_id AND o.race_year = d.race_year
                  AND o.milliseconds < d.milliseconds)"""
