"""Everyday questions over one batch's dimension snapshots: circuits and the
races they held, driver lists, rankings within a nationality, derived name
and date fields, and whole-table figures.

The batch defaults to the latest one present; it is picked inside the plan
(a join on the one-row maximum), so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import joined_text, word_at
from paddock.operators.ranking import rank_rows
from paddock.plans.tables import PROCESSED, RawFeeds

CIRCUIT_RACE_COLUMNS = ["circuit_id", "circuit_name", "location", "country", "race_id",
                        "race_name", "round"]


def batch_snapshot(spark: SparkSession, tables_dir: str, feed: str,
                   file_date: str | None = None) -> DataFrame:
    """A snapshot feed as its loader gives it for batch ``file_date``
    (default: the latest batch present in that feed)."""
    raw = RawFeeds.from_parquet_folder(spark, tables_dir)[feed]
    if file_date is not None:
        rows = raw.filter(F.col("file_date") == F.lit(file_date))
    else:
        latest = raw.agg(F.max("file_date").alias("file_date"))
        rows = raw.join(F.broadcast(latest), on="file_date", how="left_semi")
    return PROCESSED[feed].project(rows)


def _circuits(spark, tables_dir, file_date) -> DataFrame:
    return batch_snapshot(spark, tables_dir, "circuits", file_date).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country")


def _season_races(spark, tables_dir, race_year, file_date) -> DataFrame:
    return batch_snapshot(spark, tables_dir, "races", file_date) \
        .filter(F.col("race_year") == F.lit(race_year)) \
        .select(F.col("circuit_id").alias("race_circuit_id"), "race_id",
                F.col("name").alias("race_name"), "round")


def _circuit_races(spark, tables_dir, race_year, file_date, how: str) -> DataFrame:
    circuits = _circuits(spark, tables_dir, file_date)
    races = _season_races(spark, tables_dir, race_year, file_date)
    joined = circuits.join(races, circuits["circuit_id"] == races["race_circuit_id"], how)
    return joined.select(*CIRCUIT_RACE_COLUMNS)


def circuits_left_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                        file_date: str | None = None) -> DataFrame:
    """Every circuit with its races of one season; circuits with none keep one
    row with NULL race columns."""
    return _circuit_races(spark, tables_dir, race_year, file_date, "left")


def circuits_right_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                         file_date: str | None = None) -> DataFrame:
    """Every race of one season with its circuit; a race whose circuit is
    missing keeps one row with NULL circuit columns."""
    return _circuit_races(spark, tables_dir, race_year, file_date, "right")


def circuits_full_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                        file_date: str | None = None) -> DataFrame:
    """Circuits and one season's races, keeping unmatched rows of both."""
    return _circuit_races(spark, tables_dir, race_year, file_date, "full")


def circuits_with_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                        file_date: str | None = None) -> DataFrame:
    """Circuits that held at least one race in the season, each once."""
    circuits = _circuits(spark, tables_dir, file_date)
    races = _season_races(spark, tables_dir, race_year, file_date)
    return circuits.join(races, circuits["circuit_id"] == races["race_circuit_id"], "left_semi")


def circuits_without_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                           file_date: str | None = None) -> DataFrame:
    """Circuits that held no race in the season."""
    circuits = _circuits(spark, tables_dir, file_date)
    races = _season_races(spark, tables_dir, race_year, file_date)
    return circuits.join(races, circuits["circuit_id"] == races["race_circuit_id"], "left_anti")


def early_season_races(spark: SparkSession, tables_dir: str, race_year: int = 2019,
                       last_round: int = 5, file_date: str | None = None) -> DataFrame:
    """Races of one season up to a round (repeated rounds all kept)."""
    races = batch_snapshot(spark, tables_dir, "races", file_date)
    return races.filter((F.col("race_year") == F.lit(race_year))
                        & (F.col("round") <= F.lit(last_round)))


def nationality_driver_counts(spark: SparkSession, tables_dir: str, threshold: int = 100,
                              file_date: str | None = None) -> DataFrame:
    """Drivers per nationality text, for counts strictly above ``threshold``."""
    drivers = batch_snapshot(spark, tables_dir, "drivers", file_date)
    return (drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"))
            .filter(F.col("drivers") > F.lit(threshold)).orderBy("nationality"))


def driver_age_rank(spark: SparkSession, tables_dir: str,
                    file_date: str | None = None) -> DataFrame:
    """Drivers ranked youngest first within their nationality; undated
    drivers rank after all dated ones, tied with each other."""
    drivers = batch_snapshot(spark, tables_dir, "drivers", file_date) \
        .select("driver_id", "nationality", "name", "dob")
    return rank_rows(drivers, [("dob", True)], "age_rank", partition_by=["nationality"])


def driver_name_functions(spark: SparkSession, tables_dir: str,
                          file_date: str | None = None) -> DataFrame:
    """Per driver: reference joined with code, first and second name words,
    birth date as dd-MM-yyyy and the day after."""
    drivers = batch_snapshot(spark, tables_dir, "drivers", file_date)
    return drivers.select(
        "driver_id",
        joined_text(F.col("driver_ref"), "_", F.col("code")).alias("new_driver_ref"),
        word_at(F.col("name"), 0).alias("first_word"),
        word_at(F.col("name"), 1).alias("second_word"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", 1).alias("dob_next"))


def driver_profile_stats(spark: SparkSession, tables_dir: str,
                         file_date: str | None = None) -> DataFrame:
    """Driver count, latest birth date and number of distinct nationalities."""
    drivers = batch_snapshot(spark, tables_dir, "drivers", file_date)
    return drivers.agg(F.count(F.lit(1)).alias("drivers"), F.max("dob").alias("latest_dob"),
                       F.count_distinct("nationality").alias("nationalities"))


def recent_drivers_sorted(spark: SparkSession, tables_dir: str, born_from: str = "1990-01-01",
                          n: int = 10, file_date: str | None = None) -> DataFrame:
    """Drivers born on or after a date, by nationality (NULL first) then
    youngest first, cut to the first ``n`` (the limit is the report)."""
    drivers = batch_snapshot(spark, tables_dir, "drivers", file_date)
    return (drivers.filter(F.col("dob") >= F.to_date(F.lit(born_from)))
            .orderBy(F.col("nationality").asc_nulls_first(), F.col("dob").desc())
            .limit(n).select("driver_id", "name", "nationality", "dob"))


# The same results stated in SQL (DuckDB over the raw feed tables, latest batch), for tests.
_LATEST = "(SELECT max(file_date) FROM {t})"
_CIRCUITS = (f"(SELECT circuitId AS circuit_id, name AS circuit_name, location, country "
             f"FROM circuits WHERE file_date = {_LATEST.format(t='circuits')})")
_RACES_2019 = (f"(SELECT circuitid AS race_circuit_id, raceId AS race_id, name AS race_name, round "
               f"FROM races WHERE year = 2019 AND file_date = {_LATEST.format(t='races')})")
_DRIVERS = (f"(SELECT driverId AS driver_id, driverRef AS driver_ref, code, "
            f"name.forename || ' ' || name.surname AS name, dob, nationality "
            f"FROM drivers WHERE file_date = {_LATEST.format(t='drivers')})")


def _pairs(join: str) -> str:
    return (f"SELECT c.circuit_id, c.circuit_name, c.location, c.country, r.race_id, "
            f"r.race_name, r.round FROM {_CIRCUITS} c {join} {_RACES_2019} r "
            f"ON c.circuit_id = r.race_circuit_id")


CIRCUITS_LEFT_RACES_SQL = _pairs("LEFT JOIN")
CIRCUITS_RIGHT_RACES_SQL = _pairs("RIGHT JOIN")
CIRCUITS_FULL_RACES_SQL = _pairs("FULL JOIN")
CIRCUITS_WITH_RACES_SQL = (f"SELECT * FROM {_CIRCUITS} c WHERE EXISTS "
                           f"(SELECT 1 FROM {_RACES_2019} r WHERE r.race_circuit_id = c.circuit_id)")
CIRCUITS_WITHOUT_RACES_SQL = (f"SELECT * FROM {_CIRCUITS} c WHERE NOT EXISTS "
                              f"(SELECT 1 FROM {_RACES_2019} r WHERE r.race_circuit_id = c.circuit_id)")
NATIONALITY_DRIVER_COUNTS_SQL = (f"SELECT nationality, count(*) AS drivers FROM {_DRIVERS} d "
                                 f"GROUP BY nationality HAVING count(*) > 100 ORDER BY nationality")
DRIVER_AGE_RANK_SQL = (f"SELECT driver_id, nationality, name, dob, CAST(rank() OVER (PARTITION BY "
                       f"nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank "
                       f"FROM {_DRIVERS} d")
DRIVER_NAME_FUNCTIONS_SQL = (
    f"SELECT driver_id, driver_ref || '_' || code AS new_driver_ref, "
    f"CASE WHEN len(string_split(name, ' ')) >= 1 THEN string_split(name, ' ')[1] END AS first_word, "
    f"CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS second_word, "
    f"strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS dob_next "
    f"FROM {_DRIVERS} d")
DRIVER_PROFILE_STATS_SQL = (f"SELECT count(*) AS drivers, max(dob) AS latest_dob, "
                            f"count(DISTINCT nationality) AS nationalities FROM {_DRIVERS} d")
EARLY_SEASON_RACES_SQL = (
    "SELECT raceId AS race_id, year AS race_year, round, circuitid AS circuit_id, name, "
    "CASE WHEN regexp_matches(time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN "
    "try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp "
    f"FROM races WHERE file_date = {_LATEST.format(t='races')} AND year = 2019 AND round <= 5")
