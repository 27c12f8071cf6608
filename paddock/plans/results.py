"""Queries over the presentation race results: standings, season figures,
one race's classification and parameterised season reads.

Each entry point takes a folder of raw feed tables (one Parquet table per
feed, every batch with its ``file_date``) and derives the presentation rows
set-based (see :mod:`paddock.plans.derive`) before querying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_rows, running_totals
from paddock.plans import derive
from paddock.plans.tables import RawFeeds, last_batch

STANDING_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins",
                    "rank"]
TEAM_STANDING_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]


def _feeds(spark: SparkSession, tables_dir: str) -> RawFeeds:
    return RawFeeds.from_parquet_folder(spark, tables_dir)


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch's results enriched with race, circuit, driver and team, as
    stored after the last batch (upserted by race and driver)."""
    return derive.race_results_state(_feeds(spark, tables_dir))


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings over the final race results."""
    return derive.driver_standings(race_results(spark, tables_dir)).select(*STANDING_COLUMNS)


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season team standings over the final race results; each car counts."""
    return derive.constructor_standings(race_results(spark, tables_dir)) \
        .select(*TEAM_STANDING_COLUMNS)


def calculated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored top-ten finishes as stored after the last batch."""
    return derive.calculated_results_state(_feeds(spark, tables_dir))


def batch_seasons(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Distinct seasons holding race results last written by batch
    ``file_date`` (default: the latest batch)."""
    feeds = _feeds(spark, tables_dir)
    b = file_date or last_batch(feeds)
    return derive.touched_seasons(derive.race_results_state(feeds, up_to=b), b)


def race_classification(spark: SparkSession, tables_dir: str, race_year: int = 2020,
                        race_name: str | None = None) -> DataFrame:
    """One race's rows (by default the season's last race), highest points
    first (NULL points last)."""
    season = race_results(spark, tables_dir).filter(F.col("race_year") == F.lit(race_year))
    if race_name is None:
        last = season.filter("race_name IS NOT NULL").agg(F.max(F.struct("race_date", "race_name")).alias("last"))
        rows = season.join(F.broadcast(last), F.col("race_name") == F.col("last.race_name")).drop("last")
    else:
        rows = season.filter(F.col("race_name") == F.lit(race_name))
    return rows.orderBy(F.col("points").desc_nulls_last())


def season_totals(spark: SparkSession, tables_dir: str, race_year: int = 2020) -> DataFrame:
    """One row for a season: rows, rows with a race name, distinct race names
    and summed points (NULL when there are no points)."""
    rows = race_results(spark, tables_dir).filter(F.col("race_year") == F.lit(race_year))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.sum("points").cast("double").alias("total_points"))


def season_driver_points(spark: SparkSession, tables_dir: str,
                         seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Points and distinct races per driver and season for chosen seasons,
    ranked by points within each season."""
    rows = race_results(spark, tables_dir).filter(F.col("race_year").isin(*seasons))
    totals = rows.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"))
    return rank_rows(totals, [("total_points", True)], "rank", partition_by=["race_year"])


def standings_two_seasons(spark: SparkSession, tables_dir: str, season_a: int = 2018,
                          season_c: int = 2020) -> DataFrame:
    """Driver standings of two seasons side by side, for names in both."""
    standings = driver_standings(spark, tables_dir)

    def side(year: int, tag: str) -> DataFrame:
        return standings.filter(F.col("race_year") == F.lit(year)).select(
            "driver_name", F.col("driver_nationality").alias(f"nationality_{tag}"),
            F.col("total_points").alias(f"points_{tag}"), F.col("wins").alias(f"wins_{tag}"),
            F.col("rank").alias(f"rank_{tag}"))
    return side(season_a, "a").join(side(season_c, "c"), on="driver_name", how="inner")


def race_results_by_year(spark: SparkSession, tables_dir: str, race_year=2019) -> DataFrame:
    """Race results of one season, the season bound as a query parameter.

    The value reaches Spark as data, never as query text: a value that is not
    a whole number fails the cast or matches nothing, and never widens the
    result.
    """
    return spark.sql("SELECT * FROM {rows} WHERE race_year = CAST(:season AS INT)",
                     args={"season": race_year}, rows=race_results(spark, tables_dir))


def approx_distinct_drivers(spark: SparkSession, tables_dir: str,
                            relative_error: float = 0.01) -> DataFrame:
    """Per season: estimated distinct drivers (HyperLogLog++, within a few
    percent) and the exact row count."""
    return race_results(spark, tables_dir).groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd=relative_error).alias("drivers"),
        F.count(F.lit(1)).alias("rows"))


# The same results stated in SQL (DuckDB over the raw feed tables), for tests.
def _rr(body: str) -> str:
    return f"WITH race_results AS ({derive.RACE_RESULTS_SQL})\n{body}"


DRIVER_STANDINGS_SQL = _rr("""
SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                          count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
FROM race_results GROUP BY race_year, driver_name, driver_nationality""")

CONSTRUCTOR_STANDINGS_SQL = _rr("""
SELECT race_year, team, sum(points)::DOUBLE AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                          count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
FROM race_results GROUP BY race_year, team""")

SEASON_TOTALS_SQL = _rr("""
SELECT count(*) AS rows, count(race_name) AS named_rows, count(DISTINCT race_name) AS distinct_races,
       sum(points)::DOUBLE AS total_points
FROM race_results WHERE race_year = 2020""")

SEASON_DRIVER_POINTS_SQL = _rr("""
SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
       count(DISTINCT race_name) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name""")

RACE_RESULTS_SQL = derive.RACE_RESULTS_SQL

CALCULATED_RESULTS_SQL = derive.CALCULATED_RESULTS_SQL

RACE_RESULTS_BY_YEAR_SQL = _rr("SELECT * FROM race_results WHERE race_year = 2019")

BATCH_SEASONS_SQL = _rr("SELECT DISTINCT race_year FROM race_results "
                        "WHERE file_date = (SELECT max(file_date) FROM circuits)")

REFRESH_AFFECTED_SEASONS_SQL = _rr("""
, touched AS (SELECT DISTINCT race_year FROM race_results
              WHERE file_date = (SELECT max(file_date) FROM circuits))
SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                          count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
FROM race_results WHERE race_year IN (SELECT race_year FROM touched)
GROUP BY race_year, driver_name, driver_nationality""")

STANDINGS_TWO_SEASONS_SQL = _rr("""
, standings AS (
    SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
           count(CASE WHEN position = 1 THEN 1 END) AS wins,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                              count(CASE WHEN position = 1 THEN 1 END) DESC) AS INTEGER) AS rank
    FROM race_results GROUP BY race_year, driver_name, driver_nationality)
SELECT a.driver_name, a.driver_nationality AS nationality_a, a.total_points AS points_a,
       a.wins AS wins_a, a.rank AS rank_a, c.driver_nationality AS nationality_c,
       c.total_points AS points_c, c.wins AS wins_c, c.rank AS rank_c
FROM standings a JOIN standings c ON a.driver_name = c.driver_name
WHERE a.race_year = 2018 AND c.race_year = 2020""")

RACE_CLASSIFICATION_SQL = _rr("SELECT * FROM race_results WHERE race_year = 2020 "
                              "AND race_name = (SELECT race_name FROM race_results WHERE race_year = 2020 "
                              "AND race_name IS NOT NULL ORDER BY race_date DESC NULLS LAST, race_name DESC "
                              "LIMIT 1) ORDER BY points DESC NULLS LAST")

SEASON_RESULTS_SQL = _rr("SELECT * FROM race_results WHERE race_year = 2020")


def season_points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's running points total through each season, race by race
    in race id order: how a championship was built up.

    A driver who races every race of a season makes that season's group as
    large as the season, so the running sums are computed in range slices
    (see :func:`paddock.operators.ranking.running_totals`).
    """
    rows = race_results(spark, tables_dir).select(
        "race_year", "driver_id", "driver_name", "race_id", "race_name",
        F.coalesce(F.col("points"), F.lit(0.0)).cast("double").alias("points"))
    return running_totals(rows, ["race_year", "driver_id"], ["race_id"], "points",
                          "cumulative_points", "races_run")


def positions_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and driver: classified finishes from a grid slot (grid > 0,
    a pit-lane start excluded) and the average places gained from grid to
    finish (negative when places were lost)."""
    rows = race_results(spark, tables_dir).filter(
        F.col("position").isNotNull() & (F.col("grid") > 0))
    return rows.groupBy("race_year", "driver_id", "driver_name").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.avg(F.col("grid") - F.col("position")).alias("avg_places_gained"))


SEASON_POINTS_PROGRESSION_SQL = _rr("""
SELECT race_year, driver_id, driver_name, race_id, race_name,
       coalesce(points, 0)::DOUBLE AS points,
       sum(coalesce(points, 0)::DOUBLE) OVER (PARTITION BY race_year, driver_id ORDER BY race_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points,
       count(*) OVER (PARTITION BY race_year, driver_id ORDER BY race_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS races_run
FROM race_results""")

POSITIONS_GAINED_SQL = _rr("""
SELECT race_year, driver_id, driver_name, count(*) AS finishes,
       avg(grid - position) AS avg_places_gained
FROM race_results WHERE position IS NOT NULL AND grid > 0
GROUP BY race_year, driver_id, driver_name""")


def teammate_battles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, team and driver: classified finishes against team-mates.

    In each race, every classified car of a team meets each other classified
    car of the same team once; ``battles`` counts those meetings and
    ``battles_won`` the ones where the driver finished ahead. Counting cars
    behind within a (race, team) group avoids listing pairs; a group is one
    team's cars in one race.
    """
    classified = race_results(spark, tables_dir).filter(F.col("position").isNotNull())
    crew = Window.partitionBy("race_id", "team")
    behind = Window.partitionBy("race_id", "team").orderBy(F.col("position").desc()) \
        .rangeBetween(Window.unboundedPreceding, -1)
    per_race = classified.select(
        "race_year", "team", "driver_id", "driver_name",
        (F.count(F.lit(1)).over(crew) - 1).alias("mates"),
        F.count(F.lit(1)).over(behind).alias("ahead_of"))
    return (per_race.filter(F.col("mates") > 0)
            .groupBy("race_year", "team", "driver_id", "driver_name")
            .agg(F.sum("mates").alias("battles"), F.sum("ahead_of").alias("battles_won")))


TEAMMATE_BATTLES_SQL = _rr("""
, per_race AS (
    SELECT race_year, team, driver_id, driver_name,
           count(*) OVER (PARTITION BY race_id, team) - 1 AS mates,
           (SELECT count(*) FROM race_results o WHERE o.race_id = r.race_id AND o.team = r.team
              AND o.position IS NOT NULL AND o.position > r.position) AS ahead_of
    FROM race_results r WHERE position IS NOT NULL)
SELECT race_year, team, driver_id, driver_name, sum(mates)::BIGINT AS battles,
       sum(ahead_of)::BIGINT AS battles_won
FROM per_race WHERE mates > 0 GROUP BY race_year, team, driver_id, driver_name""")
