"""Dominance reports over the scored top-ten finishes.

Every report reads calculated_race_results (one row per top-ten finish) and
measures an entity (driver or team name) by ``total_races`` (top-ten
finishes, each car once), ``total_points`` (sum of scores) and
``avg_points`` (mean score). Names compare exactly; a NULL name is one group.
Aggregation runs before any ranking, so a rank only ever sees one row per
entity or entity-season, and :func:`paddock.operators.ranking.rank_rows`
spreads even that over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_rows, top_k_with_ties
from paddock.plans.derive import calculated_results_state
from paddock.plans.tables import RawFeeds

DRIVER = "driver_name"
TEAM = "team_name"


def dominance(scored: DataFrame, by: list[str], min_races: int = 0,
              from_year: int | None = None, to_year: int | None = None) -> DataFrame:
    """Totals per group, keeping groups with at least ``min_races`` finishes.

    With a year range (both ends included), only rows inside it count and the
    threshold applies to those rows.
    """
    rows = scored
    if from_year is not None and to_year is not None:
        rows = rows.filter(F.col("race_year").between(from_year, to_year))
    totals = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))
    if min_races > 0:
        totals = totals.filter(F.col("total_races") >= min_races)
    return totals


def ranked(totals: DataFrame, rank_col: str) -> DataFrame:
    """Rank by average, descending, over all rows (ties share a rank)."""
    return rank_rows(totals, [("avg_points", True)], rank_col)


def dominant(scored: DataFrame, entity: str, min_races: int = 50,
             from_year: int | None = None, to_year: int | None = None) -> DataFrame:
    """The all-time (or era) table, best average first."""
    return dominance(scored, [entity], min_races, from_year, to_year) \
        .orderBy(F.col("avg_points").desc())


def leaderboard(scored: DataFrame, entity: str, rank_col: str, min_races: int) -> DataFrame:
    """The dominance table with each entity's rank by average."""
    return ranked(dominance(scored, [entity], min_races), rank_col) \
        .orderBy(F.col("avg_points").desc())


def season_ranking(scored: DataFrame, entity: str, rank_col: str) -> DataFrame:
    """Every entity-season ranked against all entity-seasons of every year."""
    totals = dominance(scored, ["race_year", entity])
    return ranked(totals, rank_col).orderBy(F.col("avg_points").desc())


def top_trend(scored: DataFrame, entity: str, rank_col: str, k: int, min_races: int) -> DataFrame:
    """Season-by-season figures for the leaderboard's top k (ties included),
    ranked among those rows, ordered by year then average.

    The entity-season totals are computed once; the all-time board is their
    roll-up (sums of counts and points give the same average).
    """
    seasons = dominance(scored, ["race_year", entity]).checkpoint(eager=True)
    board = (seasons.groupBy(entity)
             .agg(F.sum("total_races").alias("total_races"),
                  F.sum("total_points").alias("total_points"))
             .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
             .filter(F.col("total_races") >= min_races))
    chosen = top_k_with_ties(ranked(board, rank_col), rank_col, k) \
        .filter(F.col(entity).isNotNull()).select(entity)
    rows = seasons.join(chosen, on=entity, how="left_semi")
    return ranked(rows, rank_col).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


# Entry points over a folder of raw feed tables (one Parquet table per feed).

def _scored(spark, tables_dir: str) -> DataFrame:
    return calculated_results_state(RawFeeds.from_parquet_folder(spark, tables_dir))


def dominant_drivers(spark, tables_dir: str, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes, best average first."""
    return dominant(_scored(spark, tables_dir), DRIVER, min_races) \
        .select(DRIVER, "total_races", "total_points", "avg_points")


def dominant_drivers_era(spark, tables_dir: str, from_year: int = 2011, to_year: int = 2020,
                         min_races: int = 50) -> DataFrame:
    """The dominant-drivers table inside a range of seasons."""
    return dominant(_scored(spark, tables_dir), DRIVER, min_races, from_year, to_year) \
        .select(DRIVER, "total_races", "total_points", "avg_points")


def dominant_teams(spark, tables_dir: str, min_races: int = 50) -> DataFrame:
    """Teams with at least ``min_races`` top-ten finishes (each car counts)."""
    return dominant(_scored(spark, tables_dir), TEAM, min_races) \
        .select(TEAM, "total_races", "total_points", "avg_points")


def dominant_teams_era(spark, tables_dir: str, from_year: int = 2011, to_year: int = 2020,
                       min_races: int = 50) -> DataFrame:
    """The dominant-teams table inside a range of seasons."""
    return dominant(_scored(spark, tables_dir), TEAM, min_races, from_year, to_year) \
        .select(TEAM, "total_races", "total_points", "avg_points")


def driver_leaderboard(spark, tables_dir: str, min_races: int = 50) -> DataFrame:
    """Dominant drivers with their rank by average."""
    return leaderboard(_scored(spark, tables_dir), DRIVER, "driver_rank", min_races)


def team_leaderboard(spark, tables_dir: str, min_races: int = 100) -> DataFrame:
    """Dominant teams (threshold 100) with their rank by average."""
    return leaderboard(_scored(spark, tables_dir), TEAM, "team_rank", min_races)


def driver_season_ranking(spark, tables_dir: str) -> DataFrame:
    """Every driver-season ranked across all years, no threshold."""
    return season_ranking(_scored(spark, tables_dir), DRIVER, "driver_rank") \
        .select("race_year", DRIVER, "total_races", "total_points", "avg_points", "driver_rank")


def team_season_ranking(spark, tables_dir: str) -> DataFrame:
    """Every team-season ranked across all years, no threshold."""
    return season_ranking(_scored(spark, tables_dir), TEAM, "team_rank") \
        .select("race_year", TEAM, "total_races", "total_points", "avg_points", "team_rank")


def top_drivers_trend(spark, tables_dir: str, k: int = 10, min_races: int = 50) -> DataFrame:
    """Yearly figures of the driver leaderboard's top k."""
    return top_trend(_scored(spark, tables_dir), DRIVER, "driver_rank", k, min_races) \
        .select("race_year", DRIVER, "total_races", "total_points", "avg_points", "driver_rank")


def top_teams_trend(spark, tables_dir: str, k: int = 5, min_races: int = 100) -> DataFrame:
    """Yearly figures of the team leaderboard's top k."""
    return top_trend(_scored(spark, tables_dir), TEAM, "team_rank", k, min_races) \
        .select("race_year", TEAM, "total_races", "total_points", "avg_points", "team_rank")


# The reports stated in SQL (DuckDB over the raw feed tables), for tests.
def _report_sql(body: str) -> str:
    from paddock.plans.derive import CALCULATED_RESULTS_SQL
    return f"WITH calc AS ({CALCULATED_RESULTS_SQL})\n{body}"


DOMINANT_DRIVERS_SQL = _report_sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC""")

DOMINANT_DRIVERS_ERA_SQL = _report_sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE race_year BETWEEN 2011 AND 2020
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC""")

DOMINANT_TEAMS_SQL = _report_sql("""
SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc GROUP BY team_name HAVING count(*) >= 50 ORDER BY avg_points DESC""")

DOMINANT_TEAMS_ERA_SQL = _report_sql("""
SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name HAVING count(*) >= 50 ORDER BY avg_points DESC""")

DRIVER_LEADERBOARD_SQL = _report_sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM calc GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC""")

TEAM_LEADERBOARD_SQL = _report_sql("""
SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS team_rank
FROM calc GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC""")

DRIVER_SEASON_RANKING_SQL = _report_sql("""
SELECT race_year, driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM calc GROUP BY race_year, driver_name ORDER BY avg_points DESC""")

TEAM_SEASON_RANKING_SQL = _report_sql("""
SELECT race_year, team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS team_rank
FROM calc GROUP BY race_year, team_name ORDER BY avg_points DESC""")

TOP_DRIVERS_TREND_SQL = _report_sql("""
, board AS (
    SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
    FROM calc GROUP BY driver_name HAVING count(*) >= 50)
SELECT race_year, driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM calc WHERE driver_name IN (SELECT driver_name FROM board WHERE r <= 10 AND driver_name IS NOT NULL)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC""")

TOP_TEAMS_TREND_SQL = _report_sql("""
, board AS (
    SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
    FROM calc GROUP BY team_name HAVING count(*) >= 100)
SELECT race_year, team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS team_rank
FROM calc WHERE team_name IN (SELECT team_name FROM board WHERE r <= 5 AND team_name IS NOT NULL)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC""")
