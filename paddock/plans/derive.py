"""Presentation tables: enriched race results, season standings and scored
top-ten finishes.

Each transform comes in two forms that give the same rows:

* a per-batch form, which the incremental jobs in :mod:`paddock.plans.load`
  apply to one batch and upsert into the stored table; and
* a set-based form (``*_state``), which derives the stored table as it stands
  after every batch up to a date in one pass over all batches, joining each
  batch's facts to the same batch's dimension snapshots and keeping the latest
  batch's row per key. At scale this replaces replaying batches one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.changes import keep_last_by
from paddock.operators.ranking import rank_rows
from paddock.plans.tables import RawFeeds, all_snapshots, fact_batches

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
    "driver_number", "driver_name", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "points", "position", "file_date", "created_date"]
RACE_RESULTS_KEY = ["race_id", "driver_id"]

CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP")
CALCULATED_KEY = ["driver_id", "race_id"]
TOP_PLACES = 10


def _batch_time(file_date_col: str = "file_date"):
    """A batch's date as the time stamp of the changes it made."""
    return F.to_timestamp(F.col(file_date_col), "yyyy-MM-dd")


def _on(keys: list[str], batch_cols: tuple[str, ...]) -> list[str]:
    return list(keys) + list(batch_cols)


def enrich_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame,
                   batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """Join results to their race, the race's circuit, the driver and the team.

    Inputs are processed tables. Rows lacking any match are dropped. With
    ``batch_cols`` every join also matches the batch date, so each batch's
    results meet that batch's snapshots.
    """
    race_side = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id", *batch_cols)
    circuit_side = circuits.select("circuit_id", F.col("location").alias("circuit_location"),
                                   *batch_cols)
    race_info = race_side.join(circuit_side, _on(["circuit_id"], batch_cols), "inner")
    driver_side = drivers.select(
        "driver_id", F.col("number").alias("driver_number"), F.col("name").alias("driver_name"),
        F.col("nationality").alias("driver_nationality"), *batch_cols)
    team_side = constructors.select("constructor_id", F.col("name").alias("team"), *batch_cols)
    facts = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           F.col("time").alias("race_time"), "points", "position", *batch_cols)
    joined = (facts.join(race_info, _on(["race_id"], batch_cols), "inner")
              .join(driver_side, _on(["driver_id"], batch_cols), "inner")
              .join(team_side, _on(["constructor_id"], batch_cols), "inner"))
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c not in ("file_date", "created_date")],
                         *batch_cols)


def enriched_batches(feeds: RawFeeds, up_to: str | None = None) -> DataFrame:
    """Every batch's results, enriched with the same batch's snapshots."""
    def dims(feed: str) -> DataFrame:
        snap = all_snapshots(feeds, feed)
        return snap if up_to is None else snap.filter(F.col("file_date") <= F.lit(up_to))

    return enrich_results(fact_batches(feeds, "results", up_to), dims("races"),
                          dims("circuits"), dims("drivers"), dims("constructors"),
                          batch_cols=("file_date",))


def race_results_state(feeds: RawFeeds, up_to: str | None = None) -> DataFrame:
    """race_results as stored after every batch up to ``up_to`` (all when None).

    Per (race, driver), the enriched row of the latest batch in which the
    result joined; ``created_date`` is that batch's date.
    """
    latest = keep_last_by(enriched_batches(feeds, up_to), RACE_RESULTS_KEY, ["file_date"])
    return latest.withColumn("created_date", _batch_time()).select(*RACE_RESULTS_COLUMNS)


def scored_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """Results joined to race, driver and team, with the finish score.

    ``points`` is the FLOAT points cut toward zero; ``calculated_points`` is
    11 - position (NULL for an unclassified car). Unmatched rows are dropped.
    """
    race_side = races.select("race_id", "race_year", *batch_cols)
    driver_side = drivers.select("driver_id", F.col("name").alias("driver_name"), *batch_cols)
    team_side = constructors.select("constructor_id", F.col("name").alias("team_name"),
                                    *batch_cols)
    facts = results.select("race_id", "driver_id", "constructor_id", "position", "points",
                           *batch_cols)
    joined = (facts.join(race_side, _on(["race_id"], batch_cols), "inner")
              .join(driver_side, _on(["driver_id"], batch_cols), "inner")
              .join(team_side, _on(["constructor_id"], batch_cols), "inner"))
    return joined.select(
        F.col("race_year").cast("int").alias("race_year"), "team_name",
        F.col("driver_id").cast("bigint").alias("driver_id"), "driver_name",
        F.col("race_id").cast("bigint").alias("race_id"),
        F.col("position").cast("int").alias("position"),
        F.col("points").cast("int").alias("points"),
        position_score(F.col("position"), TOP_PLACES).cast("int").alias("calculated_points"),
        *batch_cols)


def in_top_places(position_col: str = "position"):
    return F.coalesce(F.col(position_col) <= TOP_PLACES, F.lit(False))


def calculated_results_state(feeds: RawFeeds, up_to: str | None = None) -> DataFrame:
    """calculated_race_results as stored after every batch up to ``up_to``.

    Per (driver, race), the batches where the result joined form a sequence.
    A key is stored when its last joined row finished in the top ten. Its
    position, points and score come from that last row; race_year, team and
    driver name come from the row that inserted it: the first of the final
    run of top-ten rows (a finish outside the top ten deletes the key, and a
    later top-ten finish inserts it afresh). Audit stamps are batch dates:
    ``created_date`` of the insert, ``updated_date`` of the last update, NULL
    when there was none.
    """
    def dims(feed: str) -> DataFrame:
        snap = all_snapshots(feeds, feed)
        return snap if up_to is None else snap.filter(F.col("file_date") <= F.lit(up_to))

    scored = scored_results(fact_batches(feeds, "results", up_to), dims("races"),
                            dims("drivers"), dims("constructors"), batch_cols=("file_date",))
    per_key = Window.partitionBy(*CALCULATED_KEY)
    marked = scored.withColumns({
        "_last_out": F.max(F.when(~in_top_places(), F.col("file_date"))).over(per_key),
        "_last": F.max("file_date").over(per_key)})
    final_run = marked.filter(
        (F.col("file_date") > F.coalesce(F.col("_last_out"), F.lit("")))
        & (F.col("_last") > F.coalesce(F.col("_last_out"), F.lit(""))))
    agg = final_run.groupBy(*CALCULATED_KEY).agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("_first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("_latest"),
        F.count(F.lit(1)).alias("_writes"))
    return agg.select(
        F.col("_first.race_year").alias("race_year"), F.col("_first.team_name").alias("team_name"),
        "driver_id", F.col("_first.driver_name").alias("driver_name"), "race_id",
        F.col("_latest.position").alias("position"), F.col("_latest.points").alias("points"),
        F.col("_latest.calculated_points").alias("calculated_points"),
        _batch_time("_first.file_date").alias("created_date"),
        F.when(F.col("_writes") > 1, _batch_time("_latest.file_date"))
        .cast("timestamp").alias("updated_date"))


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per (race_year, driver_name, driver_nationality).

    Points summed (NULL ignored), wins counted as rows with position 1, and
    rank within the season by points then wins, ties sharing a rank.
    """
    return season_standings(race_results, ["driver_name", "driver_nationality"])


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per (race_year, team); each car adds to its team."""
    return season_standings(race_results, ["team"])


def standing_totals(race_results: DataFrame, entity: list[str]) -> DataFrame:
    return race_results.groupBy("race_year", *entity).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))


def season_standings(race_results: DataFrame, entity: list[str]) -> DataFrame:
    return rank_rows(standing_totals(race_results, entity), [("total_points", True), ("wins", True)], "rank",
                     partition_by=["race_year"])


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons holding rows last written by batch ``file_date``."""
    return (race_results.filter(F.col("file_date") == F.lit(file_date))
            .select("race_year").distinct())


def refresh_seasons(race_results: DataFrame, seasons: DataFrame, entity: list[str]) -> DataFrame:
    """Standings recomputed from all rows of the given seasons only."""
    scope = race_results.join(seasons, on="race_year", how="left_semi")
    return season_standings(scope, entity)


# The same results stated in SQL (DuckDB dialect, raw feed tables as views): what the
# set-based state functions return; the tests compare the two.
CALCULATED_RESULTS_SQL = """
WITH batch_results AS (
    SELECT * FROM (SELECT DISTINCT * FROM results)
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
scored AS (
    SELECT r.file_date, ra.year AS race_year, c.name AS team_name, r.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id,
           r.position, CAST(trunc(r.points) AS INTEGER) AS points,
           11 - r.position AS calculated_points
    FROM batch_results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
),
marked AS (
    SELECT *,
           max(CASE WHEN coalesce(position <= 10, false) THEN NULL ELSE file_date END)
               OVER (PARTITION BY driver_id, race_id) AS last_out,
           max(file_date) OVER (PARTITION BY driver_id, race_id) AS last_batch
    FROM scored
),
final_run AS (
    SELECT * FROM marked
    WHERE file_date > coalesce(last_out, '') AND last_batch > coalesce(last_out, '')
)
SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name,
       driver_id, arg_min(driver_name, file_date) AS driver_name, race_id,
       arg_max(position, file_date) AS position, arg_max(points, file_date) AS points,
       arg_max(calculated_points, file_date) AS calculated_points,
       strptime(min(file_date), '%Y-%m-%d') AS created_date,
       CASE WHEN count(*) > 1 THEN strptime(max(file_date), '%Y-%m-%d') END AS updated_date
FROM final_run GROUP BY driver_id, race_id
"""

RACE_RESULTS_SQL = """
WITH batch_results AS (
    SELECT * FROM (SELECT DISTINCT * FROM results)
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
enriched AS (
    SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
           CASE WHEN regexp_matches(ra.time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S')
           END AS race_date,
           ci.location AS circuit_location, r.driverId AS driver_id, d.number AS driver_number,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, c.name AS team, r.grid, r.fastestLap AS fastest_lap,
           r.time AS race_time, r.points, r.position, r.file_date
    FROM batch_results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitid AND ci.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
)
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_id, driver_number,
       driver_name, driver_nationality, team, grid, fastest_lap, race_time, points, position,
       file_date, strptime(file_date, '%Y-%m-%d') AS created_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn
    FROM enriched) WHERE rn = 1
"""
