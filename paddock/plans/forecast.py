"""Where drivers will finish, forecast from what is known before the start.

All places count in thousandths of the field, from -500 (first) to 500 (last), so
that races with few and with many cars compare. They are whole numbers: their sums
are exact in any order, and no result can leak into an earlier forecast by rounding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import running_totals
from paddock.plans.laps import processed
from paddock.plans.tables import RawFeeds, last_batch, latest_values

KNOWN_BEFORE = ("qualified", "started", "driver_form", "team_form")
RACES_TO_TRUST = 10  # a form counts half after this many races
PENALTY = 1e6        # keeps weights small that few races back


def in_field(place: Column) -> Column:
    """A place among ``cars`` in thousandths of the field around its middle; 0 if unknown."""
    return F.coalesce(F.round(1000 * place / (F.col("cars") + 1) - 500), F.lit(0)).cast("long")


def with_form(rows: DataFrame, who: str, form: str) -> DataFrame:
    """Add the average place of ``who`` in all earlier races, drawn towards the middle while they are few.

    A team's cars in one race count as one. Races are put in order in slices: one
    driver or team may hold any share of the rows.
    """
    race = [who, "date", "race_id"]
    each = rows.groupBy(*race).agg(F.round(F.avg("finished")).cast("long").alias("average"))
    totals = running_totals(each, [who], ["date", "race_id"], "average", "total", "races")
    before = (F.col("total") - F.col("average")) / (F.col("races") - 1 + RACES_TO_TRUST)
    return rows.join(totals.select(*race, F.round(before).cast("long").alias(form)), race, "left") \
        .withColumn(form, F.coalesce(form, F.lit(0)))


def learn_weights(rows: DataFrame) -> list[float]:
    """What each of ``KNOWN_BEFORE``, and a constant, adds to the finishing place, by least
    squares with a small penalty. Only the sums of their products leave Spark; without rows all are 0."""
    columns = [*[F.col(c) for c in KNOWN_BEFORE], F.lit(1).cast("long"), F.col("finished")]
    size = len(columns)
    sums = rows.agg(*[F.coalesce(F.sum(columns[i] * columns[j]), F.lit(0)).alias(f"s{i}_{j}")
                      for i in range(size) for j in range(size)]).first()
    products = np.array(sums, dtype=float).reshape(size, size)
    penalty = np.diag([PENALTY] * len(KNOWN_BEFORE) + [1.0])
    return [float(w) for w in np.linalg.solve(products[:-1, :-1] + penalty, products[:-1, -1])]


def forecasts(calendar: DataFrame, results: DataFrame, qualifying: DataFrame, race_year: int) -> DataFrame:
    """Forecast all results of season ``race_year`` and later.

    ``calendar`` holds ``race_id, race_year, date``, ``results`` one row per race and
    driver with ``constructor_id, grid, position_order``, ``qualifying`` the
    ``qualified_place`` of a race and driver. The weights are learnt from the races
    before the first one forecast; a driver's and a team's form from all races before
    the one forecast. Whoever is new, or did not qualify, is taken as average there.
    """
    cars = results.groupBy("race_id").agg(F.count(F.lit(1)).alias("cars"))
    grid = F.when(F.col("grid") > 0, F.col("grid")).when(F.col("grid") == 0, F.col("cars"))  # 0: from the pit lane
    rows = (results.join(calendar, "race_id").join(cars, "race_id").join(qualifying, ["race_id", "driver_id"], "left")
            .select("race_id", "driver_id", "constructor_id", "race_year", "date", "cars",
                    in_field(F.col("position_order")).alias("finished"), in_field(F.col("qualified_place")).alias("qualified"),
                    in_field(grid).alias("started")))
    known = with_form(with_form(rows, "driver_id", "driver_form"), "constructor_id", "team_form").checkpoint()
    wanted = F.col("race_year") >= race_year
    first = known.where(wanted).orderBy("date", "race_id").select("date", "race_id").first()
    if first is None:
        learnt = known.where(F.lit(False))
    else:
        learnt = known.where((F.col("date") < F.lit(first["date"]))
                             | (F.col("date") == F.lit(first["date"])) & (F.col("race_id") < F.lit(first["race_id"])))
    *weights, constant = learn_weights(learnt)
    place = sum((F.col(c) * w for c, w in zip(KNOWN_BEFORE, weights)), F.lit(constant))
    expected = (place + 500) * (F.col("cars") + 1) / 1000
    return known.where(wanted).select("race_id", "driver_id", "race_year", F.greatest(
        F.lit(1.0), F.least(F.col("cars").cast("double"), expected)).alias("expected_place"))


def finish_forecast(spark: SparkSession, tables_dir: str, race_year: int = 2019) -> DataFrame:
    """The expected finishing place of every driver in each race since ``race_year``.

    It rests on the field, grid and qualifying of the race and on earlier races alone.
    Results of unknown races are left out.
    """
    feeds = RawFeeds.from_parquet_folder(spark, tables_dir)
    calendar = feeds["races"].where(F.col("file_date") == F.lit(last_batch(feeds, "races"))).groupBy(
        F.col("raceId").alias("race_id")).agg(F.max("year").alias("race_year"), F.max("date").alias("date"))
    results = processed(spark, tables_dir, "results").select("race_id", "driver_id", "constructor_id", "grid", "position_order")
    qualifying = latest_values(feeds, "qualifying", driver_id=F.col("driver_id"), position=F.col("position")) \
        .groupBy("race_id", "driver_id").agg(F.min("position").alias("qualified_place"))
    return forecasts(calendar, results, qualifying, race_year)
