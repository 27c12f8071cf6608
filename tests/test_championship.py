"""Ratings, deciding races and standings movements against plain Python."""

import time
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.operators.crossed_effects import crossed_effects
from plain import full_name, grouped


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def dense_effects(rows, penalty=10.0):
    """The same minimum from the full matrix: one column for each group, the constant first."""
    first, second = (sorted({r[i] for r in rows}, key=repr) for i in (0, 1))
    matrix = np.zeros((len(rows), 1 + len(first) + len(second)))
    matrix[:, 0] = 1
    for at, (a, b, _) in enumerate(rows):
        matrix[at, 1 + first.index(a)] = matrix[at, 1 + len(first) + second.index(b)] = 1
    shrink = penalty * np.eye(matrix.shape[1])
    shrink[0, 0] = 0
    found = np.linalg.solve(matrix.T @ matrix + shrink, matrix.T @ np.array([r[2] for r in rows], float))
    return found[0], dict(zip(first, found[1:]))


def test_effects_of_separate_groups_and_odd_rows(spark):
    rows = [("a", 1, 5.0), ("a", 1, 7.0), ("b", 2, 1.0), (None, 2, 4.0), ("c", None, 2.0)]
    kind = "who string, car int, place double"
    constant, effects = crossed_effects(spark.createDataFrame([*rows, ("d", 1, None)], kind), "place", "who", ["car"])
    expected, wanted = dense_effects(rows)
    assert constant == pytest.approx(expected)
    assert {r["who"]: r["effect"] for r in effects.collect()} == pytest.approx(wanted, abs=1e-5)
    constant, effects = crossed_effects(spark.createDataFrame([], kind), "place", "who", ["car"])
    assert (constant, effects.count()) == (0.0, 0)


def decided(feeds):
    """The champions and deciding races, by trying every race of every season."""
    calendar, results = feeds.snapshot("races", "raceId"), grouped(feeds.results(), "raceId")
    names = feeds.names()
    for (year,), races in grouped(calendar.values(), "year").items():
        races.sort(key=lambda r: (r["date"], r["raceId"]))
        rows = [results.get((r["raceId"],), []) for r in races]
        if not all(rows):
            continue
        points, wins, after = defaultdict(float), defaultdict(int), []
        for race in rows:
            for r in race:
                points[r["driverId"]] += r["points"] or 0
                wins[r["driverId"]] += r["position"] == 1
            after.append(dict(points))
        worth = [max(r["points"] or 0 for r in race) for race in rows]
        best = max((points[d], wins[d]) for d in points)
        for champion in [d for d in points if (points[d], wins[d]) == best]:
            others = [d for d in points if d != champion]
            at = None if any(points[d] == best[0] for d in others) else next(
                k for k, so_far in enumerate(after)
                if all(so_far.get(champion, 0) - so_far.get(d, 0) > sum(worth[k + 1:]) for d in others))
            race = (None, None, None) if at is None else (races[at]["raceId"], races[at]["name"], len(races) - at - 1)
            yield (year, champion, names.get(champion), *race)


def write_feeds(spark, folder, races, results):
    """A made-up calendar (id, year, day) and results (race, driver, position, points) as one batch."""
    spark.createDataFrame([(i, y, i, 1, f"Race {i}", d, None, None, "2021-03-21") for i, y, d in races],
                          "raceId long, year int, round int, circuitid long, name string, date string, time string, url string, "
                          "file_date string").withColumn("date", F.to_date("date")).write.parquet(f"{folder}/races.parquet")
    spark.createDataFrame([], "driverId long, driverRef string, number int, code string, name struct<forename:string,surname:string>, "
                              "dob date, nationality string, url string, file_date string").write.parquet(f"{folder}/drivers.parquet")
    columns = ("resultId long, raceId long, driverId long, constructorId long, number int, grid int, position int, positionText string, "
               "positionOrder int, points float, laps int, time string, milliseconds int, fastestLap int, rank int, "
               "fastestLapTime string, fastestLapSpeed string, statusId string, file_date string")
    rows = [(at, race, driver, 1, None, None, position, None, position, points, *[None] * 8, "2021-03-21")
            for at, (race, driver, position, points) in enumerate(results)]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/results.parquet")


def careers(feeds):
    races, names, titles = feeds.snapshot("races", "raceId"), feeds.names(), [row[1] for row in decided(feeds)]
    poles = {(r["driverId"], r["raceId"]) for r in feeds.stored("qualifying", ["qualifyId", "raceId"])
             if r["position"] == 1 and r["raceId"] in races}
    for (driver,), own in grouped((r for r in feeds.results() if r["raceId"] in races), "driverId").items():
        own.sort(key=lambda r: (races[r["raceId"]]["date"], r["raceId"]))
        places, years = [r["position"] for r in own], {races[r["raceId"]]["year"] for r in own}
        run = longest = 0
        for place in places:
            run = run + 1 if place == 1 else 0
            longest = max(longest, run)
        yield (driver, names.get(driver), min(years), max(years), len(years), len(own), places.count(1),
               sum(p in (1, 2, 3) for p in places), sum(d == driver for d, _ in poles), titles.count(driver), longest)
