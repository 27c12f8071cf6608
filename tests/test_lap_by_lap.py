"""Race traces and passes against plain Python."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.plans import lap_by_lap
from plain import Feeds, grouped, whole


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def traced(laps):
    """``race, driver, lap, milliseconds`` with elapsed times and gaps."""
    times = {(race, driver, lap): ms for race, driver, lap, ms in laps if lap >= 1}
    elapsed = {}
    for race, driver, lap in sorted(times):
        before = 0 if lap == 1 else elapsed.get((race, driver, lap - 1))
        ms = times[race, driver, lap]
        elapsed[race, driver, lap] = None if before is None or ms is None else before + ms
    fields = grouped([{"race": r, "lap": n, "ms": ms} for (r, _, n), ms in elapsed.items() if ms is not None], "race", "lap")
    for (race, driver, lap), ms in elapsed.items():
        field = [x["ms"] for x in fields.get((race, lap), [])]
        ahead = [x for x in field if ms is not None and x < ms]
        yield race, driver, lap, ms, None if ms is None else ms - min(field), ms - max(ahead) if ahead else None


def counted(laps, stops):
    """Passes by comparing every two drivers; ``stops`` holds race, driver and lap."""
    races, at = {race for race, *_ in stops}, {(race, driver, lap): place for race, driver, lap, place in laps}
    found = {(race, driver): [0, 0, 0, 0] for race, driver, *_ in laps if race in races}
    fields = grouped([{"race": r, "lap": n, "driver": d} for r, d, n in at if r in races], "race", "lap")
    for (race, lap), field in fields.items():
        moves = [(x["driver"], at.get((race, x["driver"], lap - 1)), at[race, x["driver"], lap]) for x in field]
        moves = [m for m in moves if None not in m]
        for a, was, now in moves:
            for b, other_was, other_now in moves:
                if was > other_was and now < other_now:
                    pits = 2 * any((race, driver, n) in stops for driver in (a, b) for n in (lap - 1, lap))
                    found[race, a][pits] += 1
                    found[race, b][pits + 1] += 1
    return [(*pair, *numbers) for pair, numbers in found.items()]


def test_race_trace(spark, folder):
    laps = [(r["raceId"], r["driverId"], r["lap"], whole(r["milliseconds"])) for r in Feeds(folder).laps()]
    assert_same_rows(rows_of(lap_by_lap.race_trace(spark, folder)), list(traced(laps)))


def test_passes(spark, folder):
    feeds = Feeds(folder)
    laps = [(r["raceId"], r["driverId"], r["lap"], r["position"]) for r in feeds.laps()]
    found = lap_by_lap.on_track_passes(spark, folder)
    assert_same_rows(rows_of(found), counted(laps, {(s["raceId"], s["driverId"], s["lap"]) for s in feeds.stops()}))
    sums = found.agg(*[F.sum(c) for c in ("track_passes", "track_losses", "pit_passes", "pit_losses")]).first()
    assert sums[0] == sums[1] and sums[2] == sums[3]


def test_gaps_with_missing_and_level_times(spark):
    laps = [(1, 1, 1, 100), (1, 1, 2, 100), (1, 2, 1, 100), (1, 2, 2, 130), (1, 3, 1, 120), (1, 3, 2, None), (1, 3, 3, 90),
            (1, 4, 2, 90), (1, 5, 0, 5), (1, 5, 1, 130), (1, 6, 2, None)]
    rows = spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int")
    found = rows_of(lap_by_lap.gaps(rows))
    assert (1, 2, 2, 230, 30, 30) in found and (1, 3, 1, 120, 20, 20) in found and (1, 5, 1, 130, 30, 10) in found
    assert_same_rows(found, list(traced(laps)))


def test_passes_on_the_track_and_through_stops(spark):
    places = {1: [1, 2, 2, 3], 2: [2, 1, 1, 1], 3: [3, 3, 3, 2], 4: [4, None, 4, 4]}
    laps = [(race, driver, lap, place) for race in (1, 2) for driver, own in places.items() for lap, place in enumerate(own, 1)]
    kind = "race_id long, driver_id long, lap int"
    found = rows_of(lap_by_lap.passes(spark.createDataFrame(laps, f"{kind}, position int"), spark.createDataFrame([(1, 1, 3)], kind)))
    assert sorted(found) == [(1, 1, 0, 1, 0, 1), (1, 2, 1, 0, 0, 0), (1, 3, 0, 0, 1, 0), (1, 4, 0, 0, 0, 0)]


def test_races_are_dealt_out_once_for_passes(spark):
    kind = "race_id long, driver_id long, lap int"
    laps = spark.createDataFrame([(race, driver, lap, (driver + lap) % 2 + 1) for race in range(40) for driver in (1, 2) for lap in (1, 2)],
                                 f"{kind}, position int")
    found = lap_by_lap.passes(laps, spark.createDataFrame([(race, 1, 9) for race in range(40)], kind), 5)
    assert found.rdd.getNumPartitions() == 5
    assert sorted(rows_of(found)) == [(race, driver, int(driver == 2), int(driver == 1), 0, 0) for race in range(40) for driver in (1, 2)]
