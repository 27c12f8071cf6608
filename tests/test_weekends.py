"""Wide weekend rows, stints and lap records against plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.plans import laps, weekends
from paddock.plans.tables import RawFeeds
from plain import Feeds, grouped, least, whole

PAIR = ("raceId", "driverId")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def session_ms(row):
    def read(text):
        minutes, _, seconds = (text or "").partition(":")
        return int(minutes) * 60_000 + round(float(seconds) * 1000) if seconds else None
    return least(read(row[q]) for q in ("q1", "q2", "q3"))


def wide_rows(feeds):
    years = {i: r["year"] for i, r in feeds.snapshot("races", "raceId").items()}
    results = {(r["raceId"], r["driverId"]): r for r in feeds.results()}
    entries = grouped(feeds.stored("qualifying", ["qualifyId", "raceId"]), *PAIR)
    stops, driven = grouped(feeds.stops(), *PAIR), grouped(feeds.laps(), *PAIR)
    for pair in results.keys() | entries.keys() | stops.keys() | driven.keys():
        if pair[0] in years:
            r, q, s, l = results.get(pair, {}), entries.get(pair, []), stops.get(pair), driven.get(pair)
            known = [x["milliseconds"] for x in s or [] if x["milliseconds"] is not None]
            yield (*pair, *[r.get(c) for c in ("constructorId", "grid", "position", "points")],
                   least(x["position"] for x in q), least(map(session_ms, q)), s and len(s), sum(known) if known else None,
                   l and len(l), l and least(whole(x["milliseconds"]) for x in l), years[pair[0]])


def test_weekends_loaded_batch_by_batch(spark, folder):
    found = weekends.race_weekends(spark, folder)
    assert found.columns[-1] == "race_year"
    assert_same_rows(rows_of(found), list(wide_rows(Feeds(folder))))


def test_only_touched_seasons_are_rewritten(spark, sf_small, workdir, monkeypatch):
    """Race moves between seasons are made up: the last batch puts one race of 2015 into 2016."""
    moved = min(i for i, r in Feeds(sf_small).snapshot("races", "raceId").items() if r["year"] == 2015)
    given = RawFeeds.from_parquet_folder(spark, sf_small)
    last = F.col("file_date") == "2021-04-18"
    races = given["races"].withColumn("year", F.when(last & (F.col("raceId") == moved), 2016).otherwise(F.col("year")))
    feeds = RawFeeds({"races": lambda: races, **{f: (lambda f=f: given[f].where(~last)) for f in weekends.FACT_FEEDS}})
    monkeypatch.setattr(RawFeeds, "from_parquet_folder", classmethod(lambda *_: feeds))
    touched = weekends.touched_seasons(feeds, "2021-04-18", "2021-03-28")
    added = {r["year"] for r in races.where(last).join(races.where("file_date = '2021-03-28'"), "raceId", "left_anti").collect()}
    assert {r[0] for r in touched.collect()} == {2015, 2016} | added
    found = weekends.race_weekends(spark, sf_small)
    assert {r[0] for r in found.where(F.col("race_id") == moved).select("race_year").collect()} == {2016}
    assert found.groupBy("race_id", "driver_id").count().where("count > 1").count() == 0
    files = {}
    for path in found.inputFiles():
        season = os.path.basename(os.path.dirname(path))
        files[season] = max(files.get(season, 0), os.path.getmtime(path.removeprefix("file:")))
    changed = {f"race_year={y}" for y in {2015, 2016} | added}
    assert max(t for s, t in files.items() if s not in changed) < min(files[s] for s in changed if s in files)


def test_only_changed_races_are_computed_again(spark, sf_small, monkeypatch):
    feeds, whole_rows, read = RawFeeds.from_parquet_folder(spark, sf_small), weekends.weekends, []

    def noted(facts):
        read.append({r[0] for f in weekends.FACT_FEEDS for r in facts[f].select("raceId").distinct().collect()})
        return whole_rows(facts)

    monkeypatch.setattr(weekends, "weekends", noted)
    found = weekends.race_weekends(spark, sf_small)
    assert len(read) == 3
    assert read[2] <= {r["race_id"] for r in weekends.changed_races(feeds, "2021-04-18", "2021-03-28").collect()}
    assert len(read[2]) < len(read[0])
    assert_same_rows(rows_of(found), list(wide_rows(Feeds(sf_small))))


def test_stints(spark, folder):
    feeds = Feeds(folder)
    stops = {pair: {s["lap"] for s in own} for pair, own in grouped(feeds.stops(), *PAIR).items()}
    races, wanted = {race for race, _ in stops}, []
    for pair, own in grouped(feeds.laps(), *PAIR).items():
        numbered = grouped([{**r, "stint": 1 + sum(s < r["lap"] for s in stops.get(pair, ()))} for r in own], "stint")
        for (stint,), part in numbered.items():
            ms = [whole(r["milliseconds"]) for r in part if whole(r["milliseconds"]) is not None]
            if pair[0] in races:
                lap = [r["lap"] for r in part]
                wanted.append((*pair, stint, min(lap), max(lap), len(part), least(ms), round(sum(ms) / len(ms), 6) if ms else None))
    found = weekends.race_stints(spark, folder)
    assert_same_rows(rows_of(found), wanted)
    total = found.groupBy("race_id", "driver_id").agg(F.sum("laps").alias("laps"))
    assert total.join(laps.driver_race_laps(spark, folder), ["race_id", "driver_id", "laps"], "left_anti").count() == 0


def test_lap_records_keep_ties(spark, folder):
    feeds = Feeds(folder)
    races, circuits, names = feeds.snapshot("races", "raceId"), feeds.snapshot("circuits", "circuitId"), feeds.names()
    driven = [{**r, "ms": whole(r["milliseconds"]), "year": races[r["raceId"]]["year"], "at": races[r["raceId"]]["circuitid"]}
              for r in feeds.laps() if r["raceId"] in races and whole(r["milliseconds"]) is not None]
    best = {key: min(r["ms"] for r in rows) for key, rows in grouped(driven, "at", "year").items()}
    wanted = []
    for r in driven:
        if r["ms"] == best[r["at"], r["year"]]:
            earlier = least(ms for (at, year), ms in best.items() if at == r["at"] and year < r["year"])
            wanted.append((r["at"], circuits.get(r["at"], {}).get("name"), r["year"], r["raceId"], r["driverId"], names.get(r["driverId"]),
                           r["lap"], r["ms"], earlier, earlier is None or r["ms"] < earlier))
    assert_same_rows(rows_of(laps.circuit_lap_records(spark, folder)), wanted)
