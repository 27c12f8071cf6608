"""Finishing places forecast from what is known before a race."""

import pytest
from pyspark.sql import functions as F

from paddock.plans.forecast import finish_forecast, forecasts
from paddock.plans.tables import RawFeeds
from plain import Feeds, grouped


def places(df):
    return {(r["race_id"], r["driver_id"]): r["expected_place"] for r in df.collect()}


def test_forecasts_beat_the_average_place(spark, sf_mid):
    feeds = Feeds(sf_mid)
    races = feeds.snapshot("races", "raceId")
    results = [r for r in feeds.results() if r["raceId"] in races]
    ended = {(r["raceId"], r["driverId"]): r["positionOrder"] for r in results if races[r["raceId"]]["year"] >= 2019}
    before = [r["positionOrder"] for r in results if races[r["raceId"]]["year"] < 2019]
    average = sum(before) / len(before)
    found = places(finish_forecast(spark, sf_mid))
    assert found.keys() == ended.keys() and len(found) >= 200
    assert sum((found[k] - p) ** 2 for k, p in ended.items()) < 0.8 * sum((average - p) ** 2 for p in ended.values())


def test_how_races_end_changes_no_earlier_forecast(spark, sf_mid, monkeypatch):
    feeds = Feeds(sf_mid)
    races = feeds.snapshot("races", "raceId")
    held = sorted({(races[i]["date"], i) for (i,) in grouped(feeds.results(), "raceId") if i in races and races[i]["year"] >= 2019})
    date, race = held[len(held) // 2]
    later = [i for d, i in held if (d, i) >= (date, race)]
    given = RawFeeds.from_parquet_folder(spark, sf_mid)
    turned = F.when(F.col("raceId").isin(later), 30 - F.col("positionOrder")).otherwise(F.col("positionOrder"))
    changed = RawFeeds({f: (lambda f=f: given[f].withColumn("positionOrder", turned) if f == "results" else given[f])
                        for f in ("races", "results", "qualifying")})
    before = places(finish_forecast(spark, sf_mid))
    monkeypatch.setattr(RawFeeds, "from_parquet_folder", classmethod(lambda *_: changed))
    after = places(finish_forecast(spark, sf_mid))
    settled = {k for k in before if k[0] not in later[1:]}
    assert {k: before[k] for k in settled} == {k: after[k] for k in settled}
    assert before != after


def test_new_drivers_and_missing_facts(spark):
    calendar = spark.createDataFrame([(1, 2018, "2018-05-01"), (2, 2019, "2019-05-01")], "race_id long, race_year int, date string")
    kind = "race_id long, driver_id long, constructor_id long, grid int, position_order int"
    qualifying = spark.createDataFrame([(2, 7, None)], "race_id long, driver_id long, qualified_place int")
    results = spark.createDataFrame([(2, 7, 1, None, None), (2, 8, None, 0, 1), (2, 9, 3, 2, 2)], kind)
    assert places(forecasts(calendar, results, qualifying, 2019)) == {(2, d): pytest.approx(2.0) for d in (7, 8, 9)}
    assert forecasts(calendar, results.limit(0), qualifying, 2019).count() == 0
