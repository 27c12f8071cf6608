"""A race whose season is corrected in a later batch, as no given table holds one: the
last batch here puts a race that it has results of into the season after."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.plans import derive, presentation, publish
from paddock.plans.results import STANDING_COLUMNS
from paddock.plans.tables import RawFeeds

LAST = "2021-04-18"


@pytest.fixture()
def moved(spark, sf_mid, monkeypatch):
    """The feeds with one race moved; every way of reading the folder gives them."""
    given = RawFeeds.from_parquet_folder(spark, sf_mid)
    known = given["races"].where("file_date = '2021-03-21'").select("raceId")
    race = given["results"].where(F.col("file_date") == LAST).join(known, "raceId").agg(F.min("raceId")).first()[0]
    year = F.when((F.col("file_date") == LAST) & (F.col("raceId") == race), F.col("year") + 1).otherwise(F.col("year"))
    feeds = RawFeeds({f: (lambda f=f: given[f].withColumn("year", year) if f == "races" else given[f])
                      for f in ("circuits", "races", "constructors", "drivers", "results")})
    monkeypatch.setattr(RawFeeds, "from_parquet_folder", classmethod(lambda *_: feeds))
    return feeds


def test_stored_tables_follow_a_moved_race(spark, sf_mid, moved):
    found = presentation.store_calculated_results(spark, sf_mid)
    assert found.groupBy("driver_id", "race_id").count().where("count > 1").count() == 0
    state = derive.calculated_results_state(moved)
    assert_same_rows(rows_of(found), rows_of(state, found.columns))
    found = publish.season_partitions_replaced(spark, sf_mid)
    assert_same_rows(rows_of(found), rows_of(derive.race_results_state(moved), found.columns))


def test_both_seasons_of_a_moved_race_get_new_standings(spark, sf_mid, moved):
    wh = presentation._warehouse(spark)
    presentation.refresh_batches(wh, moved, ["2021-03-21", "2021-03-28", LAST])
    found = wh.presentation.read("driver_standings").select(*STANDING_COLUMNS)
    assert_same_rows(rows_of(found), rows_of(derive.driver_standings(derive.race_results_state(moved)), found.columns))
