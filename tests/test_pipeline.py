"""The small championship of championship.py loaded from raw files, batch
by batch, and checked against known standings and the set-based state."""

import os

import pytest
from pyspark.sql import functions as F

from championship import A, B, C, RESULTS, result, write_batch
from helpers import assert_same_rows, rows_of
from paddock.plans import derive, dominance, load
from paddock.plans.tables import PROCESSED, RawFeeds, fact_state


@pytest.fixture(scope="module")
def raw_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    for d, rows in RESULTS.items():
        write_batch(root, d, rows)
    return root


def standings_after(spark, raw_root, dates, table):
    wh_root = os.path.join(str(spark.conf.get("spark.checkpoint.dir")), f"wh-{table}-{len(dates)}")
    load.rebuild_layers(spark, raw_root, wh_root, dates, "test")
    return load.Warehouse(spark, wh_root)


def test_first_batch_standings_and_scores(spark, raw_root):
    wh = standings_after(spark, raw_root, [A], "a")
    t2 = wh.presentation.read("driver_standings").filter("race_year = 2020")
    assert_same_rows(rows_of(t2, ["driver_name", "total_points", "wins", "rank"]), [
        ("Ann Alpha", 10.0, 1, 1), ("Di Delta", 10.0, 1, 1), ("Ben Beta", 10.0, 0, 3),
        ("Cy van Dorn", 4.5, 0, 4)])
    t3 = wh.presentation.read("constructor_standings")
    assert_same_rows(rows_of(t3, ["team", "total_points", "wins", "rank"]),
                     [("Alder", 20.0, 1, 1), ("Birch", 14.5, 1, 2)])
    t5 = wh.presentation.read("calculated_race_results")
    assert t5.count() == 5
    assert t5.filter("driver_id = 3").first()["points"] == 4
    r1 = dominance.dominance(t5, ["driver_name"], min_races=1)
    assert_same_rows(rows_of(r1), [("Ann Alpha", 1, 10, 10.0), ("Di Delta", 1, 10, 10.0),
                                   ("Ben Beta", 2, 18, 9.0), ("Cy van Dorn", 1, 8, 8.0)])


def test_late_correction_moves_points(spark, raw_root):
    wh = standings_after(spark, raw_root, [A, B, C], "abc")
    t2 = wh.presentation.read("driver_standings")
    got = {(r["race_year"], r["driver_name"]): (r["total_points"], r["wins"], r["rank"])
           for r in t2.collect()}
    assert got[(2020, "Cy van Dorn")] == (0.0, 0, 4)
    assert got[(2021, "Cy van Dorn")] == (10.0, 1, 1)
    t5 = wh.presentation.read("calculated_race_results")
    assert t5.filter("driver_id = 3 AND race_id = 1").count() == 0

    feeds = RawFeeds.from_batch_folders(spark, raw_root, [A, B, C])
    for feed in ("results", "pit_stops", "lap_times", "qualifying"):
        cols = PROCESSED[feed].business_columns + ["file_date"]
        assert_same_rows(rows_of(wh.processed.read(feed), cols), rows_of(fact_state(feeds, feed), cols))
    rr = derive.race_results_state(feeds)
    cols = [c for c in derive.RACE_RESULTS_COLUMNS if c != "created_date"]
    assert_same_rows(rows_of(wh.presentation.read("race_results"), cols), rows_of(rr, cols))
    calc_cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                 "points", "calculated_points"]
    assert_same_rows(rows_of(t5, calc_cols),
                     rows_of(derive.calculated_results_state(feeds), calc_cols))


def test_odd_values_survive_loading(spark, raw_root):
    wh = standings_after(spark, raw_root, [A], "odd")
    races = {r["race_id"]: r["race_timestamp"] for r in wh.processed.read("races").collect()}
    assert races[1] is not None and races[2] is None and races[3] is None
    assert wh.processed.read("pit_stops").first()["stop"] == "1"
    laps = {r["driver_id"]: r["milliseconds"] for r in wh.processed.read("lap_times").collect()}
    assert laps == {1: 90000, 2: None}
    q = wh.processed.read("qualifying").first()
    assert (q["q1"], q["q2"], q["q3"]) == ("1:26.572", "\\N", "")
    circuits = {r["circuit_id"]: r for r in wh.processed.read("circuits").collect()}
    assert circuits[2]["name"] == "South, Park" and circuits[1]["altitude"] is None


def test_replaying_a_batch_changes_nothing(spark, raw_root, tmp_path):
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    for d in (A, B, C):
        load.ingest_batch(wh, raw_root, d, "test")
    before = rows_of(wh.processed.read("results").drop("ingestion_date"))
    load.ingest_batch(wh, raw_root, C, "test")
    assert_same_rows(rows_of(wh.processed.read("results").drop("ingestion_date")), before)


def test_conflicting_batch_fails_and_leaves_table(spark, raw_root, tmp_path):
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    load.load_feed(wh, raw_root, "results", A, "test")
    before = rows_of(wh.processed.read("results"))
    bad_root = str(tmp_path / "bad")
    write_batch(bad_root, B, [result(9, 3, 3, 1, 10), result(9, 3, 3, 2, 8)])
    with pytest.raises(Exception):
        load.load_feed(wh, bad_root, "results", B, "test")
    assert_same_rows(rows_of(wh.processed.read("results")), before)


def test_partition_overwrite_replaces_whole_races(spark, raw_root, tmp_path):
    store = load.Warehouse(spark, str(tmp_path / "wh")).processed
    for d in (A, B, C):
        load.replace_race_partitions(store, raw_root, d, "test")
    rows = store.read("results").filter("race_id = 1").collect()
    assert [(r["driver_id"], r["file_date"]) for r in rows] == [(3, C)]
    assert store.read("results").filter("race_id = 2").count() == 3


def test_delete_empties_partition(spark, tmp_path):
    from paddock.operators.storage import TableStore
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, 12), (1, 15), (2, 3), (2, None)], "race_id BIGINT, position INT")
    store.overwrite(rows, "results", "race_id")
    load.delete_rows(store, "results", F.col("position") > 10, "race_id")
    assert not os.path.exists(tmp_path / "store" / "results" / "race_id=1")
    assert_same_rows(rows_of(store.read("results"), ["race_id", "position"]), [(2, 3), (2, None)])


def test_rebuilding_over_a_used_root_starts_afresh(spark, raw_root, tmp_path):
    load.rebuild_layers(spark, raw_root, str(tmp_path), [A, B], "test").collect()
    wh = load.Warehouse(spark, str(tmp_path))
    table = "calculated_race_results"
    columns = [c for c in wh.presentation.read(table).columns if c != "created_date"]
    columns[columns.index("updated_date")] = "updated"

    def rows():
        return rows_of(wh.presentation.read(table)
                       .withColumn("updated", F.col("updated_date").isNotNull()), columns)
    first = rows()
    load.rebuild_layers(spark, raw_root, str(tmp_path), [A, B], "test").collect()
    assert_same_rows(rows(), first)
