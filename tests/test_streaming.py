"""Streaming loaders over batch folders arriving one at a time."""

import os
import shutil

import pytest
from pyspark.sql import DataFrame

from championship import A, B, C, RESULTS, write_batch
from helpers import assert_same_rows, rows_of
from paddock.operators.storage import TableStore
from paddock.plans import derive, load
from paddock.plans.tables import PROCESSED, RawFeeds, fact_state
from paddock.streaming import loaders


@pytest.fixture(scope="module")
def raw_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    for d, rows in RESULTS.items():
        write_batch(root, d, rows)
    return root


def arrive(raw_root, landing, day):
    shutil.copytree(os.path.join(raw_root, day), os.path.join(landing, day))


def test_results_stream_resumes_without_loss_or_repeats(spark, raw_root, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    for day in (A, B):
        arrive(raw_root, landing, day)
        loaders.stream_feed_upserts(wh, landing, "results", ckpt, "test")
    arrive(raw_root, landing, C)
    loaders.stream_feed_upserts(wh, landing, "results", ckpt, "test")
    once = rows_of(wh.processed.read("results").drop("ingestion_date"))
    loaders.stream_feed_upserts(wh, landing, "results", ckpt, "test")
    assert_same_rows(rows_of(wh.processed.read("results").drop("ingestion_date")), once)
    feeds = RawFeeds.from_batch_folders(spark, raw_root, [A, B, C])
    cols = PROCESSED["results"].business_columns + ["file_date"]
    assert_same_rows(rows_of(wh.processed.read("results"), cols),
                     rows_of(fact_state(feeds, "results"), cols))


def test_standings_stream_applies_late_correction(spark, raw_root, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    for day in (A, B, C):
        arrive(raw_root, landing, day)
        out = loaders.stream_season_standings(wh, landing, ckpt, "test")
    feeds = RawFeeds.from_batch_folders(spark, raw_root, [A, B, C])
    expected = derive.driver_standings(derive.race_results_state(feeds))
    cols = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
    assert_same_rows(rows_of(out, cols), rows_of(expected, cols))


def test_laps_are_shuffled_once_and_not_kept_in_memory(spark, raw_root, tmp_path, monkeypatch):
    plans, kept = [], []
    monkeypatch.setattr(TableStore, "upsert", lambda store, rows, *args, **named: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(DataFrame, "persist", lambda rows, *args: kept.append(rows) or rows)
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    wh.processed.overwrite(load.processed_rows(spark, raw_root, "lap_times", A, "test"), "lap_times")
    arrive(raw_root, str(tmp_path / "landing"), A)
    loaders.stream_feed_upserts(wh, str(tmp_path / "landing"), "lap_times", str(tmp_path / "ckpt"), "test")
    load.load_feed(wh, raw_root, "lap_times", A, "test")
    assert [plan.count("Exchange ") for plan in plans] == [1, 1] and not kept


def test_lap_progress_stream(spark, raw_root, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = load.Warehouse(spark, str(tmp_path / "wh"))
    for day in (A, B, C):
        arrive(raw_root, landing, day)
        out = loaders.stream_race_progress(wh, landing, ckpt, "test")
    assert_same_rows(rows_of(out, ["race_id", "driver_id", "laps", "best_ms", "total_ms"]),
                     [(1, 1, 1, 90000, 90000), (1, 2, 1, None, None)])
