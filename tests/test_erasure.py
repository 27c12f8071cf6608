"""Erasing a driver from the stored tables, for good. The drivers are made up for the test or synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from championship import A, B, C, RESULTS, write_batch
from helpers import assert_same_rows, rows_of
from paddock.plans import derive, load, versions
from paddock.plans.erasure import SCORES, erase, erase_driver, named_rows
from paddock.plans.explore import batch_snapshot
from paddock.plans.tables import RawFeeds


def counted(table, rows, name, driver_id):
    """Rows, and those without a name once the driver has lost it, counted in plain Python."""
    found = rows.select(F.col(name).alias("name"), "driver_id").collect()
    return table, len(found), sum(r["name"] is None or r["driver_id"] == driver_id for r in found)


@pytest.mark.parametrize("name, driver_id", [("sf0.001", 1), ("odd", 1), ("sf0.001", -5)])
def test_rows_left_without_a_name(spark, data_root, name, driver_id):
    folder = f"{data_root}/{name}"
    feeds = RawFeeds.from_parquet_folder(spark, folder)
    results = derive.race_results_state(feeds)
    people = {(r["race_year"], None, None) if r["driver_id"] == driver_id else (r["race_year"], r["driver_name"], r["driver_nationality"])
              for r in results.collect()}
    assert_same_rows(rows_of(erase_driver(spark, folder, driver_id)), [
        counted("drivers", batch_snapshot(spark, folder, "drivers"), "name", driver_id),
        counted("drivers_merge", versions._versions(spark, folder).history(), "surname", driver_id),
        counted("race_results", results, "driver_name", driver_id),
        counted("calculated_results", derive.calculated_results_state(feeds), "driver_name", driver_id),
        ("driver_standings", len(people), sum(name is None for _, name, _ in people))])


def files_with(root, text):
    """Stored files, old versions and leftovers included, that hold ``text``."""
    paths = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names]
    return [path for path in paths if text in open(path, "rb").read()]


def test_erased_data_does_not_come_back(spark, workdir):
    raw, root = f"{workdir}/raw", f"{workdir}/stored"
    for file_date, rows in RESULTS.items():
        write_batch(raw, file_date, rows)
    load.rebuild_layers(spark, raw, root, [A, B, C], "test")
    wh = load.Warehouse(spark, root)
    drivers = RawFeeds.from_batch_folders(spark, raw, [A, B, C])["drivers"]
    merged = versions.build_drivers_merge(spark, drivers, f"{root}/merged")
    scores = wh.presentation.read(SCORES).drop("driver_name", "created_date", "updated_date")
    before = rows_of(scores)
    assert files_with(root, b"Alpha")
    erase(wh, merged, 1)
    once = rows_of(named_rows(wh, merged))
    assert not files_with(root, b"Alpha") and files_with(root, b"Beta")
    assert_same_rows(rows_of(wh.presentation.read(SCORES).select(scores.columns)), before)
    erase(wh, merged, 1)
    assert_same_rows(rows_of(named_rows(wh, merged)), once)
    load.load_feed(wh, raw, "drivers", C, "test")
    load.derive_batch(wh, C)
    assert_same_rows(rows_of(named_rows(wh, merged)), once)
    load.rebuild_layers(spark, raw, root, [A, B, C], "test")
    assert_same_rows(rows_of(named_rows(wh, merged)), once)
    assert not files_with(root, b"Alpha")
