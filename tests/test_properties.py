"""Properties on generated batches: loading batch by batch equals the
set-based state, and replaying the last batch changes nothing.

The generated results are made up for the test.
"""

import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, rows_of
from paddock.plans import load
from paddock.plans.tables import PROCESSED, RawFeeds, fact_state

DATES = ["2021-03-21", "2021-03-28", "2021-04-18"]

row = st.fixed_dictionaries({
    "resultId": st.integers(1, 12), "raceId": st.sampled_from([1, 2, 150, 151]),
    "driverId": st.integers(1, 4), "constructorId": st.integers(1, 2),
    "position": st.one_of(st.none(), st.integers(1, 15)),
    "points": st.sampled_from([0.0, 4.5, 10.0])})
batches = st.lists(st.lists(row, max_size=8), min_size=3, max_size=3)


def write(root, batches_rows):
    for day, rows in zip(DATES, batches_rows):
        os.makedirs(os.path.join(root, day), exist_ok=True)
        seen = {}
        for r in rows:
            seen.setdefault(r["resultId"], r)
        chosen = list(seen.values()) + list(seen.values())[:1]
        with open(os.path.join(root, day, "results.json"), "w") as f:
            for r in chosen:
                f.write(json.dumps(dict(r, laps=1, positionOrder=1)) + "\n")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches)
def test_incremental_equals_set_based_and_replay_is_idempotent(spark, generated):
    root = tempfile.mkdtemp(prefix="raw-")
    write(root, generated)
    wh = load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for day in DATES:
        load.load_feed(wh, root, "results", day, "test")
    cols = PROCESSED["results"].business_columns + ["file_date"]
    stored = rows_of(wh.processed.read("results"), cols)
    expected = fact_state(RawFeeds({"results": lambda: RawFeeds.from_batch_folders(
        spark, root, DATES)["results"]}), "results")
    assert_same_rows(stored, rows_of(expected, cols))
    load.load_feed(wh, root, "results", DATES[-1], "test")
    assert_same_rows(rows_of(wh.processed.read("results"), cols), stored)
