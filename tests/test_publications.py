"""Batches published together or not at all."""

import pytest

from helpers import assert_same_rows, rows_of
from paddock.plans import derive
from paddock.plans.publications import POINTS, Publications, publish_batch, publish_batches
from paddock.plans.tables import RawFeeds, batch_dates


def states(feeds, file_date):
    """The four tables after a batch, each derived in one pass over all batches."""
    results = derive.race_results_state(feeds, file_date)
    return {"race_results": results, "driver_standings": derive.driver_standings(results),
            "constructor_standings": derive.constructor_standings(results),
            "calculated_results": derive.calculated_results_state(feeds, file_date)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rows_and_points_of_each_publication(spark, data_root, name):
    feeds = RawFeeds.from_parquet_folder(spark, f"{data_root}/{name}")
    wanted = []
    for file_date in batch_dates(feeds):
        for table, rows in states(feeds, file_date).items():
            points = [r[0] or 0 for r in rows.select(POINTS[table]).collect()]
            wanted.append((file_date, table, len(points), float(sum(points))))
    assert_same_rows(rows_of(publish_batches(spark, f"{data_root}/{name}")), wanted)


def test_a_stopped_publication_is_never_seen(spark, sf_small, workdir, monkeypatch):
    feeds = RawFeeds.from_parquet_folder(spark, sf_small)
    first, second, third = batch_dates(feeds)
    published = Publications(spark, workdir)
    publish_batch(published, feeds, first)
    before = {table: rows_of(published.read(table)) for table in POINTS}
    stopped = published.log().limit(0)
    with monkeypatch.context() as patch:
        patch.setattr(type(stopped), "coalesce", lambda *_: 1 / 0)  # all tables are stored, the log is not
        with pytest.raises(ZeroDivisionError):
            publish_batch(published, feeds, second)
    assert published.dates() == [first]
    for table, rows in before.items():
        assert_same_rows(rows_of(published.read(table)), rows)
    for file_date in (second, third, second):
        publish_batch(published, feeds, file_date)
    assert published.dates() == [first, second, third]
    for table, rows in before.items():
        assert_same_rows(rows_of(published.read(table, first)), rows)
    for table, rows in states(feeds, third).items():
        assert_same_rows(rows_of(published.read(table)), rows_of(rows, published.read(table).columns))
    with pytest.raises(ValueError):
        published.read("race_results", "1999-01-01")
    with pytest.raises(ValueError):
        publish_batch(published, feeds, "1999-01-01")
