"""Three days of audited upserts, then a delete, a restore and a purge.

The twenty drivers are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.operators.changes import delete_where, insert_missing
from paddock.operators.history import VersionedTable, history_adopt, history_record, rows_at
from paddock.operators.storage import TableStore
from paddock.plans.versions import DRIVERS_MERGE_SCHEMA, merge_snapshot

NAMES = [(i, dt.date(1980, 1, i), f"Fore{i}", f"Sur{i}") for i in range(1, 21)]
SRC = "driver_id BIGINT, dob DATE, forename STRING, surname STRING"


def snapshot(spark, ids, upper):
    rows = [(i, d, f.upper() if upper else f, s.upper() if upper else s)
            for i, d, f, s in NAMES if i in ids]
    return spark.createDataFrame(rows, SRC)


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    table = VersionedTable(TableStore(spark, str(tmp_path_factory.mktemp("merge"))),
                           "drivers_merge", DRIVERS_MERGE_SCHEMA)
    schema = spark.createDataFrame([], DRIVERS_MERGE_SCHEMA).schema
    days = [(set(range(1, 11)), False, "2021-03-21"), (set(range(6, 16)), True, "2021-03-28"),
            (set(range(1, 6)) | set(range(16, 21)), True, "2021-04-18")]
    states = {}
    for ids, upper, day in days:
        current = table.current() if table.last_version() else None
        nxt = merge_snapshot(current, snapshot(spark, ids, upper), F.to_date(F.lit(day)), schema)
        v = table.commit(nxt, "MERGE", dt.datetime.fromisoformat(day))
        states[v] = rows_of(table.current())
    v = table.commit(delete_where(table.current(), F.col("driver_id") == 1), "DELETE",
                     dt.datetime(2021, 4, 19))
    states[v] = rows_of(table.current())
    v = table.commit(insert_missing(table.current(), table.as_of_version(3), ["driver_id"]),
                     "MERGE", dt.datetime(2021, 4, 20))
    states[v] = rows_of(table.current())
    return table, states


def test_each_version_reads_back(versions):
    table, states = versions
    assert [len(states[v]) for v in range(1, 6)] == [10, 15, 20, 19, 20]
    for v, rows in states.items():
        assert_same_rows(rows_of(table.as_of_version(v)), rows)
    final = table.current().collect()
    assert all(r["forename"].isupper() for r in final)
    assert sorted(r["driver_id"] for r in final if r["updated_date"] is not None) == list(range(1, 11))
    assert sorted(r["forename"] for r in table.as_of_version(1).collect())[0] == "Fore1"


def test_summary_counts(versions):
    table, _ = versions
    got = [(r["version"], r["operation"], r["rows_added"], r["rows_removed"])
           for r in table.summary().collect()]
    assert got == [(1, "MERGE", 10, 0), (2, "MERGE", 10, 5), (3, "MERGE", 10, 5),
                   (4, "DELETE", 0, 1), (5, "MERGE", 1, 0)]
    assert table.version_at(dt.datetime(2021, 3, 30, 12)) == 2
    with pytest.raises(ValueError):
        table.version_at(dt.datetime(2020, 1, 1))


def test_purge_keeps_current_state(spark, versions):
    table, states = versions
    table.purge(0, dt.datetime(2021, 4, 21))
    assert_same_rows(rows_of(table.current()), states[5])
    assert table.history().filter(F.col("valid_to").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        table.as_of_version(1)


def test_repeated_rows_count_separately(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k INT, v STRING")
    h0 = history_adopt(rows)
    assert h0.count() == 3
    nxt = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c")], "k INT, v STRING")
    h1 = history_record(h0, nxt, 1)
    assert_same_rows(rows_of(rows_at(h1, 0)), rows_of(rows))
    assert_same_rows(rows_of(rows_at(h1, 1)), rows_of(nxt))
    assert h1.filter("valid_to = 1").count() == 1
    assert h1.filter("valid_from = 1").count() == 2


def test_large_copy_groups_expand_in_chunks(spark):
    rows = spark.range(0, 2500).selectExpr("1 AS k", "'same' AS v") \
        .unionByName(spark.createDataFrame([(2, "other")], "k INT, v STRING"))
    h = history_adopt(rows, copies_per_task=100)
    assert h.count() == 2501
    assert sorted(r[0] for r in h.filter("k = 1").select("copy_no").collect()) == list(range(1, 2501))


def small_table(spark, tmp_path):
    return VersionedTable(TableStore(spark, str(tmp_path)), "t", "k INT, v STRING")


def test_a_stopped_commit_leaves_no_trace(spark, tmp_path, monkeypatch):
    table = small_table(spark, tmp_path)
    first = spark.createDataFrame([(1, "a"), (2, "b")], table.schema)
    table.commit(first, "MERGE", dt.datetime(2021, 1, 1))

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(table, "_append_commit", stop)
        with pytest.raises(RuntimeError):
            table.commit(spark.createDataFrame([(1, "x"), (3, "c")], table.schema), "MERGE",
                         dt.datetime(2021, 1, 2))
    assert_same_rows(rows_of(table.current()), [(1, "a"), (2, "b")])
    table.commit(spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], table.schema), "MERGE",
                 dt.datetime(2021, 1, 3))
    assert_same_rows(rows_of(table.current()), [(1, "a"), (2, "b"), (4, "d")])
    assert_same_rows(rows_of(table.as_of_version(1)), [(1, "a"), (2, "b")])
    assert table.history().filter("valid_to IS NOT NULL").count() == 0


def test_a_stopped_purge_refuses_partial_reads(spark, tmp_path, monkeypatch):
    table = small_table(spark, tmp_path)
    for day, rows in enumerate([[(1, "a")], [(1, "b")]], start=1):
        table.commit(spark.createDataFrame(rows, table.schema), "MERGE", dt.datetime(2021, 1, day))
    rewrite = table.store.rewrite

    def stop_at_history(df, name, *args):
        if name.endswith("_history"):
            raise RuntimeError("stopped")
        rewrite(df, name, *args)
    with monkeypatch.context() as m:
        m.setattr(table.store, "rewrite", stop_at_history)
        with pytest.raises(RuntimeError):
            table.purge(0, dt.datetime(2021, 2, 1))
    with pytest.raises(ValueError):
        table.as_of_version(1)
    assert rows_of(table.current()) == [(1, "b")]
