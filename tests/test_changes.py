"""Keyed change operators on small hand-made tables, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.operators import changes

SCHEMA = "k BIGINT, v STRING, n INT"


def test_unique_by_key_collapses_repeats_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 1), (2, None, None), (None, "x", 1), (None, "x", 1)], SCHEMA)
    out = changes.unique_by_key(df, ["k"])
    assert_same_rows(rows_of(out), [(1, "a", 1), (2, None, None), (None, "x", 1)])


def test_unique_by_key_fails_on_conflicting_rows(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 1)], SCHEMA)
    with pytest.raises(Exception, match="conflicting rows"):
        changes.unique_by_key(df, ["k"]).collect()


def test_keep_first_and_last_by(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 5), (2, "c", 1)], SCHEMA)
    assert_same_rows(rows_of(changes.keep_first_by(df, ["k"], ["n"])), [(1, "b", 2), (2, "c", 1)])
    assert_same_rows(rows_of(changes.keep_last_by(df, ["k"], ["n"])), [(1, "a", 5), (2, "c", 1)])


def test_upsert_all_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "old", 1), (2, "keep", 2), (None, "nk", 0)], SCHEMA)
    source = spark.createDataFrame([(1, "new", 9), (3, "ins", 3), (None, "nk2", 0)], SCHEMA)
    out = changes.upsert_all(target, source, ["k"])
    assert_same_rows(rows_of(out), [(1, "new", 9), (2, "keep", 2), (3, "ins", 3),
                                    (None, "nk", 0), (None, "nk2", 0)])


def test_upsert_within_a_column_shuffles_rows_once(spark):
    target = spark.createDataFrame([(1, "old", 1), (2, "keep", 2), (2, "keep", 2), (None, "nk", 0), (4, "np", None)], SCHEMA)
    source = spark.createDataFrame([(1, "new", 1), (3, "ins", 3), (None, "nk2", 0), (4, "np2", None)], SCHEMA)
    out = changes.upsert_all(target, source, ["k"], within="n")
    assert_same_rows(rows_of(out), [(1, "new", 1), (2, "keep", 2), (2, "keep", 2), (3, "ins", 3),
                                    (None, "nk", 0), (None, "nk2", 0), (4, "np2", None)])
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_insert_missing_keeps_newer_values(spark):
    target = spark.createDataFrame([(1, "now", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "then", 0), (2, "gone", 0)], SCHEMA)
    out = changes.insert_missing(target, source, ["k"])
    assert_same_rows(rows_of(out), [(1, "now", 1), (2, "gone", 0)])


def test_update_and_delete_where_keep_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, "a", 3), (2, "b", 12), (3, "c", None)], SCHEMA)
    updated = changes.update_where(df, F.col("n") <= 10, {"n": F.lit(11) - F.col("n")})
    assert_same_rows(rows_of(updated), [(1, "a", 8), (2, "b", 12), (3, "c", None)])
    kept = changes.delete_where(df, F.col("n") > 10)
    assert_same_rows(rows_of(kept), [(1, "a", 3), (3, "c", None)])


def test_upsert_audited_stamps_and_null_overwrite(spark):
    schema = "k BIGINT, v STRING, w STRING, created DATE, updated DATE"
    target = spark.createDataFrame([(1, "a", "x", dt.date(2021, 1, 1), None),
                                    (2, "b", "y", dt.date(2021, 1, 1), None)], schema)
    source = spark.createDataFrame([(1, None, "ignored"), (3, "c", "z")], "k BIGINT, v STRING, w STRING")
    out = changes.upsert_audited(target, source, ["k"], update_cols=["v"], insert_cols=["v", "w"],
                                 created_col="created", updated_col="updated",
                                 stamp=F.to_date(F.lit("2021-02-02")))
    assert_same_rows(rows_of(out), [
        (1, None, "x", dt.date(2021, 1, 1), dt.date(2021, 2, 2)),
        (2, "b", "y", dt.date(2021, 1, 1), None),
        (3, "c", "z", dt.date(2021, 2, 2), None)])


def test_blanked_columns_keep_every_row(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", None), (2, "a", 6), (None, "c", 7)], "id long, name string, n int")
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "id long")
    assert_same_rows(rows_of(changes.blank_columns(rows, ids, "id", ["name"])), [(1, None, 5), (1, None, None), (2, "a", 6), (None, "c", 7)])
