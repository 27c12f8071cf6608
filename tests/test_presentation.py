"""Stored presentation tables: layout, versions, and what a rerun leaves behind."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.plans import load, presentation, publish
from paddock.plans.tables import RawFeeds, batch_dates
from paddock.session import scratch_path


def test_seasons_a_batch_leaves_alone_keep_their_files(spark, sf_small):
    feeds = RawFeeds.from_parquet_folder(spark, sf_small)
    wh = load.Warehouse(spark, scratch_path(spark, "test-refresh"))
    dates = batch_dates(feeds)
    presentation.refresh_batches(wh, feeds, dates[:-1])

    def files():
        rows = wh.presentation.read("driver_standings").select(
            "race_year", F.input_file_name().alias("file")).distinct().collect()
        return {(r["race_year"], r["file"]) for r in rows}
    before = files()
    presentation.refresh_batches(wh, feeds, dates[-1:])
    results = wh.presentation.read("race_results")
    touched = {r[0] for r in results.filter(F.col("file_date") == dates[-1])
               .select("race_year").distinct().collect()}
    assert touched
    after = files()
    assert {x for x in before if x[0] not in touched} == {x for x in after if x[0] not in touched}
    assert all("/race_year=" in name for _, name in after)


def test_an_update_and_a_delete_keep_the_version_before(spark, sf_small):
    table = publish.versioned_results(spark, sf_small)
    start = rows_of(table.current())
    publish.rescore(table)
    publish.drop_low_finishes(table)
    assert_same_rows(rows_of(table.as_of_version(0)), start)
    assert table.as_of_version(1).filter("position <= 10 AND points != 11 - position").count() == 0
    assert table.current().filter("position > 10").count() == 0
    assert table.as_of_version(1).count() == len(start) > table.current().count()
    assert [r["operation"] for r in table.summary().collect()] == ["CONVERT", "UPDATE", "DELETE"]


def test_upsert_reads_only_the_touched_partitions(spark, tmp_path):
    store = load.Warehouse(spark, str(tmp_path)).processed
    store.overwrite(spark.range(6).selectExpr("id", "id % 3 AS part"), "t", "part")
    rows = store.read_partitions("t", spark.range(1).selectExpr("id AS part"), "part")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert sorted(r["id"] for r in rows.collect()) == [0, 3]
