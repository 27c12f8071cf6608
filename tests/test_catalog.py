"""Tables and views in the catalog, on small hand-made rows."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from paddock.sources import catalog


@pytest.fixture()
def db(spark, tmp_path):
    name = f"cat_{os.path.basename(str(tmp_path)).replace('-', '_')}"
    return catalog.create_database(spark, name, str(tmp_path / "db"))


def test_table_over_raw_csv_in_place(spark, tmp_path, db):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "circuits.csv").write_text(
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        "1,a,A Ring,Town,Land,1.0,2.0,\\N,u\n2,b,\"B, Park\",City,Land,3.0,4.0,7,u\n")
    catalog.declare_raw_table(spark, f"{db}.circuits_raw", "circuits", str(folder / "circuits.csv"))
    rows = spark.table(f"{db}.circuits_raw").orderBy("circuitId").collect()
    assert [(r["name"], r["alt"]) for r in rows] == [("A Ring", None), ("B, Park", 7)]


def test_ctas_copies_and_fails_twice(spark, db):
    src = spark.createDataFrame([(1, 2020), (2, 2019)], "id INT, race_year INT")
    out = catalog.create_table_as_select(spark, f"{db}.s2020",
                                         "SELECT * FROM {rows} WHERE race_year = 2020", rows=src)
    assert rows_of(out) == [(1, 2020)]
    with pytest.raises(Exception):
        catalog.create_table_as_select(spark, f"{db}.s2020", "SELECT * FROM {rows}", rows=src)


def test_managed_and_external_drop(spark, tmp_path, db):
    df = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    catalog.write_managed_table(df, f"{db}.managed")
    ext = str(tmp_path / "ext")
    catalog.write_external_table(df, f"{db}.external", ext)
    spark.sql(f"DROP TABLE {db}.managed")
    spark.sql(f"DROP TABLE {db}.external")
    assert not os.path.exists(tmp_path / "db" / "managed")
    assert rows_of(spark.read.parquet(ext)) == [(1, "a")]


def test_register_location_discovers_partitions(spark, tmp_path, db):
    df = spark.createDataFrame([(1, 10), (2, 20)], "id INT, race_id INT")
    where = str(tmp_path / "files")
    catalog.write_path(df, where, partition_by="race_id")
    got = catalog.register_location(spark, f"{db}.registered", where)
    assert_same_rows(rows_of(got, ["id", "race_id"]), [(1, 10), (2, 20)])


def test_positional_appends_keep_duplicates(spark, db):
    catalog.declare_table(spark, f"{db}.appends", "a BIGINT, b STRING")
    snap = spark.createDataFrame([(1, "x")], "first BIGINT, second STRING")
    catalog.insert_by_position(snap, f"{db}.appends")
    catalog.insert_by_position(snap, f"{db}.appends")
    assert rows_of(spark.table(f"{db}.appends")) == [(1, "x"), (1, "x")]


def test_views_of_three_kinds(spark, db):
    df = spark.createDataFrame([(1, 2020), (2, 2019)], "id INT, race_year INT")
    catalog.write_managed_table(df, f"{db}.rr")
    out = catalog.define_views(spark, "v_rr", "gv_rr", f"{db}.pv_rr",
                               f"SELECT * FROM {db}.rr WHERE race_year = 2020")
    assert rows_of(out) == [(1, 2020)]
    other = spark.newSession()
    assert other.table("global_temp.gv_rr").count() == 1
    assert other.table(f"{db}.pv_rr").count() == 1


def test_views_follow_an_overwrite(spark, db):
    catalog.write_managed_table(spark.createDataFrame([(1, 2020)], "id INT, race_year INT"),
                                f"{db}.seasons")
    catalog.define_views(spark, "v_seasons", "gv_seasons", f"{db}.pv_seasons",
                         f"SELECT * FROM {db}.seasons WHERE race_year = 2020")
    spark.sql(f"INSERT OVERWRITE {db}.seasons VALUES (7, 2020), (8, 2020), (9, 2019)")
    for view in ("v_seasons", "global_temp.gv_seasons", f"{db}.pv_seasons"):
        assert sorted(r["id"] for r in spark.table(view).collect()) == [7, 8]


def test_drop_partitions_then_append(spark, db):
    df = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 20, "c")],
                               "id INT, race_id INT, v STRING")
    df.write.partitionBy("race_id").format("parquet").saveAsTable(f"{db}.parts")
    change = spark.createDataFrame([(9, 10, "z")], "id INT, race_id INT, v STRING")
    catalog.drop_partitions_append(spark, f"{db}.parts", change, "race_id")
    assert_same_rows(rows_of(spark.table(f"{db}.parts"), ["id", "race_id", "v"]),
                     [(3, 20, "c"), (9, 10, "z")])
