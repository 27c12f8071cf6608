"""Column expressions on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import columns as C


def test_timestamp_from_parts_accepts_only_clock_times(spark):
    times = ["14:10:00", "\\N", "", "TBC", "14:10", "25:00:00", "14:10:60", None]
    df = spark.createDataFrame([(dt.date(2020, 7, 5), t) for t in times], "d DATE, t STRING")
    got = [r[0] for r in df.select(C.timestamp_from_parts(F.col("d"), F.col("t"))).collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 14, 10, 0)
    assert got[1:] == [None] * 7


def test_whole_number_and_lap_time(spark):
    df = spark.createDataFrame([(" 109866", "1:26.572"), ("\\N", "\\N"), ("12.5", ""),
                                ("99999999999", "0:59.001"), (None, None)], "a STRING, b STRING")
    got = df.select(C.whole_number(F.col("a")), C.lap_time_ms(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(109866, 86572), (None, None), (None, None),
                                       (None, 59001), (None, None)]


def test_name_words_and_joined_text(spark):
    df = spark.createDataFrame([("Cy van Dorn", "a", "X"), ("Bo", None, "Y"),
                                ("Al  Two", "b", None), (None, "c", "Z")], "n STRING, r STRING, c STRING")
    got = df.select(C.word_at(F.col("n"), 0), C.word_at(F.col("n"), 1),
                    C.joined_text(F.col("r"), "_", F.col("c")),
                    C.full_name(F.col("r"), F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("Cy", "van", "a_X", "a X"), ("Bo", None, None, None),
                                       ("Al", "", None, None), (None, None, "c_Z", "c Z")]


def test_partition_column_last(spark):
    df = spark.createDataFrame([(1, 2020, "a")], "race_id BIGINT, race_year INT, name STRING")
    assert C.partition_column_last(df, "race_year").columns == ["race_id", "name", "race_year"]
