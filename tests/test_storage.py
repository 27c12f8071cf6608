"""A stored table stays readable when a write of its next state fails."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.operators.storage import TableStore


@pytest.fixture()
def store(spark, workdir):
    store = TableStore(spark, workdir)
    store.overwrite(spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k INT, part INT, v STRING"), "t", "part")
    return store


def stored_rows(store):
    return sorted(tuple(r) for r in store.read("t").select("k", "part", "v").collect())


def failing(df):
    return df.withColumn("v", F.when(F.col("k") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))


@pytest.mark.parametrize("write", [
    lambda s, df: s.overwrite(df, "t", "part"),
    lambda s, df: s.rewrite(df, "t", "part"),
    lambda s, df: s.replace_partitions(df, "t", "part"),
    lambda s, df: s.upsert(df, "t", ["k"], "part"),
])
def test_failed_write_keeps_the_old_rows(store, write):
    before = stored_rows(store)
    with pytest.raises(Exception, match="stopped"):
        write(store, failing(store.read("t")))
    assert stored_rows(store) == before


def test_failure_before_the_swap_keeps_the_old_rows(store, monkeypatch):
    before = stored_rows(store)
    monkeypatch.setattr(store, "_write_schema", lambda df, folder: (_ for _ in ()).throw(OSError("disk")))
    with pytest.raises(OSError, match="disk"):
        store.overwrite(store.read("t").limit(0), "t", "part")
    assert stored_rows(store) == before


def test_emptied_partition_goes_and_the_others_stay(store, spark):
    touched = spark.createDataFrame([(10,)], "part INT")
    store.replace_partitions(store.read("t").where("part = 10 AND k > 1"), "t", "part", touched=touched)
    assert stored_rows(store) == [(2, 20, "b")]


def test_upsert_without_job_markers_keeps_earlier_rows(store, spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store.overwrite(store.read("t"), "t", "part")
        store.upsert(spark.createDataFrame([(3, 10, "c")], "k INT, part INT, v STRING"), "t", ["k"], "part")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert stored_rows(store) == [(1, 10, "a"), (2, 20, "b"), (3, 10, "c")]


WRITES = [lambda s, df: s.overwrite(df, "t", "part"), lambda s, df: s.replace_partitions(df, "t", "part"),
          lambda s, df: s.upsert(df, "t", ["k"], "part")]


@pytest.mark.parametrize("write", WRITES)
@pytest.mark.parametrize("lasting", [False, True])
def test_no_rows_are_lost_when_a_move_fails(store, spark, monkeypatch, write, lasting):
    """Fails each move in turn, once or for good; then a new process comes."""
    after = [(1, 10, "new"), (2, 20, "new")]
    following = spark.createDataFrame(after, "k INT, part INT, v STRING")
    real, at = storage._move, 0
    while True:
        before, moves = stored_rows(store), []

        def move(*args):
            moves.append(args)
            if len(moves) == at + 1 or lasting and len(moves) > at:
                raise OSError("move")
            real(*args)

        monkeypatch.setattr(storage, "_move", move)
        try:
            write(store, following)
            done = True
        except OSError:
            done = False
        monkeypatch.setattr(storage, "_move", real)
        fresh = TableStore(spark, store.root)
        assert stored_rows(fresh) in ([after] if done else [before, after])
        fresh.recover("t")
        assert stored_rows(fresh) in ([after] if done else [before, after])
        if len(moves) <= at:
            break
        fresh.overwrite(spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k INT, part INT, v STRING"), "t", "part")
        at += 1
    assert at > 2


def test_a_table_is_readable_while_its_folder_is_away(store):
    before = stored_rows(store)
    own = f"{store.root}/.replacing-t-0123456789ab"
    hpath, fs = storage._hadoop_path(store.spark, f"{own}/before")
    fs.mkdirs(hpath)
    storage._move(store.spark, store.path("t"), f"{own}/before/t")
    assert store.exists("t") and stored_rows(store) == before
    store.upsert(store.read("t").where("k = 1").withColumn("v", F.lit("c")), "t", ["k"], "part")
    assert stored_rows(store) == [(1, 10, "c"), (2, 20, "b")]


def test_other_partitions_keep_their_files(store, spark):
    def files(part):
        return sorted(f for f in store.read("t").inputFiles() if f"part={part}/" in f)
    kept, replaced = files(20), files(10)
    store.replace_partitions(spark.createDataFrame([(5, None, "n")], "k INT, part INT, v STRING"), "t", "part",
                             touched=spark.createDataFrame([(10,)], "part INT"))
    assert files(20) == kept and not files(10) and replaced
    assert [tuple(r) for r in store.read("t").where("part IS NULL").select("k", "v").collect()] == [(5, "n")]


def test_replacing_more_partitions_looks_up_no_more_paths(store, spark, monkeypatch):
    real, looked_up = storage.path_exists, []
    monkeypatch.setattr(storage, "path_exists", lambda *args: looked_up.append(args) or real(*args))
    counts = []
    for parts in (2, 9):
        rows = spark.range(parts).selectExpr("CAST(id AS INT) AS k", "CAST(id AS INT) AS part", "'x' AS v")
        store.overwrite(rows, "t", "part")
        looked_up.clear()
        store.replace_partitions(rows, "t", "part")
        counts.append(len(looked_up))
        assert len(stored_rows(store)) == parts
    assert counts[0] == counts[1]
