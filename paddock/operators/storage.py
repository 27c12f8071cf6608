"""Stored tables on plain Parquet: replace, partition replace, keyed upsert.

A :class:`TableStore` keeps each table in its own folder under a root, with one
writer per table. The next state of a table, or of some of its partitions, is
written once, beside the stored one and in its final layout; the new folders then
take the place of the old ones. The next state may therefore read the table itself.

The old folders are kept until the new ones are in place. A failed write or move
puts them back. A process that dies in between leaves them where readers find them;
the next write, or :meth:`TableStore.recover`, puts them back.
"""

from __future__ import annotations

import json
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.changes import upsert_all
from paddock.session import scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # the folder that Spark gives rows without a partition value


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's path class. Each part of its name is a call to the JVM, too many for every one of thousands of partitions."""
    return jvm.org.apache.hadoop.fs.Path


def _hadoop_path(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _folders(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Names under ``path``, without the marker files of Spark's writers."""
    found, fs = _hadoop_path(spark, f"{path}/{pattern}")
    return sorted(n for n in (s.getPath().getName() for s in fs.globStatus(found) or []) if not n.startswith("_"))


def _move(spark: SparkSession, source: str, target: str) -> None:
    before, fs = _hadoop_path(spark, source)
    if not fs.rename(before, _path_class(spark.sparkContext._jvm)(target)):
        raise OSError(f"could not move {source} to {target}")


def _balanced(df: DataFrame, partition_by: str, gathered: bool = False) -> DataFrame:
    return df if gathered else df.hint("rebalance", partition_by)


class TableStore:
    """Parquet tables under ``root``, one folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored_path(self, table: str) -> str:
        """Where the table's rows are: in its folder or, if a replacement stopped half-way, in what it left."""
        if not path_exists(self.spark, self.path(table)):
            for own in self._unfinished(table, "replacing"):
                for state in ("replaced", "before"):
                    if path_exists(self.spark, f"{own}/{state}/{table}"):
                        return f"{own}/{state}/{table}"
        return self.path(table)

    def _unfinished(self, table: str, kind: str) -> list[str]:
        """Work folders of changes to the whole table (``replacing``) or to partitions (``changing``)."""
        return [f"{self.root}/{own}" for own in _folders(self.spark, self.root, f".{kind}-{table}-????????????")]

    def exists(self, table: str) -> bool:
        """Whether the table's folder holds anything, whatever wrote it."""
        hpath, fs = _hadoop_path(self.spark, self._stored_path(table))
        return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0

    def _write_schema(self, df: DataFrame, folder: str) -> None:
        """Keep the table's schema beside its files (a name Spark's file
        listing skips), so a table whose writes held no rows stays readable.
        A few hundred bytes, written through the file system from the driver."""
        hpath, fs = _hadoop_path(self.spark, f"{folder}/_schema.json")
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(df.schema.json().encode("utf-8")))
        finally:
            out.close()

    def _read_schema(self, folder: str) -> StructType | None:
        hpath, fs = _hadoop_path(self.spark, f"{folder}/_schema.json")
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8")
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))

    def read(self, table: str) -> DataFrame:
        path = self._stored_path(table)
        schema = self._read_schema(path)

        def rows(folder: str) -> DataFrame:
            reader = self.spark.read.option("basePath", folder)
            return (reader if schema is None else reader.schema(schema)).parquet(folder)

        found = rows(path)
        for own in self._unfinished(table, "changing"):  # partitions that are on their way
            away = f"{own}/{self._state(own)}"
            if _folders(self.spark, away):
                found = found.unionByName(rows(away))
        return found

    def overwrite(self, df: DataFrame, table: str, partition_by: str | None = None, gathered: bool = False) -> None:
        """Replace the table's whole content (creating it when absent).

        A partitioned write is rebalanced by the partition column first: each
        partition folder gets few, large files instead of one per task, and
        adaptive execution splits a partition value too big for one task (a
        season holding a large share of all rows) across several. Rows that are
        ``gathered``, those of one partition value in one task, are written as they are.
        """
        own = f"{self.root}/.replacing-{table}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if partition_by:
            writer = _balanced(df, partition_by, gathered).write.partitionBy(partition_by)
        try:
            writer.parquet(f"{own}/next/{table}")
            self._write_schema(df, f"{own}/next/{table}")
        except BaseException:
            remove_own_folder(self.spark, own)
            raise
        self.recover(table, own)
        self._replace(self.root, own, [table])

    def _replace(self, parent: str, own: str, names: list[str]) -> None:
        """Put the folders in ``own/next`` in the place of ``names`` under ``parent``.

        The old folders move to ``own/before``. Once all have, that becomes
        ``own/replaced``: up to this point a stopped change is undone, from here on
        it is completed.
        """
        try:
            before, fs = _hadoop_path(self.spark, f"{own}/before")
            fs.mkdirs(before)
            stored = set(_folders(self.spark, parent))
            for name in names:
                if name in stored:
                    _move(self.spark, f"{parent}/{name}", f"{own}/before/{name}")
            _move(self.spark, f"{own}/before", f"{own}/replaced")
        except BaseException:
            self._settle(parent, own)
            raise
        self._settle(parent, own)

    def _state(self, own: str) -> str:
        """The folder under ``own`` that holds what belongs in the table."""
        return "next" if path_exists(self.spark, f"{own}/replaced") else "before"

    def _settle(self, parent: str, own: str) -> None:
        """Complete a change whose old folders have all moved away, or else move them back."""
        state = self._state(own)
        for name in _folders(self.spark, f"{own}/{state}"):
            _move(self.spark, f"{own}/{state}/{name}", f"{parent}/{name}")
        remove_own_folder(self.spark, own)

    def recover(self, table: str, besides: str | None = None) -> None:
        """Settle changes that an earlier process left half-done. Every write does this
        before it puts new rows in place; call it only where no other process writes the
        table. ``besides`` is the caller's own work folder."""
        for parent, kind in ((self.root, "replacing"), (self.path(table), "changing")):
            for own in self._unfinished(table, kind):
                if own != besides:
                    self._settle(parent, own)

    def _stage(self, df: DataFrame) -> tuple[DataFrame, str]:
        where = scratch_path(self.spark, "staging")
        df.write.mode("errorifexists").parquet(where)
        return self.spark.read.parquet(where), where

    def replace_partitions(self, next_rows: DataFrame, table: str, partition_by: str,
                           touched: DataFrame | None = None, gathered: bool = False) -> None:
        """Replace the partitions named in ``touched`` (default: those present
        in ``next_rows``) with ``next_rows``; other partitions keep their files.
        Creates the table when absent. ``next_rows`` may read the table itself.
        Partition values are numbers. For ``gathered``, see :meth:`overwrite`.
        """
        if not self.exists(table):
            self.overwrite(next_rows, table, partition_by, gathered)
            return
        own = f"{self.root}/.changing-{table}-{uuid.uuid4().hex[:12]}"
        try:
            _balanced(next_rows, partition_by, gathered).write.partitionBy(partition_by).parquet(f"{own}/next")
            names = set(_folders(self.spark, f"{own}/next"))
            if touched is not None:
                names |= {f"{partition_by}={NULL_PARTITION if r[0] is None else r[0]}"
                          for r in touched.select(partition_by).distinct().collect()}
        except BaseException:
            remove_own_folder(self.spark, own)
            raise
        self.recover(table, own)
        self._replace(self.path(table), own, sorted(names))

    def rewrite(self, next_state: DataFrame, table: str, partition_by: str | None = None) -> None:
        """Replace the whole table with a next state that may read the table."""
        self.overwrite(next_state, table, partition_by)

    def upsert(self, source: DataFrame, table: str, keys: list[str], partition_by: str,
               computed: bool = False, gathered: bool = False) -> None:
        """Keyed upsert restricted to the partitions the source touches.

        Matched rows are replaced, new keys inserted, every other row stays.
        Correct as long as a key never moves between partitions. The source is
        computed once and staged, unless it is ``computed`` already; the names of its
        partitions then limit the scan of the stored table to their folders. For a
        ``gathered`` source, see :meth:`overwrite`.
        """
        if not self.exists(table):
            self.overwrite(source, table, partition_by, gathered)
            return
        staged, where = (source, None) if computed else self._stage(source)
        try:
            target = self.read_partitions(table, staged, partition_by)
            self.replace_partitions(upsert_all(target, staged, keys, partition_by), table, partition_by, gathered=True)
        finally:
            if where:
                remove_own_folder(self.spark, where)

    def read_partitions(self, table: str, touched: DataFrame, partition_by: str) -> DataFrame:
        """The stored rows of the partitions that ``touched`` names, found by a
        literal filter. Only the partition values pass through the driver,
        which lists the same folders to plan the scan."""
        values = [r[0] for r in touched.select(partition_by).distinct().collect()]
        wanted = F.col(partition_by).isin([v for v in values if v is not None])
        if None in values:
            wanted = wanted | F.col(partition_by).isNull()
        return self.read(table).filter(wanted)

    def clear(self, table: str) -> None:
        """Leave the table without rows; nothing happens when it is absent."""
        if self.exists(table):
            self.overwrite(self.read(table).limit(0), table)

    def row_count(self, table: str) -> DataFrame:
        """A one-row DataFrame: (table_name, rows)."""
        return self.read(table).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(table).alias("table_name"), "rows")
