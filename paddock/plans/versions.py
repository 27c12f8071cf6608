"""drivers_merge: an audited driver table merged from daily snapshots, with
its full version history.

Versions: 1-3 merge the three drivers snapshots in date order, each
committed at its batch date 00:00 UTC; 4 deletes the rows with no surname;
5 restores from version 3 every driver missing at version 4. The history
answers reads as of a version or a time, lists the versions, and can be
purged of superseded rows past a retention period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import delete_where, insert_missing, unique_by_key, upsert_audited
from paddock.operators.history import VersionedTable
from paddock.operators.storage import TableStore
from paddock.session import scratch_path

DRIVERS_MERGE_SCHEMA = ("driver_id BIGINT, dob DATE, forename STRING, surname STRING, "
                        "created_date DATE, updated_date DATE")
DRIVERS_MERGE_COLUMNS = ["driver_id", "dob", "forename", "surname", "created_date", "updated_date"]
HISTORY_OUTPUT = DRIVERS_MERGE_COLUMNS + ["valid_from", "valid_to"]
DELETE_AT = _dt.datetime(2021, 4, 19)
RESTORE_AT = _dt.datetime(2021, 4, 20)
PURGE_NOW = _dt.datetime(2021, 4, 21)


def driver_snapshot_rows(drivers_raw: DataFrame, file_date: str) -> DataFrame:
    """One snapshot's merge source: id, birth date and name parts as given."""
    rows = drivers_raw.filter(F.col("file_date") == F.lit(file_date)).select(
        F.col("driverId").cast("bigint").alias("driver_id"), F.col("dob").cast("date").alias("dob"),
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"))
    return unique_by_key(rows, ["driver_id"], what="drivers snapshot")


def merge_snapshot(target: DataFrame | None, source: DataFrame, batch_date: Column,
                   schema) -> DataFrame:
    """Audited merge: matched drivers get the snapshot's values and an update
    date; new drivers are inserted with a creation date."""
    return upsert_audited(target, source, ["driver_id"],
                          update_cols=["dob", "forename", "surname"],
                          insert_cols=["dob", "forename", "surname"],
                          created_col="created_date", updated_col="updated_date",
                          stamp=batch_date, target_schema=schema)


def _batch_dates(drivers_raw: DataFrame) -> list[str]:
    return [r[0] for r in drivers_raw.select("file_date").distinct().orderBy("file_date").collect()]


def build_drivers_merge(spark: SparkSession, drivers_raw: DataFrame, root: str,
                        through_version: int = 5) -> VersionedTable:
    """Build the versions of drivers_merge in a new folder ``root``."""
    table = VersionedTable(TableStore(spark, root), "drivers_merge", DRIVERS_MERGE_SCHEMA)
    schema = spark.createDataFrame([], DRIVERS_MERGE_SCHEMA).schema
    for file_date in _batch_dates(drivers_raw):
        if (table.last_version() or 0) >= through_version:
            return table
        current = table.current() if table.last_version() is not None else None
        next_state = merge_snapshot(current, driver_snapshot_rows(drivers_raw, file_date),
                                    F.to_date(F.lit(file_date)), schema)
        table.commit(next_state, "MERGE", _dt.datetime.fromisoformat(file_date))
    if (table.last_version() or 0) < through_version:
        table.commit(delete_where(table.current(), F.col("surname").isNull()), "DELETE", DELETE_AT)
    if (table.last_version() or 0) < through_version:
        restored = restore_deleted_rows(table, 3)
        table.commit(restored, "MERGE", RESTORE_AT)
    return table


def restore_deleted_rows(table: VersionedTable, version: int) -> DataFrame:
    """The current rows plus every row of ``version`` whose key is absent now;
    keys present now keep their newer values."""
    return insert_missing(table.current(), table.as_of_version(version), ["driver_id"])


def _drivers_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/drivers.parquet")


def _versions(spark: SparkSession, tables_dir: str, through_version: int = 5) -> VersionedTable:
    return build_drivers_merge(spark, _drivers_raw(spark, tables_dir),
                               scratch_path(spark, "drivers-merge"), through_version)


def _history_out(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_OUTPUT)


def drivers_audited_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drivers_merge after merging the three snapshots in date order."""
    return _versions(spark, tables_dir, through_version=3).current() \
        .select(*DRIVERS_MERGE_COLUMNS)


def history_adopt_path(spark: SparkSession, path: str) -> DataFrame:
    """Start a version history from a plain Parquet table at ``path``: its
    rows (repeats kept) become version 0, which the commits list records."""
    rows = spark.read.parquet(path)
    table = VersionedTable(TableStore(spark, scratch_path(spark, "adopted")), "adopted", rows.schema)
    table.adopt(rows, _dt.datetime.now())
    return _history_out(table.history())


def history_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of drivers_merge after its five versions."""
    return _history_out(_versions(spark, tables_dir).history())


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions with commit time, operation, rows added and rows removed."""
    return _versions(spark, tables_dir).summary()


def as_of_version(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """drivers_merge as it stood at ``version``."""
    return _versions(spark, tables_dir).as_of_version(version).select(*DRIVERS_MERGE_COLUMNS)


def as_of_timestamp(spark: SparkSession, tables_dir: str,
                    when: _dt.datetime = _dt.datetime(2021, 3, 30, 12, 0)) -> DataFrame:
    """drivers_merge as it stood at a time: the last version committed at or
    before it."""
    return _versions(spark, tables_dir).as_of_timestamp(when).select(*DRIVERS_MERGE_COLUMNS)


def restore_deleted(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    """Rows deleted since ``version`` brought back (committed as a version)."""
    table = _versions(spark, tables_dir, through_version=4)
    table.commit(restore_deleted_rows(table, version), "MERGE", RESTORE_AT)
    return table.current().select(*DRIVERS_MERGE_COLUMNS)


def history_purge(spark: SparkSession, tables_dir: str, retain_hours: float = 0,
                  now: _dt.datetime = PURGE_NOW) -> DataFrame:
    """History rows left after discarding superseded rows older than the
    retention period."""
    table = _versions(spark, tables_dir)
    table.purge(retain_hours, now)
    return _history_out(table.history())


# The merged states stated in SQL (DuckDB over the raw feed tables), for tests.
def _merged_sql(last_date_filter: str) -> str:
    return f"""
SELECT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname,
       CAST(first_date AS DATE) AS created_date,
       CASE WHEN snapshots > 1 THEN CAST(file_date AS DATE) END AS updated_date
FROM (SELECT *, min(file_date) OVER (PARTITION BY driverId) AS first_date,
             count(*) OVER (PARTITION BY driverId) AS snapshots,
             row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
      FROM (SELECT DISTINCT * FROM drivers) WHERE {last_date_filter})
WHERE rn = 1"""


DRIVERS_AUDITED_MERGE_SQL = _merged_sql("TRUE")
AS_OF_VERSION_SQL = _merged_sql("file_date <= (SELECT min(file_date) FROM drivers)")
AS_OF_TIMESTAMP_SQL = _merged_sql("file_date <= '2021-03-30'")
RESTORE_DELETED_SQL = DRIVERS_AUDITED_MERGE_SQL
