"""Row history of a table: versions as validity ranges on ordinary rows.

A history table holds the table's business columns plus ``valid_from`` and
``valid_to`` version numbers (half-open; ``valid_to`` NULL while current) and
``copy_no``, which numbers identical rows 1..n among the current ones. A
``commits`` table beside it lists (version, committed_at, operation, purged).

Recording a version compares the current rows with the next state as
multisets, using counts per distinct row instead of numbering copies with a
window: if the next state holds m copies of a row that now has n current
copies, copies m+1..n close (m < n) or copies n+1..m open (m > n). Counting
aggregates partially on the map side, so a large group of identical rows
never lands in one task, and ``copy_no`` keeps the invariant without ever
sorting a group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.changes import blank_columns
from paddock.operators.storage import TableStore

VALID_FROM, VALID_TO, COPY_NO = "valid_from", "valid_to", "copy_no"
HISTORY_COLUMNS = (VALID_FROM, VALID_TO, COPY_NO)
COMMITS_SCHEMA = "version INT, committed_at TIMESTAMP, operation STRING, purged BOOLEAN"


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in HISTORY_COLUMNS]


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


COPIES_PER_TASK = 100_000


def _numbered_copies(counts: DataFrame, cols: list[str], first: Column, last: Column,
                     version: int, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One history row per copy number ``first..last`` of each distinct row.

    The copies are cut into chunks, the chunks are spread over tasks, and each
    chunk expands on its own, so a huge group of identical rows is never
    generated by one task.
    """
    ranged = counts.select(*cols, first.cast("long").alias("_first"),
                           last.cast("long").alias("_last"))
    chunks = ranged.select(
        *cols, "_last",
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(copies_per_task).cast("long")))
        .alias("_start"))
    numbered = chunks.repartition(*cols, "_start").select(
        *cols, F.explode(F.sequence(
            F.col("_start"),
            F.least(F.col("_last"), F.col("_start") + copies_per_task - 1))).alias(COPY_NO))
    return numbered.select(
        *cols, F.col(COPY_NO).cast("int").alias(COPY_NO),
        F.lit(version).cast("int").alias(VALID_FROM), F.lit(None).cast("int").alias(VALID_TO))


def history_adopt(rows: DataFrame, version: int = 0,
                  copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Start a history from a table's rows: each row (repeats kept) becomes a
    current history row valid from ``version``."""
    cols = rows.columns
    counts = rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    return _numbered_copies(counts, cols, F.lit(1), F.col("_n"), version, copies_per_task) \
        .select(*cols, VALID_FROM, VALID_TO, COPY_NO)


def history_record(history: DataFrame, next_state: DataFrame, version: int) -> DataFrame:
    """The history after the table becomes ``next_state`` at ``version``.

    Unchanged rows (every column equal, NULL equal to NULL) keep their
    history row; rows that changed or left close with ``valid_to =
    version``; new or changed forms open with ``valid_from = version``.
    """
    cols = business_columns(history)
    current = history.filter(F.col(VALID_TO).isNull())
    closed_before = history.filter(F.col(VALID_TO).isNotNull())
    wanted = next_state.select(*cols).groupBy(*cols) \
        .agg(F.count(F.lit(1)).cast("int").alias("_next_n"))
    have = current.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_cur_n"))

    cur, want = current.alias("cur"), wanted.alias("want")
    kept_or_closed = cur.join(want, _null_safe(cur, want, cols), "left").select(
        *[F.col(f"cur.{c}").alias(c) for c in cols],
        F.col(f"cur.{VALID_FROM}").alias(VALID_FROM),
        F.when(F.col(f"cur.{COPY_NO}") > F.coalesce(F.col("want._next_n"), F.lit(0)),
               F.lit(version)).cast("int").alias(VALID_TO),
        F.col(f"cur.{COPY_NO}").alias(COPY_NO))

    w, h = wanted.alias("w"), have.alias("h")
    growth = w.join(h, _null_safe(w, h, cols), "left").select(
        *[F.col(f"w.{c}").alias(c) for c in cols],
        F.col("w._next_n").alias("_next_n"),
        F.coalesce(F.col("h._cur_n"), F.lit(0)).alias("_cur_n")) \
        .filter(F.col("_next_n") > F.col("_cur_n"))
    opened = _numbered_copies(growth, cols, F.col("_cur_n") + 1, F.col("_next_n"), version) \
        .select(*cols, VALID_FROM, VALID_TO, COPY_NO)
    return closed_before.select(*cols, VALID_FROM, VALID_TO, COPY_NO) \
        .unionByName(kept_or_closed).unionByName(opened)


def rows_at(history: DataFrame, version: int) -> DataFrame:
    """The table's rows at ``version`` (no commit check; see VersionedTable)."""
    valid = (F.col(VALID_FROM) <= F.lit(version)) & \
        (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(version)))
    return history.filter(valid).select(*business_columns(history))


def summary(history: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed version: time, operation, rows added and removed."""
    added = history.groupBy(F.col(VALID_FROM).alias("version")) \
        .agg(F.count(F.lit(1)).alias("rows_added"))
    removed = history.filter(F.col(VALID_TO).isNotNull()) \
        .groupBy(F.col(VALID_TO).alias("version")).agg(F.count(F.lit(1)).alias("rows_removed"))
    return (commits.select("version", "committed_at", "operation")
            .join(added, "version", "left").join(removed, "version", "left")
            .select("version", "committed_at", "operation",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                    F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))
            .orderBy("version"))


class VersionedTable:
    """A table kept as a history plus a commits list in a :class:`TableStore`."""

    def __init__(self, store: TableStore, name: str, schema: str):
        self.store = store
        self.name = name
        self.schema = schema
        self.spark: SparkSession = store.spark

    @property
    def _history_name(self) -> str:
        return f"{self.name}_history"

    @property
    def _commits_name(self) -> str:
        return f"{self.name}_commits"

    def history(self) -> DataFrame:
        """History rows; stored partitioned by ``valid_to`` so that a commit
        rewrites only the current rows, never the closed ones.

        What a version opened or closed counts once its commit is recorded: a
        commit that stopped half-way leaves the table as it was before.
        """
        last = self.last_version()
        if last is None or not self.store.exists(self._history_name):
            empty = self.spark.createDataFrame([], self.schema)
            return history_adopt(empty)
        closed = F.when(F.col(VALID_TO) <= last, F.col(VALID_TO)).cast("int")
        return self.store.read(self._history_name).filter(F.col(VALID_FROM) <= last) \
            .withColumn(VALID_TO, closed)

    def commits(self) -> DataFrame:
        if not self.store.exists(self._commits_name):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.store.read(self._commits_name)

    def last_version(self) -> int | None:
        return self.commits().agg(F.max("version")).first()[0]

    def current(self) -> DataFrame:
        return self.history().filter(F.col(VALID_TO).isNull()).select(*business_columns(self.history()))

    def _append_commit(self, version: int, committed_at: _dt.datetime, operation: str) -> None:
        row = self.spark.createDataFrame(
            [(version, committed_at, operation, False)], COMMITS_SCHEMA)
        self.store.rewrite(self.commits().unionByName(row), self._commits_name)

    def adopt(self, rows: DataFrame, committed_at: _dt.datetime) -> int:
        """Start the history from existing rows as version 0."""
        self.store.rewrite(history_adopt(rows.select(*self.spark.createDataFrame(
            [], self.schema).columns)), self._history_name, VALID_TO)
        self._append_commit(0, committed_at, "CONVERT")
        return 0

    def commit(self, next_state: DataFrame, operation: str, committed_at: _dt.datetime) -> int:
        """Record ``next_state`` as the next version; returns its number."""
        last = self.last_version()
        version = 1 if last is None else last + 1
        fields = self.spark.createDataFrame([], self.schema).schema.fields
        typed = next_state.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        current = self.history().filter(F.col(VALID_TO).isNull())
        recorded = history_record(current, typed, version)
        if last is None:
            self.store.rewrite(recorded, self._history_name, VALID_TO)
        else:
            stored = self.store.read(self._history_name)
            stopped = not stored.filter(F.col(VALID_TO) == version).isEmpty()
            replaced = self.spark.createDataFrame([(None,)] + [(version,)] * stopped,
                                                  f"{VALID_TO} INT")
            self.store.replace_partitions(recorded, self._history_name, VALID_TO, touched=replaced)
        self._append_commit(version, committed_at, operation)
        return version

    def _check_readable(self, version: int) -> None:
        ok = self.commits().filter((F.col("version") == version) & ~F.col("purged"))
        if ok.isEmpty():
            raise ValueError(f"version {version} of {self.name} was never committed or was purged")

    def as_of_version(self, version: int) -> DataFrame:
        self._check_readable(version)
        return rows_at(self.history(), version)

    def version_at(self, when: _dt.datetime) -> int:
        found = self.commits().filter(F.col("committed_at") <= F.lit(when).cast("timestamp")) \
            .agg(F.max("version")).first()[0]
        if found is None:
            raise ValueError(f"{self.name} has no version committed at or before {when}")
        return found

    def as_of_timestamp(self, when: _dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(when))

    def summary(self) -> DataFrame:
        return summary(self.history(), self.commits())

    def blank(self, ids: DataFrame, key: str, columns: list[str]) -> None:
        """Set ``columns`` to NULL in every version of the rows whose ``key`` is among
        ``ids``. No row or version is added or removed."""
        stored = self.store.read(self._history_name)
        self.store.rewrite(blank_columns(stored, ids, key, columns), self._history_name, VALID_TO)

    def purge(self, retain_hours: float, now: _dt.datetime) -> None:
        """Discard closed history rows whose closing version was committed
        before ``now - retain_hours``; versions that needed them become
        unreadable, which is recorded before any row goes. Current rows always
        stay."""
        cutoff = now - _dt.timedelta(hours=retain_hours)
        commits = self.commits()
        following = commits.select((F.col("version") - 1).alias("version"),
                                   F.col("committed_at").alias("_next_at"))
        self.store.rewrite(commits.join(following, "version", "left").select(
            "version", "committed_at", "operation",
            (F.col("purged") | F.coalesce(F.col("_next_at") < F.lit(cutoff).cast("timestamp"),
                                          F.lit(False))).alias("purged")), self._commits_name)
        closing = self.commits().select(F.col("version").alias(VALID_TO),
                                 F.col("committed_at").alias("_closed_at"))
        history = self.history()
        kept = history.join(closing, VALID_TO, "left").filter(
            F.col(VALID_TO).isNull() | (F.col("_closed_at") >= F.lit(cutoff).cast("timestamp"))
        ).select(*history.columns)
        self.store.rewrite(kept, self._history_name, VALID_TO)
