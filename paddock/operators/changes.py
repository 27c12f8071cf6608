"""Row-level changes as functions from DataFrames to a table's next state.

Each operator returns the next state lazily; a sink in
:mod:`paddock.operators.storage` stores it. Keyed reductions use grouped
``min``/``max`` over a struct rather than a window, so Spark aggregates
partially on the map side and a hot key costs one row per task, not one
task for the whole key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DUPLICATE_KEY_ERROR = "conflicting rows share one key"


def _any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def unique_by_key(df: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """Collapse exact repeats and fail on conflicting rows with one key.

    Rows equal in every column count once. Two different rows sharing a key
    raise an error when the plan runs, before anything is stored, so a
    failing load leaves its target unchanged. Rows with a NULL key never
    match each other: they are grouped by their whole content instead, so
    only their exact repeats collapse. One aggregation does all of it.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    content = F.struct(*others)
    by_content = F.when(_any_null(keys), content).alias("_null_key_row")
    grouped = df.groupBy(*keys, by_content).agg(
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    message = F.lit(f"{what}: {DUPLICATE_KEY_ERROR} ({', '.join(keys)})")
    checked = grouped.select(
        *keys,
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo"))
        .otherwise(F.raise_error(message)).alias("_row"))
    return checked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def keep_first_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).

    ``order`` must break every tie within a key for the result to be
    deterministic.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + others]
                         ).select(*df.columns)


def keep_last_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (the latest)."""
    others = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + others]
                         ).select(*df.columns)


def upsert_all(target: DataFrame | None, source: DataFrame, keys: list[str], within: str | None = None) -> DataFrame:
    """Replace matched rows, insert new ones and keep the rest.

    ``source`` must hold one row per key (see :func:`unique_by_key`). Keys
    compare with plain equality, so a NULL key never matches and is
    inserted. A missing target is created from the source.

    With ``within``, a column that is the same for all rows of a key, each row is
    shuffled once, and all rows of one value of it end up in one task.
    """
    if target is None:
        return source
    if within:
        rows = target.withColumn("_new", F.lit(False)).unionByName(
            source.select(*target.columns).withColumn("_new", F.lit(True))).repartition(within)
        matched = F.max("_new").over(Window.partitionBy(within, *keys))
        return (rows.withColumn("_matched", matched)
                .where(F.col("_new") | ~F.col("_matched") | _any_null(keys)).select(*target.columns))
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert only the source rows whose key the target lacks."""
    new_rows = source.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def update_where(target: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Recompute columns where ``predicate`` is true; other rows are unchanged.

    A NULL predicate leaves the row as it is.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return target.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in target.columns])


def blank_columns(target: DataFrame, ids: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` to NULL in the rows whose ``key`` is among ``ids``, which holds
    that one column; every row stays."""
    marked = target.join(ids.select(F.col(key), F.lit(True).alias("_blank")).distinct(), key, "left")
    return update_where(marked, F.col("_blank"), {c: F.lit(None) for c in columns}).select(*target.columns)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def upsert_audited(target: DataFrame | None, source: DataFrame, keys: list[str],
                   update_cols: list[str], insert_cols: list[str],
                   created_col: str, updated_col: str, stamp: Column,
                   target_schema=None) -> DataFrame:
    """Merge with audit stamps.

    A matched key takes ``update_cols`` from the source (a source NULL
    overwrites a value) and ``updated_col = stamp``; its other columns stay.
    A new key is inserted with ``insert_cols`` from the source,
    ``created_col = stamp`` and ``updated_col`` NULL. Unmatched target rows
    stay. Presence flags, not ``coalesce``, decide which side wins. Values are
    cast to the target's types.
    """
    if target is None:
        if target_schema is None:
            raise ValueError("an empty target needs its schema")
        target = source.sparkSession.createDataFrame([], target_schema)
    schema = target.schema
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    out = []
    for field in schema.fields:
        c = field.name
        tc = F.col(f"t.{c}")
        if c in keys:
            expr = F.when(in_t, tc).otherwise(F.col(f"s.{c}"))
        elif c == created_col:
            expr = F.when(in_t, tc).otherwise(stamp)
        elif c == updated_col:
            expr = F.when(in_t & in_s, stamp).when(in_t, tc).otherwise(F.lit(None))
        else:
            sc = F.col(f"s.{c}") if c in source.columns else F.lit(None)
            upd = sc if c in update_cols else tc
            ins = sc if c in insert_cols else F.lit(None)
            expr = F.when(in_t & in_s, upd).when(in_t, tc).otherwise(ins)
        out.append(expr.cast(field.dataType).alias(c))
    return joined.select(*out)
